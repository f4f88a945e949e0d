"""Incrementally maintained tables derived from the latest record for each movie.

A movie's current record is the one with the latest event time, regardless of arrival order. Spark's
state store holds that record, so each micro-batch emits only the movies it contains. A revision can
lower a measure or move a movie to another group, so the aggregates it previously contributed to are
updated as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.measures import null_if_unknown, total
from starforge.model import Table
from starforge.movies import FEED, MEASURES, NATURAL_KEY, NOT_MENTIONED
from starforge.operators.columns import stack_rows
from starforge.operators.joins import null_safe_join
from starforge.operators.ranking import keep_last, top_k_per_group
from starforge.plans.inputs import to_timestamped_records
from starforge.scratch import materialize
from starforge.sources.store import LoadId, TableStore
from starforge.streaming.revisions import STATE_GROUPS, track_revisions
from starforge.streaming.runner import replay, start_foreach_batch
from starforge.streaming.upserts import KeyedTable

TOP_GROSSING_TABLE = "top_grossing"

# Scores are summed in separate magnitude buckets, each this many bits wide. The lower bound keeps
# the scale factor for the smallest doubles from underflowing to zero.
_MAGNITUDE_BITS, _LOWEST_MAGNITUDE = 16, -67
_TOTAL_COLUMNS = ("n_movies", "total_budget", "total_gross")
_SUM_COLUMNS = (*_TOTAL_COLUMNS, "n_scores", "score_units")
_N_GENRE_BUCKETS = 1 << 16


def open_current_movies(store: TableStore) -> KeyedTable:
    """Open the table of current movie records, which the company totals job also maintains."""
    return KeyedTable(store, "current_movies", NATURAL_KEY)


def open_company_totals(store: TableStore) -> KeyedTable:
    """Open the table maintained by :func:`start_company_totals`."""
    return KeyedTable(store, "company_totals", ["company_name"])


def open_movies_by_genre(store: TableStore) -> KeyedTable:
    """Open the current records that :func:`start_top_grossing` uses to recompute a ranking."""
    return KeyedTable(store, "movies_by_genre", ["shelf", *NATURAL_KEY])


def start_latest_movies(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each movie's latest record and record count into a table."""
    latest = _get_latest_records(feed)
    movies = open_current_movies(store).create(latest.schema)
    return start_foreach_batch(
        latest, store, "latest_movies", movies.commit_upsert, every
    )


def start_company_totals(
    feed: DataFrame,
    store: TableStore,
    every: str | None = None,
    state_groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Maintain per-company totals over current movies, deleting companies with no movies left.

    Each batch retracts a revised movie's old values from the sums and adds its new ones, so no
    stored movies are read. The sums are exact decimals, because an extreme outlier score could not
    be retracted accurately from a floating-point sum. For ``state_groups``, see
    :func:`track_revisions`.
    """
    revisions = _track_movie_revisions(feed, state_groups)
    movies = open_current_movies(store).create(_current(revisions).schema)
    sums = KeyedTable(store, "company_sums", ["company_name", "magnitude"])
    sums.create(_sum_company_deltas(_compute_company_deltas(revisions)).schema)
    totals = open_company_totals(store).create(
        _aggregate_company_totals(sums.read()).schema
    )

    def commit_batch(batch: DataFrame, load: LoadId) -> None:
        deltas = materialize(_sum_company_deltas(_compute_company_deltas(batch)))
        affected_sums = sums.read().join(deltas, "company_name", "left_semi")
        new_sums = materialize(_sum_company_deltas(affected_sums.union(deltas)))
        is_removed = F.col("n_movies") == 0
        upserts = sums.upsert(new_sums, is_removed) | totals.upsert(
            _aggregate_company_totals(new_sums), is_removed
        )
        store.commit(append=upserts | movies.upsert(_current(batch)), load=load)
        for table in (movies, sums, totals):
            table.compact_if_due()

    return start_foreach_batch(revisions, store, "company_totals", commit_batch, every)


def start_top_grossing(
    feed: DataFrame,
    store: TableStore,
    every: str | None = None,
    k: int = 10,
    state_groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Maintain the ``k`` highest-grossing current movies per genre in ``top_grossing``.

    Updating a ranking normally needs only its previous entries and the batch. When a ranked movie's
    gross drops or its genre changes, an unranked movie may move up, so the stored movies in that
    genre's bucket are read. For ``state_groups``, see :func:`track_revisions`.
    """
    revisions = _track_movie_revisions(feed, state_groups)
    movies = open_movies_by_genre(store).create(
        _get_genre_bucket_changes(revisions).drop("has_left").schema
    )
    store.create_tables(
        [
            Table(
                TOP_GROSSING_TABLE, _get_top_grossing_per_genre(movies.read(), k).schema
            )
        ]
    )

    def commit_batch(batch: DataFrame, load: LoadId) -> None:
        updates = batch.select("after.*")
        candidates = store.read(TOP_GROSSING_TABLE).drop("place")
        demoted = _find_demoted_movies(candidates, updates)
        if stale_buckets := demoted.agg(
            F.collect_set(_genre_bucket("old_genre"))
        ).first()[0]:
            needs_reload = F.col("shelf").isin(stale_buckets)
            candidates = candidates.where(~needs_reload).unionByName(
                movies.read(needs_reload)
            )
        bucketed = updates.withColumn("shelf", _genre_bucket("genre_name"))
        store.commit(
            append=movies.upsert(
                _get_genre_bucket_changes(batch), is_removed=F.col("has_left")
            ),
            replace={
                TOP_GROSSING_TABLE: _get_top_grossing_per_genre(
                    _apply_changes(candidates, bucketed), k
                )
            },
            load=load,
        )
        movies.compact_if_due()

    return start_foreach_batch(revisions, store, "top_grossing", commit_batch, every)


def stream_latest_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the latest record for each movie."""
    store = TableStore(spark, output)
    start_latest_movies(replay(data_dir, FEED, store), store).awaitTermination()
    column_mapping = {
        "release_label": "release_date",
        "genre_name": "genre",
        "company_name": "company",
    }
    value_columns = ["genre_name", "company_name", *MEASURES, "as_of", "n_records"]
    movies = (
        open_current_movies(store).read().select("row_id", *NATURAL_KEY, *value_columns)
    )
    return movies.withColumnsRenamed(column_mapping)


def stream_company_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return each company's totals over its current movies."""
    store = TableStore(spark, output)
    start_company_totals(replay(data_dir, FEED, store), store).awaitTermination()
    return open_company_totals(store).read()


def stream_top_grossing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the ten highest-grossing current movies per genre."""
    store = TableStore(spark, output)
    start_top_grossing(replay(data_dir, FEED, store), store).awaitTermination()
    top_movies = store.read(TOP_GROSSING_TABLE)
    return top_movies.select(
        "genre_name", "place", "row_id", "movie_name", "director", "gross"
    )


def _select_movie_updates(feed: DataFrame) -> DataFrame:
    value_columns = ["genre_name", "company_name", *MEASURES, "as_of"]
    return to_timestamped_records(feed).select(*NATURAL_KEY, "row_id", *value_columns)


def _get_latest_records(feed: DataFrame) -> DataFrame:
    sort_key = F.struct("as_of", "row_id")
    return keep_last(
        _select_movie_updates(feed),
        NATURAL_KEY,
        sort_key,
        F.count("*").alias("n_records"),
    )


def _track_movie_revisions(feed: DataFrame, n_groups: int) -> DataFrame:
    as_of_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', as_of)"
    )
    return track_revisions(
        _select_movie_updates(feed),
        NATURAL_KEY,
        [as_of_micros, F.col("row_id")],
        n_groups,
    )


def _current(revisions: DataFrame) -> DataFrame:
    return revisions.select("after.*", "n_records")


def _apply_changes(movies: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = null_safe_join(
        movies, updates.select(*NATURAL_KEY), NATURAL_KEY, "left_anti"
    )
    return unchanged.unionByName(updates)


def _compute_company_deltas(revisions: DataFrame) -> DataFrame:
    """Return signed deltas that add each revision's new values and retract its old ones."""
    signed_rows = stack_rows(
        ["movie", "sign"], [(F.col("after"), 1), (F.col("before"), -1)]
    )
    movies = revisions.select(signed_rows).select("movie.*", "sign")
    magnitude = F.zeroifnull(
        F.floor(F.log2(null_if_unknown("score")) / _MAGNITUDE_BITS)
    )
    measures = [
        F.lit(1),
        *[
            null_if_unknown(column).cast("decimal(20, 0)")
            for column in ("budget", "gross")
        ],
        F.isnotnull(null_if_unknown("score")).cast("int"),
        (null_if_unknown("score") / _score_unit()).cast("decimal(24, 18)"),
    ]
    return (
        movies.where(F.col("company_name") != NOT_MENTIONED)
        .withColumn("magnitude", F.greatest(magnitude, F.lit(_LOWEST_MAGNITUDE)))
        .withColumns(
            {
                name: measure * F.col("sign")
                for name, measure in zip(_SUM_COLUMNS, measures)
            }
        )
    )


def _sum_company_deltas(deltas: DataFrame) -> DataFrame:
    sums = [total(name).alias(name) for name in _SUM_COLUMNS]
    return deltas.groupBy("company_name", "magnitude").agg(*sums)


def _score_unit() -> Column:
    return F.pow(2.0, _MAGNITUDE_BITS * F.col("magnitude"))


def _aggregate_company_totals(sums: DataFrame) -> DataFrame:
    score_sum = F.sum(F.col("score_units").cast("double") * _score_unit())
    return sums.groupBy("company_name").agg(
        *[F.sum(name).cast("long").alias(name) for name in _TOTAL_COLUMNS],
        F.try_divide(score_sum, F.sum("n_scores")).alias("mean_score"),
    )


def _genre_bucket(genre_column: str) -> Column:
    """Hash genres into a fixed range of buckets, so collected sets stay bounded on dirty data."""
    return F.pmod(F.xxhash64(genre_column), F.lit(_N_GENRE_BUCKETS))


def _get_genre_bucket_changes(revisions: DataFrame) -> DataFrame:
    """Emit each movie in its genre bucket (``shelf``), plus a tombstone in any bucket it left."""
    old_bucket = _genre_bucket("before.genre_name")
    new_bucket = _genre_bucket("after.genre_name")
    tombstone_bucket = F.when(
        F.isnotnull("before") & (old_bucket != new_bucket), old_bucket
    )
    bucket_changes = stack_rows(
        ["shelf", "has_left"], [(new_bucket, False), (tombstone_bucket, True)]
    )
    return revisions.select(bucket_changes, "after.*").where(F.isnotnull("shelf"))


def _get_top_grossing_per_genre(movies: DataFrame, k: int) -> DataFrame:
    eligible = movies.where(F.isnotnull("genre_name") & (F.col("gross") > 0))
    return top_k_per_group(
        eligible, ["genre_name"], [F.desc("gross"), F.asc("row_id")], k
    )


def _find_demoted_movies(top_movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ranked movies whose genre changed or whose ranking key decreased."""
    genre = F.col("genre_name")
    rank_key = F.struct("gross", F.bitwise_not("row_id").alias("age"))
    previous = top_movies.select(
        *NATURAL_KEY, genre.alias("old_genre"), rank_key.alias("old_merit")
    )
    return null_safe_join(updates, previous, NATURAL_KEY, "inner").where(
        ~genre.eqNullSafe(F.col("old_genre")) | (rank_key < F.col("old_merit"))
    )
