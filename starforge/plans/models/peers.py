"""Movie segmentation by performance, and nearest-neighbour search for comparable movies."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import all_known
from starforge.movies import MEASURES
from starforge.operators.similarity import find_nearest_neighbours
from starforge.plans.inputs import open_star, with_release_year
from starforge.scratch import materialize, materialize_with_metrics, scratch_scope
from starforge.sources.store import TableStore, publish

# These measures span orders of magnitude, so they are compared on a log scale.
_LOG_SCALED_MEASURES = ("votes", "budget", "gross")
# K-means converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def comparable_movies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours in its genre by budget, score, runtime and year.

    Features are scaled so that a factor of e in budget, one score point, 30 minutes of runtime and
    10 years each count as one unit of distance.
    """
    star = open_star(spark, data_dir)
    eligible = star.facts.where(
        F.isnotnull("genre_id") & all_known("budget", "score", "runtime")
    )
    scaled_features = {
        "budget": F.log("budget"),
        "score": F.col("score"),
        "runtime": F.col("runtime") / 30,
        "release_year": F.col("release_year") / 10,
    }
    points = with_release_year(star, eligible).withColumns(scaled_features)
    return find_nearest_neighbours(
        points, "movie_id", "genre_id", list(scaled_features), k
    )


def movie_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, n_segments: int = 8
) -> DataFrame:
    """Cluster movies with all five measures known, returning their segment and centroid distance.

    Publishes ``segments`` (sizes and centroids) and ``scaling`` (standardization statistics), which
    :func:`assign_segments` uses to assign new movies.
    """
    features = _build_unscaled_features(open_star(spark, data_dir).facts)
    with scratch_scope(spark) as keep:
        scaling = materialize(
            features.agg(
                _aggregate_measures(F.avg, "mean"),
                _aggregate_measures(F.stddev_pop, "spread"),
            )
        )
        assignments = keep(
            _cluster(_standardize(features, scaling.first()), n_segments)
        )
        segments = assignments.groupBy("segment").agg(
            F.count("*").alias("n_movies"), _aggregate_measures(F.avg, "centre")
        )
        store = publish(spark, output, segments=segments, scaling=scaling)
    return assignments.join(store.read("segments"), "segment").select(
        "movie_id", "segment", _euclidean_distance(F.col("centre")).alias("distance")
    )


def assign_segments(facts: DataFrame, store: TableStore) -> DataFrame:
    """Assign movies to the nearest segment published by :func:`movie_segments`."""
    points = _standardize(
        _build_unscaled_features(facts), store.read("scaling").first()
    )
    candidates = [
        F.struct(
            _euclidean_distance(row.centre).alias("distance"),
            F.lit(row.segment).alias("segment"),
        )
        for row in store.read("segments").collect()
    ]
    if not candidates:
        raise LookupError(f"There are no segments in {store.location}.")
    nearest = points.select(
        "movie_id", F.array_min(F.array(*candidates)).alias("nearest")
    )
    return nearest.select("movie_id", "nearest.segment", "nearest.distance")


def _build_unscaled_features(facts: DataFrame) -> DataFrame:
    complete_rows = facts.where(all_known(*MEASURES)).select("movie_id", *MEASURES)
    return complete_rows.withColumns(
        {measure: F.log(measure) for measure in _LOG_SCALED_MEASURES}
    )


def _standardize(points: DataFrame, scaling: Row) -> DataFrame:
    def z_score(measure: str) -> Column:
        stddev = scaling.spread[measure]
        return (
            (F.col(measure) - scaling.mean[measure]) / stddev if stddev else F.lit(0.0)
        )

    return points.withColumns({measure: z_score(measure) for measure in MEASURES})


def _cluster(points: DataFrame, n_segments: int) -> DataFrame:
    points, metrics = materialize_with_metrics(
        points, highest=F.max(F.greatest(*MEASURES))
    )
    # KMeans needs at least two distinct points, which exist only if some z-score is positive.
    if not metrics["highest"]:
        return points.withColumn("segment", F.lit(1))
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        points
    )
    clustered = (
        KMeans(k=n_segments, seed=0, tol=_CONVERGENCE_TOLERANCE)
        .fit(vectors)
        .transform(vectors)
    )
    return clustered.select(*points.columns, (F.col("prediction") + 1).alias("segment"))


def _aggregate_measures(aggregate: Callable[[str], Column], name: str) -> Column:
    return F.struct(*[aggregate(measure).alias(measure) for measure in MEASURES]).alias(
        name
    )


def _euclidean_distance(centroid: Column | Row) -> Column:
    return F.sqrt(
        reduce(add, [(F.col(measure) - centroid[measure]) ** 2 for measure in MEASURES])
    )
