"""Load headerless CSV files by inferring their column layout from the values.

The warehouse provides each value's distribution over the standard columns: a name that mostly
appears as a director suggests ``director``, and a round number in the millions suggests ``budget``.
These scores are averaged over all values at each field position, and each column is assigned its
best-scoring position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.delimited import null_if_missing, split_quoted
from starforge.functions.numbers import coerce_float
from starforge.functions.text import clean
from starforge.movies import (
    CLEANED_LINES,
    DIM_DATE,
    LINKS,
    MEASURES,
    MOVIE_STAR,
    STANDARD_COLUMNS,
)
from starforge.operators.columns import stack_rows, union_all, with_column_no_pushdown
from starforge.operators.csv_lines import KEPT_SHAPES, kept_records, split_lines
from starforge.operators.dimensions import read_dimension_members
from starforge.operators.joins import null_safe_join
from starforge.operators.star import Star
from starforge.plans.ingest.cleaned_files import (
    counting_dropped,
    reporting_dropped_lines,
)
from starforge.plans.inputs import WAREHOUSE_NAMES, open_star
from starforge.scratch import materialize, scratch_scope
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from starforge.sources.text_files import read_lines

ROWS_TABLE = "headerless_rows"
LAYOUTS_TABLE = "headerless_layouts"

# A column is treated as missing from a file if no unassigned position reaches this support.
_MIN_SUPPORT = 0.2
_STEPS_PER_DECADE = 5
# Assumed frequency of any given text pattern in a non-standard column.
_STRAY_RATE = 0.005


def load_headerless_lines(lines: DataFrame, star: Star, store: TableStore) -> DataFrame:
    """Publish the lines as standard string columns and return each file's column positions.

    A file's width is its most common field count, using the larger on ties. Empty, malformed and
    wider lines are dropped and their count is logged; shorter lines are padded. ``position`` is
    1-based and null for a missing column; ``n_values`` is the column's non-null count.
    """
    # Line number 1 is reserved for a header.
    lines = lines.withColumn("line_no", F.col("line_no") + 1)
    with scratch_scope(store.spark):
        widths = materialize(_infer_file_widths(lines))
        valid_lines = split_lines(lines, widths).where(
            F.col("shape").isin(*KEPT_SHAPES)
        )
        layouts = materialize(
            _infer_layouts(
                widths,
                _compute_column_support(valid_lines, _compute_feature_shares(star)),
            )
        )
        with reporting_dropped_lines() as dropped:
            parsed_lines = counting_dropped(split_lines(lines, layouts), dropped)
            records = kept_records(parsed_lines, STANDARD_COLUMNS)
            store.commit(replace={ROWS_TABLE: records, LAYOUTS_TABLE: layouts})

    counts = [F.count(name).alias(name) for name in STANDARD_COLUMNS]
    report_rows = [
        (name, F.col("position")[name] + 1, F.col(name)) for name in STANDARD_COLUMNS
    ]
    return (
        store.read(ROWS_TABLE)
        .groupBy("file_id")
        .agg(*counts)
        .join(store.read(LAYOUTS_TABLE), "file_id")
        .select(
            "file_id", stack_rows(["column_name", "position", "n_values"], report_rows)
        )
    )


def load_headerless_files(
    spark: SparkSession, input_dir: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a directory of headerless CSV files, using the warehouse in ``data_dir`` as reference."""
    star = open_star(spark, data_dir)
    store = TableStore(spark, output)
    return load_headerless_lines(read_lines(spark, input_dir), star, store)


def headerless_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the incoming CSV lines, skipping headers and inferring columns from the values."""
    lines = read_table(spark, data_dir, CLEANED_LINES).where(F.col("line_no") != 1)
    return load_headerless_lines(
        lines, open_star(spark, data_dir), TableStore(spark, output)
    )


def _infer_file_widths(lines: DataFrame) -> DataFrame:
    width = F.array_size(split_quoted(F.col("line"), ",")).alias("width")
    counts = lines.where(F.col("line") != "").groupBy("file_id", width).count().dropna()
    return counts.groupBy("file_id").agg(
        F.max(F.struct("count", "width")).width.alias("width")
    )


def _with_value_features(values: DataFrame) -> DataFrame:
    """Add two features for each ``value``: its ``exact`` text (null for numbers) and its ``form``.

    For numbers, ``form`` is the magnitude and significant digit count. For text, it is the pattern
    of uppercase letters, lowercase letters, digits and punctuation.
    """
    value, number = F.col("value"), F.col("number")
    digits = F.btrim(F.regexp_replace(number.cast("string"), r"\.|E.*", ""), F.lit("0"))
    magnitude = F.floor(F.log10(number) * _STEPS_PER_DECADE)
    pattern = value
    for regex, replacement in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        ("[0-9]", "9"),
    ):
        pattern = F.regexp_replace(pattern, regex, replacement)
    exact = F.when(number.isNull(), F.concat(F.lit("="), value))
    form = F.when(number.isNull(), F.concat(F.lit("~"), pattern))
    form = form.otherwise(F.concat_ws("/", magnitude, F.length(digits)))
    parsed = with_column_no_pushdown(
        values, "number", F.abs(coerce_float(F.replace(value, F.lit(","))))
    )
    return parsed.withColumns({"exact": exact, "form": form})


def _compute_feature_shares(star: Star) -> DataFrame:
    """Compute the distribution (``shares``) of each feature (``clue``) over the standard columns.

    Counts are normalized per column, as if all columns were equally populated.
    """
    standard_names = {
        warehouse_name: name for name, warehouse_name in WAREHOUSE_NAMES.items()
    }
    fact_values = [
        (standard_names.get(c, c), F.col(c).cast("string"))
        for c in ("movie_name", *MEASURES)
    ]
    foreign_keys = [
        (
            standard_names.get(link.value, link.value),
            link.dimension.name,
            F.col(link.key),
        )
        for link in LINKS
    ]
    foreign_keys.append(("year", "years", F.col(DIM_DATE.key)))
    year = F.col("release_year").cast("string")
    years = star[DIM_DATE].select(F.lit("years"), DIM_DATE.key, year)

    def unpivot_and_count(columns: list[str], rows: list[tuple]) -> DataFrame:
        return star.facts.select(stack_rows(columns, rows)).groupBy(*columns).count()

    members = read_dimension_members(star, MOVIE_STAR.dimensions).union(years)
    member_counts = unpivot_and_count(
        ["column", "table_name", "member_id"], foreign_keys
    ).join(
        members.withColumnRenamed("member_name", "value"), ["table_name", "member_id"]
    )
    value_counts = union_all(
        [
            unpivot_and_count(["column", "value"], fact_values),
            member_counts.drop("table_name", "member_id"),
        ]
    )
    # Count patterns once per distinct value: they only score unseen text, which is more likely in
    # high-cardinality columns.
    is_pattern = F.col("clue").startswith("~")
    weight = F.when(is_pattern, 1).otherwise(F.col("count"))
    count_exprs = [
        F.sum(F.when(F.col("column") == name, weight).otherwise(0)).alias(name)
        for name in STANDARD_COLUMNS
    ]
    features = _with_value_features(value_counts).withColumn(
        "clue", F.explode(F.array("exact", "form"))
    )
    feature_counts = materialize(
        features.dropna(subset="clue").groupBy("clue").agg(*count_exprs)
    )

    column_totals = (
        feature_counts.where(~is_pattern).groupBy().sum(*STANDARD_COLUMNS).first()
    )
    rates = [
        F.col(name) / (n_values or 1)
        for name, n_values in zip(STANDARD_COLUMNS, column_totals)
    ]
    total_rate = sum(rates) + F.when(is_pattern, _STRAY_RATE).otherwise(0)
    feature_rates = feature_counts.select(
        "clue", F.array(*rates).alias("rates"), total_rate.alias("total")
    )
    return feature_rates.select(
        "clue", F.transform("rates", lambda r: r / F.col("total")).alias("shares")
    )


def _compute_column_support(
    valid_lines: DataFrame, feature_shares: DataFrame
) -> DataFrame:
    """Compute each column's ``support``, its mean feature share, per file and 0-based position."""
    fields = valid_lines.select(
        "file_id", F.posexplode("fields").alias("place", "field")
    )
    value_counts = fields.groupBy("file_id", "place", "field").count()
    cleaned = value_counts.withColumn(
        "value", clean(null_if_missing(F.col("field")))
    ).dropna()
    grouped = _with_value_features(cleaned).groupBy("file_id", "place", "exact", "form")
    feature_counts = grouped.agg(F.sum("count").alias("n"))
    for feature in ("exact", "form"):
        feature_counts = null_safe_join(
            feature_counts, feature_shares.toDF(feature, f"by_{feature}"), [feature]
        )

    shares = F.coalesce("by_exact", "by_form")
    support = [
        (name, F.sum(F.col("n") * shares[index]) / F.sum("n"))
        for index, name in enumerate(STANDARD_COLUMNS)
    ]
    return feature_counts.groupBy("file_id", "place").agg(
        stack_rows(["column", "support"], support)
    )


def _infer_layouts(widths: DataFrame, support: DataFrame) -> DataFrame:
    """Greedily match each file's columns to positions one-to-one, by descending support."""

    def assign_if_available(acc: Column, candidate: Column) -> Column:
        has_conflict = F.exists(
            acc, lambda p: (p.column == candidate.column) | (p.place == candidate.place)
        )
        return F.when(has_conflict, acc).otherwise(F.array_append(acc, candidate))

    candidate = F.struct((-F.round("support", 9)).alias("doubt"), "place", "column")
    candidates = F.sort_array(F.collect_list(candidate))
    assignments = F.aggregate(
        candidates, F.slice(candidates, 1, 0), assign_if_available
    )
    eligible = support.where(F.col("support") >= _MIN_SUPPORT)
    file_assignments = widths.join(
        eligible.groupBy("file_id").agg(assignments.alias("pairs")), "file_id", "left"
    )
    position_by_column = F.map_from_arrays("pairs.column", "pairs.place")
    position = F.struct(
        *[position_by_column[name].alias(name) for name in STANDARD_COLUMNS]
    )
    return file_assignments.select("file_id", "width", position.alias("position"))
