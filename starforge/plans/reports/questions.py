"""SQL access to the star schema for analysts and BI tools."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Table
from starforge.movies import FLAT_MOVIES, MOVIE_STAR
from starforge.operators.columns import union_all
from starforge.operators.star import Star
from starforge.plans.inputs import open_star

# Each query returns a subject and a numeric value, and is portable across most SQL dialects.
SAVED_QUERIES = {
    "movies per audience rating": """
        SELECT rating_code, count(*)
        FROM fact_movies JOIN dim_rating USING (rating_id)
        GROUP BY rating_code
    """,
    "mean gross per country": """
        SELECT country_name, avg(gross)
        FROM fact_movies JOIN dim_country USING (country_id)
        WHERE gross > 0 AND country_name <> 'not mentioned'
        GROUP BY country_name
    """,
    "mean runtime per genre": """
        SELECT genre_name, avg(runtime)
        FROM fact_movies JOIN dim_genre USING (genre_id)
        WHERE runtime > 0
        GROUP BY genre_name
    """,
    "share of profitable movies per release month": """
        SELECT release_month, avg(CASE WHEN gross > budget THEN 1 ELSE 0 END)
        FROM fact_movies JOIN dim_date USING (date_id)
        WHERE budget > 0 AND gross > 0 AND release_month IS NOT NULL
        GROUP BY release_month
    """,
    "billion-grossing movies per company": """
        SELECT company_name, count(*)
        FROM fact_movies JOIN dim_company USING (company_id)
        WHERE gross >= 1000000000 AND company_name <> 'not mentioned'
        GROUP BY company_name
    """,
    "movies that one person directed, wrote and starred in": """
        SELECT person_name, count(*)
        FROM fact_movies JOIN dim_person ON director_id = person_id
        WHERE director_id = writer_id AND director_id = star_id AND person_name <> 'not mentioned'
        GROUP BY person_name
    """,
}


def register_views(star: Star, tables: Iterable[Table]) -> None:
    """Register each given warehouse table as a temporary view with the same name."""
    for table in tables:
        star[table].createOrReplaceTempView(table.name)


def run_query(
    spark: SparkSession,
    star: Star,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL on the star schema and flat table, binding ``:name`` from ``parameters``."""
    # A warehouse may hold only the star schema or only the flat table, so skip unreferenced tables.
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = [*star.spec.tables, FLAT_MOVIES]
    register_views(star, [table for table in tables if table.name in tokens])
    return spark.sql(query, args=dict(parameters or {}))


def warehouse_sql_questions(
    spark: SparkSession, data_dir: str, questions: Mapping[str, str] = SAVED_QUERIES
) -> DataFrame:
    """Run named SQL queries on the star schema, returning (question, subject, value) rows."""
    register_views(open_star(spark, data_dir), MOVIE_STAR.tables)
    return union_all(
        spark.sql(query)
        .toDF("subject", "value")
        .select(
            F.lit(question).alias("question"),
            F.col("subject").cast("string"),
            F.col("value").cast("double"),
        )
        for question, query in questions.items()
    )
