"""Source schemas, warehouse tables and shared constants for the movie catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starforge.model import Dimension, DimensionLink, StarSpec, Table, build_schema
from starforge.operators.cleaning import with_calendar

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()

# Placeholder for an unknown person, country or company.
NOT_MENTIONED = "not mentioned"

# Source columns as delivered by providers, in file order.
STANDARD_COLUMNS = (
    "name",
    "rating",
    "genre",
    "year",
    "released",
    "score",
    "votes",
    "director",
    "writer",
    "star",
    "country",
    "budget",
    "gross",
    "company",
    "runtime",
)

# Output schema of the cleaning step, which splits the release label into two columns at its comma.
CLEANED_SCHEMA = build_schema(
    movie_name=TEXT,
    rating_target_audience=TEXT,
    genre=TEXT,
    release_year=LONG,
    release_date=TEXT,
    release_year_and_country=TEXT,
    score=DOUBLE,
    votes=DOUBLE,
    director=TEXT,
    writer=TEXT,
    star=TEXT,
    country=TEXT,
    budget=LONG,
    gross=DOUBLE,
    company=TEXT,
    runtime=TEXT,
)
CLEANED_COLUMNS = tuple(CLEANED_SCHEMA.fieldNames())

# Maps cleaned column names to their standard equivalents.
CLEANED_TO_STANDARD_COLUMNS = {
    "movie_name": "name",
    "rating_target_audience": "rating",
    "release_year": "year",
    "release_date": "released",
}

MEASURE_TYPES = {
    "score": DOUBLE,
    "votes": LONG,
    "budget": LONG,
    "gross": LONG,
    "runtime": INT,
}
MEASURES = tuple(MEASURE_TYPES)

# Defaults that the cleaning step writes for missing fields.
FILL_VALUES = dict.fromkeys(MEASURES, "0") | dict.fromkeys(
    ("release_year_and_country", "director", "writer", "star", "country", "company"),
    NOT_MENTIONED,
)

_LINES_SCHEMA = build_schema(line_id=LONG, file_id=LONG, line_no=LONG, line=TEXT)
RAW_LINES = Table("raw_movie_lines", _LINES_SCHEMA)
CLEANED_LINES = Table("cleaned_movie_lines", _LINES_SCHEMA)
FEED = Table(
    "movie_feed",
    build_schema(
        row_id=LONG,
        received_at=TimestampNTZType(),
        updated_at=TimestampNTZType(),
        **dict.fromkeys(CLEANED_COLUMNS, TEXT),
    ),
)

FLAT_MOVIES = Table(
    "movies",
    build_schema(
        id=LONG, **dict.fromkeys(STANDARD_COLUMNS, TEXT) | MEASURE_TYPES | {"year": INT}
    ),
)

DIM_GENRE = Dimension(
    "dim_genre",
    build_schema(genre_id=LONG, genre_name=TEXT),
    "genre_name",
    code_list=True,
)
DIM_RATING = Dimension(
    "dim_rating",
    build_schema(rating_id=LONG, rating_code=TEXT),
    "rating_code",
    code_list=True,
)
DIM_COUNTRY = Dimension(
    "dim_country",
    build_schema(country_id=LONG, country_name=TEXT),
    "country_name",
    code_list=True,
)
DIM_COMPANY = Dimension(
    "dim_company", build_schema(company_id=LONG, company_name=TEXT), "company_name"
)
DIM_PERSON = Dimension(
    "dim_person", build_schema(person_id=LONG, person_name=TEXT), "person_name"
)
DIM_DATE = Dimension(
    "dim_date",
    build_schema(
        date_id=LONG,
        full_date=DateType(),
        release_year=INT,
        release_month=INT,
        release_day=INT,
        quarter=INT,
        release_label=TEXT,
    ),
    "release_label",
    describe=partial(with_calendar, label="release_label"),
    gapless=True,
)
NAME_DIMENSIONS = (DIM_GENRE, DIM_RATING, DIM_COUNTRY, DIM_COMPANY, DIM_PERSON)

GENRE = DimensionLink("genre", DIM_GENRE, "genre_name")
RATING = DimensionLink("rating", DIM_RATING, "rating_code")
COUNTRY = DimensionLink("country", DIM_COUNTRY, "country_name")
COMPANY = DimensionLink("company", DIM_COMPANY, "company_name")
DIRECTOR = DimensionLink("director", DIM_PERSON, "director")
WRITER = DimensionLink("writer", DIM_PERSON, "writer")
STAR = DimensionLink("star", DIM_PERSON, "star")
DATE = DimensionLink("date", DIM_DATE, "release_label")
ROLES = (DIRECTOR, WRITER, STAR)
NAME_LINKS = (GENRE, RATING, COUNTRY, COMPANY, *ROLES)
LINKS = (*NAME_LINKS, DATE)
MEMBER_COLUMNS = tuple(link.value for link in LINKS)

FACT_MOVIES = Table(
    "fact_movies",
    build_schema(
        movie_id=LONG,
        movie_name=TEXT,
        **{link.key: LONG for link in LINKS},
        **MEASURE_TYPES,
    ),
)
MOVIE_STAR = StarSpec(FACT_MOVIES, LINKS)

# Providers supply no movie ID, so records are matched on these columns using null-safe equality.
NATURAL_KEY = ("movie_name", "director", "release_label")
