"""Small tables where nearly every row is an edge case. All data and corruption are synthetic."""

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from starforge.movies import CLEANED_COLUMNS, MEASURES, STANDARD_COLUMNS

LARGE_INT = 2**40
NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

MISSING = [None, "", " ", "nan", " NaN ", "NA", "null", "#N/A", "\x1c", "not mentioned"]
TITLES = [
    "Heat",
    "HEAT",
    " Heat",
    "Stop, Go",
    'Say "Hi"',
    "A;B",
    "#1",
    "C:\\",
    "x" * 3000,
    "🎬",
]
TITLES += ["Stray\rReturn", "Nul\0Byte"]
GENRES = ["Drama", "drama", "Comédie", "Comedie", "Sci-Fi"]
RATINGS = ["R", "PG", "pg"]
COUNTRIES = ["Peru", "Korea, South", "not mentioned"]
COMPANIES = [
    "Kite, Inc.",
    "Kit",
    "Acme, Ltd.",
    "Acmo, LLC",
    "Acm",
    "X, Y",
    "",
    "not mentioned",
]
PEOPLE = [
    "Ann Lee",
    "ann lee",
    "Ann  Lee",
    "Anne Lee",
    "Ann Le",
    "Nan Lee",
    "René",
    f"Rene{ACUTE}",
]
PEOPLE += ["Bo", "B", "Bo🎬", "Cy Young", f"Cy{NBSP}Young", "not mentioned"]
LABELS = [
    "June 5, 1995",
    "jun  05, 1995",
    "1995-6-5",
    "05-JUN-1995",
    "6/5/1995",
    "6/5/95",
    "TBA",
]
LABELS += [
    "May 4",
    "May 4, 1990 (Peru)",
    'May 4, 1990 (Peru)"',
    "1992 (A (B))",
    "0001-01-01",
]
LABELS += ["0000-01-01", "February 30, 1995", "Sept 5, 1995", f"May{NBSP}4, 2019"]
LABELS += ["()", "1582-10-10"]
LABEL_ENDS = [" 1990 (Peru)", "1990", ' 2019 (nan)"', None, None, None, "not mentioned"]
NUMBERS = [
    "7",
    "7.0",
    "0",
    "-3",
    "+12.9",
    "1,234",
    "1e3",
    ".5",
    "6.",
    " 8 ",
    f"9{NBSP}",
]
NUMBERS += [
    "$5",
    "1d",
    "inf",
    "1e999",
    str(2**31),
    str(2**63),
    str(-(2**63)),
    "١٢",
    "1_0",
]


def generate_edge_case_tables():
    """Generate rows for every input table, keyed by table name."""
    rng = Random(7)
    return {
        **_generate_star(rng),
        "movie_feed": _generate_feed(rng),
        "raw_movie_lines": _number_lines(rng, _generate_raw_files(rng)),
        "cleaned_movie_lines": _number_lines(rng, _generate_csv_files(rng)),
    }


def _generate_record(rng):
    values_by_column = dict.fromkeys(("release_year", *MEASURES), NUMBERS) | {
        "movie_name": TITLES,
        "rating_target_audience": [*RATINGS, "G"],
        "genre": [*GENRES, "\tNew\N{IDEOGRAPHIC SPACE}"],
        "release_date": LABELS,
        "release_year_and_country": LABEL_ENDS,
        "director": PEOPLE[:3],
        "writer": [*PEOPLE, "New One"],
        "star": [*PEOPLE, "New One", "New Two"],
        "country": [*COUNTRIES, "Chad"],
        "company": [*COMPANIES, "New Films"],
    }
    return {
        name: rng.choice(MISSING if rng.random() < 0.15 else values_by_column[name])
        for name in CLEANED_COLUMNS
    }


def _generate_feed(rng):
    feed = []
    for i in range(240):
        record = _generate_record(rng)
        if i % 3 == 0:
            record |= {"movie_name": "Heat", "director": None, "release_date": "TBA"}
            record |= dict.fromkeys(MEASURES, rng.choice(["1", "2", None]))
        received_at = datetime(2025, 3, 9) + timedelta(minutes=30 * rng.randrange(12))
        delay = rng.choice([None, 0, -1, 3600, 86400, 86400.000001])
        updated_at = None if delay is None else received_at - timedelta(seconds=delay)
        record = (
            rng.choice(feed) if i % 7 == 6 else {**record, "updated_at": updated_at}
        )
        feed.append({**record, "row_id": i * i * LARGE_INT, "received_at": received_at})
    rng.shuffle(feed)
    return feed


def _generate_star(rng):
    def assign_keys(names):
        return [(LARGE_INT + 2 * i, name) for i, name in enumerate(names)]

    def sample_foreign_key(members):
        # Dangling keys fall in a gap or just above the maximum, where new keys would be allocated.
        keys = [member[0] for member in members]
        return rng.choice(
            [None, LARGE_INT + 1, max(keys) + 1] if rng.random() < 0.15 else keys
        )

    dates = []
    for key, label in assign_keys([*LABELS[:12], *LABELS[:8], None, None]):
        day = date(rng.choice([1989, 1990, 1995, 2017, 2019]), rng.choice([1, 6]), 5)
        parts = [day, day.year, day.month, day.day, (day.month + 2) // 3]
        dates.append(
            (key, *[None if rng.random() < 0.25 else part for part in parts], label)
        )
    dimensions = {
        "dim_genre": assign_keys(GENRES),
        "dim_rating": assign_keys(RATINGS),
        "dim_country": assign_keys(COUNTRIES),
        "dim_company": assign_keys(COMPANIES),
        "dim_person": assign_keys(PEOPLE),
        "dim_date": dates,
    }
    links = {
        name: f"dim_{name}"
        for name in ("genre", "rating", "country", "company", "date")
    }
    links |= dict.fromkeys(("director", "writer", "star"), "dim_person")
    amounts = [None, 0, -5, 1, 999, 1000, 1000, 1500, 2500, 4000, 5 * 10**14]
    facts = [
        {
            "movie_id": LARGE_INT + 3 * i,
            "movie_name": rng.choice([None, "", "Two\nLines", *TITLES]),
            **{
                f"{link}_id": sample_foreign_key(dimensions[table])
                for link, table in links.items()
            },
            "score": rng.choice([None, 0.0, nan, inf, -inf, 2.5, 6.1, 7.0, 7.0, 9.9]),
            **{name: rng.choice(amounts) for name in ("votes", "budget", "gross")},
            "runtime": rng.choice([None, 0, 90, 120, 2**31 - 1]),
        }
        for i in range(300)
    ]
    rng.shuffle(facts)
    return {**dimensions, "fact_movies": facts}


def _quote(value):
    return '"' + (value or "").replace('"', '""') + '"'


def _maybe_corrupt_line(rng, line, separator):
    pos = rng.randrange(len(line) + 1)
    corrupted = [
        "",
        line[:pos],
        line + separator,
        f'{line[:pos]}"{line[pos:]}',
        f"{line},,,",
        '"',
    ]
    return rng.choice(corrupted) if rng.random() < 0.25 else line


def _generate_raw_files(rng):
    def generate_line():
        fields = _generate_record(rng)
        del fields["release_year_and_country"]
        fields["release_date"] = rng.choice(LABELS[:2] * 4 + LABELS)
        for name in ("release_year", *MEASURES):
            fields[name] = fields[name] if rng.random() < 0.1 else str(rng.randrange(4))
        unquoted = ("movie_name", "release_year", "score", "votes", "budget", "runtime")
        text = ";".join(
            (value or "") if name in unquoted else _quote(value)
            for name, value in fields.items()
        )
        return _maybe_corrupt_line(rng, text + "," * (2 - text.count(",")), ";")

    header = ";".join(["name", *map(_quote, STANDARD_COLUMNS[1:])]) + ",,"
    return [
        [header],
        [header, header, ",,"],
        *[[header, *[generate_line() for _ in range(100)]]] * 2,
    ]


def _generate_csv_files(rng):
    def format_field(value):
        return _quote(value) if rng.random() < (0.9 if "," in value else 0.2) else value

    def generate_file(header, columns):
        lines = [header]
        for _ in range(30):
            record = _generate_record(rng)
            fields = [format_field(record.get(name) or "") for name in columns]
            lines.append(_maybe_corrupt_line(rng, ",".join(fields), ","))
        return lines

    standard_fields = [
        name for name in CLEANED_COLUMNS if name != "release_year_and_country"
    ]
    return [
        generate_file(",".join(CLEANED_COLUMNS), CLEANED_COLUMNS),
        generate_file(",".join(reversed(STANDARD_COLUMNS)), standard_fields[::-1]),
        generate_file(
            ' Movie Name ,"GENRE",genre,Notes',
            ["movie_name", "genre", "country", "notes"],
        ),
        generate_file("movie_name,name,gross", ["company", "movie_name", "gross"]),
        generate_file('"name,genre', ["movie_name", "genre"]),
        generate_file("", ["movie_name"]),
        generate_file(None, ["movie_name"]),
        ["name,genre"],
    ]


def _number_lines(rng, files):
    lines = [
        (LARGE_INT * file_id + 5 * line_no, file_id, line_no, line)
        for file_id, file_lines in enumerate(files)
        for line_no, line in enumerate(file_lines, 1)
        if line is not None
    ]
    rng.shuffle(lines)
    return lines
