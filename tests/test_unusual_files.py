"""Test CSV files with multiline fields or no header. The malformed files are synthetic."""

import csv

import pytest
from starforge.plans.ingest.headerless import headerless_file_load
from starforge.plans.loading.multiline import load_multiline_files
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from tests.support import rows, write_files


def test_multiline_files_load_into_star_schema_and_flat_table(
    spark, tmp_path, output, caplog
):
    input_dir = write_files(
        tmp_path / "csv",
        a='ref,name,company\nr1,"Two:\nLines","Kite,\r\nInc."\nr2,"Too\nwide",Kite,x\n',
        b="Gross,Movie Name\n5,Plain\n",
    )
    facts_df = load_multiline_files(
        spark, input_dir, output, flat=True, extra_columns=["ref"]
    )
    assert rows(
        facts_df.select("movie_id", "ref", "movie_name", "company_name", "gross")
    ) == [
        (1, "r1", "Two:\nLines", "Kite,\r\nInc.", None),
        (2, None, "Plain", None, 5),
    ]
    flat_df = TableStore(spark, output).read("movies")
    assert rows(flat_df["id", "name"]) == [(1, "Two:\nLines"), (2, "Plain")]
    assert "'n_wide': 1" in caplog.text
