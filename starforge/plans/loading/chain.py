"""End-to-end pipeline: clean raw files, load the warehouse and run a report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starforge.movies import MOVIE_STAR, RAW_LINES
from starforge.plans.ingest.raw_cleaning import CLEANED_TABLE, clean_lines
from starforge.plans.loading.flat import load_flat_lines
from starforge.plans.loading.star import load_lines
from starforge.plans.reports.top_grossing import top_grossing
from starforge.scratch import scratch_scope
from starforge.sources.store import LoadId, TableStore
from starforge.sources.tables import read_table
from starforge.sources.text_files import read_lines
from starforge.warehouse import Warehouse

_log = logging.getLogger(__name__)


class Delivery:
    """A named batch of raw lines to load into the warehouse at ``location``.

    Each stage is idempotent per delivery name and can run independently in any process. Rerunning
    an interrupted pipeline skips completed stages, so no fact is loaded twice.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.warehouse = Warehouse(TableStore(spark, location), MOVIE_STAR)
        name_hash = sha256(name.encode()).hexdigest()
        self.cleaned = TableStore(
            spark, f"{self.warehouse.store.location}/deliveries/{name_hash}"
        )

    def run(self, read_raw: Callable[[], DataFrame], flat: bool = False) -> DataFrame:
        """Run all stages (the flat load is optional) and return the ten highest-grossing movies."""
        self.clean(read_raw)
        self.load_star()
        if flat:
            self.load_flat()
        return top_grossing(self.warehouse.star)

    def clean(self, read_raw: Callable[[], DataFrame]) -> None:
        """Clean the lines returned by ``read_raw``, write the CSV and quarantine invalid lines."""
        if CLEANED_TABLE in self.cleaned:
            _log.warning(
                "%s was cleaned before; new files need a new delivery name.", self.name
            )
            return
        with scratch_scope(self.spark):
            clean_lines(read_raw(), self.cleaned)

    def load_star(self) -> None:
        """Append the cleaned CSV to the star schema."""
        load_id = LoadId(f"star:{self.name}")
        if not self.warehouse.store.has_committed(load_id):
            with scratch_scope(self.spark):
                load_lines(
                    self._read_cleaned(), self.warehouse, load_id, rejoin_dates=True
                )

    def load_flat(self) -> None:
        """Append the cleaned CSV to the flat table."""
        load_id = LoadId(f"flat:{self.name}")
        if not self.warehouse.store.has_committed(load_id):
            with scratch_scope(self.spark):
                load_flat_lines(
                    self._read_cleaned(),
                    self.warehouse.store,
                    load_id,
                    rejoin_dates=True,
                )

    def _read_cleaned(self) -> DataFrame:
        if CLEANED_TABLE not in self.cleaned:
            raise LookupError(f"The delivery {self.name} has not been cleaned yet.")
        return read_lines(self.spark, self.cleaned.paths(CLEANED_TABLE))


def run_top_grossing_pipeline(
    spark: SparkSession,
    input_dir: str,
    location: str,
    name: str | None = None,
    flat: bool = False,
) -> DataFrame:
    """Run the pipeline on a directory of raw files. The delivery name defaults to ``input_dir``."""
    delivery = Delivery(spark, name or str(input_dir), location)
    return delivery.run(lambda: read_lines(spark, input_dir), flat)


def raw_to_top_grossing(
    spark: SparkSession, data_dir: str, output: str | None = None, flat: bool = False
) -> DataFrame:
    """Clean the raw lines, load the star schema and return the ten highest-grossing movies."""
    delivery = Delivery(spark, str(data_dir), output)
    return delivery.run(lambda: read_table(spark, data_dir, RAW_LINES), flat)
