"""Access to the raw input tables of a source folder.

A source folder holds one Parquet dataset per raw table (``results.parquet``,
``races.parquet`` ...).  :class:`SourceTables` reads them and exposes typed
views built by :mod:`pitlane.sources.loaders`; everything stays lazy, so each
report only scans the columns it needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitlane.sources import loaders
from pitlane.sources.scan import read_raw


class SourceTables:
    """Raw and typed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str, ordered: bool = False) -> DataFrame:
        """A raw table as scanned; ``ordered`` tags rows with their file position."""
        return read_raw(self.spark, self.source_dir, name, ordered)

    # Typed tables for reports.  Serial ids are left out: reports join on the
    # text keys, and numbering rows costs a materialisation.
    @cached_property
    def results(self) -> DataFrame:
        return loaders.load_results(self.raw("results"))

    @cached_property
    def races(self) -> DataFrame:
        return loaders.load_races(self.raw("races"))

    @cached_property
    def circuits(self) -> DataFrame:
        return loaders.load_circuits(self.raw("circuits"))

    @cached_property
    def drivers(self) -> DataFrame:
        return loaders.load_drivers(self.raw("drivers"), ids=False)

    @cached_property
    def constructors(self) -> DataFrame:
        return loaders.load_constructors(self.raw("constructors"), ids=False)

    @cached_property
    def countries(self) -> DataFrame:
        return loaders.load_countries(self.raw("countries", ordered=True))

    @cached_property
    def constructor_standings(self) -> DataFrame:
        return loaders.load_constructor_standings(self.raw("constructor_standings"))

    @cached_property
    def driver_standings(self) -> DataFrame:
        return loaders.load_driver_standings(self.raw("driver_standings"))

    @cached_property
    def cities(self) -> DataFrame:
        return loaders.load_cities(self.raw("cities"))

    @cached_property
    def airports(self) -> DataFrame:
        """Airports as delivered (type as text); the radius join needs no type ids."""
        return self.raw("airports")

    @cached_property
    def access_events(self) -> DataFrame:
        return self.raw("access_events")

    @cached_property
    def write_requests(self) -> DataFrame:
        return self.raw("write_requests")
