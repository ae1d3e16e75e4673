"""Writing the typed warehouse: single tables, full rebuilds and row counts.

A warehouse is a folder with one Parquet dataset per table.  A full rebuild
writes every table into a new version folder and only then records the
version in ``_versions``; readers take the newest recorded version, so a
failed or half-finished rebuild is never seen and a rerun replaces the
previous warehouse instead of appending to it.  Old versions are left in
place for the operator to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import scratch_path

VERSIONS = "_versions"


def run_id() -> str:
    """A sortable, unique name for one run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def resolve(spark: SparkSession, warehouse_dir: str | None) -> str:
    """The warehouse folder to use: the given one, else a new folder in shared scratch."""
    return warehouse_dir.rstrip("/") if warehouse_dir else scratch_path(spark, "warehouse")


def is_missing(spark: SparkSession, path: str) -> bool:
    """Whether nothing exists at ``path``; a damaged table is not missing."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return True
        raise
    return False


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such folder."""
    return None if is_missing(spark, path) else spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the written table.

    Spark commits the folder only when every task succeeded, so a job that
    fails (for example on a text that breaks a strict number rule) leaves
    no table behind.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Record ``version`` as complete; called after all of its tables are written."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode(
        "errorifexists").json(f"{root}/{VERSIONS}/{version}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None when there is none."""
    recorded = read_json_if_exists(spark, f"{root}/{VERSIONS}/*")
    if recorded is None:
        return None
    newest = recorded.agg(F.max("version").alias("v")).first()["v"]
    return f"{root}/{newest}" if newest else None


def read_json_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return None if is_missing(spark, path) else spark.read.schema("version string").json(path)


def row_counts(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """(table_name, n_rows) of the listed tables of a warehouse folder.

    Counting a Parquet table reads only file footers.
    """
    parts = [spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- full rebuild ------------------------------------------------------------

#: Tables a rebuild writes, in the order their counts are reported.
REBUILT_TABLES = ["continents", "countries", "circuits", "constructors", "drivers", "races", "results",
                  "constructor_standings", "driver_standings", "cities", "airports", "airport_types",
                  "seasons", "users", "users_log"]

#: Tables the post-load check counts.
CHECKED_TABLES = ["continents", "countries", "cities", "airports", "circuits", "drivers",
                  "constructors", "races", "users", "users_log"]


def typed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every warehouse table built lazily from the raw tables of ``source_dir``.

    Serial ids are assigned here (teams in file order; other tables in scan
    order).  Nothing is written.
    """
    from pitlane.plans import accounts
    from pitlane.sources import loaders
    from pitlane.sources.scan import read_raw

    def raw(name: str, ordered: bool = False) -> DataFrame:
        return read_raw(spark, source_dir, name, ordered)

    races = loaders.load_races(raw("races"))
    airport_types = loaders.load_airport_types(raw("airports"))
    drivers = loaders.load_drivers(raw("drivers"))
    constructors = loaders.load_constructors(raw("constructors", True))
    return {
        "continents": loaders.load_continents(spark),
        "countries": loaders.load_countries(raw("countries", True)),
        "circuits": loaders.load_circuits(raw("circuits")),
        "constructors": constructors,
        "drivers": drivers,
        "races": races,
        "results": with_serial_ids(loaders.load_results(raw("results"))),
        "constructor_standings": with_serial_ids(loaders.load_constructor_standings(raw("constructor_standings"))),
        "driver_standings": with_serial_ids(loaders.load_driver_standings(raw("driver_standings"))),
        "cities": loaders.load_cities(raw("cities")),
        "airports": loaders.load_airports(raw("airports"), airport_types),
        "airport_types": airport_types,
        "seasons": loaders.load_seasons(races),
        "users": accounts.accounts_from_ids(constructors, drivers),
        "users_log": accounts.empty_log(spark),
    }


def with_serial_ids(df: DataFrame) -> DataFrame:
    """Number a freshly scanned fact table 1..n in scan order (no sort, no checkpoint)."""
    from pitlane.operators.ids import assign_ids
    return assign_ids(df, scan_order=True)


def rebuild_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str,
                      parallel_writes: int = 4) -> DataFrame:
    """Load every raw table into a new warehouse version and publish it.

    Input checks that must stop the load (a country code held by two ids,
    a number text breaking a strict rule, a taken login) fail before the
    version is published, so readers keep the previous warehouse.  The
    tables are independent, so up to ``parallel_writes`` of them are written
    at once (Spark runs jobs from several driver threads side by side).
    Returns (table_name, n_rows) of the published version.
    """
    from pitlane.plans import accounts
    from pitlane.sources import loaders

    root = warehouse_root.rstrip("/")
    version = run_id()
    folder = f"{root}/{version}"
    tables = typed_tables(spark, source_dir)
    loaders.check_country_codes(tables["countries"])
    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for done in [pool.submit(write, name) for name in REBUILT_TABLES]:
            done.result()
    accounts.check_logins(spark.read.parquet(f"{folder}/users"))
    publish_version(spark, root, version)
    return row_counts(spark, folder, REBUILT_TABLES)


def table_row_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Row counts of the ten checked tables of the current warehouse version."""
    folder = current_version(spark, warehouse_root)
    if folder is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_root}")
    return row_counts(spark, folder, CHECKED_TABLES).orderBy("table_name")


# --- report export -------------------------------------------------------------

def export_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON records, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """One JSON folder per report; returns (report_name, n_records) read back from the files."""
    out = out_dir.rstrip("/")
    for name, df in reports.items():
        export_json(df, f"{out}/{name}")
    parts = [spark.read.text(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_records"))
             .select(F.lit(name).alias("report_name"), "n_records") for name in reports]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --- Reference SQL (DuckDB dialect; raw tables registered as views) -----------

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('continents', 7),
  ('countries', (SELECT COUNT(DISTINCT id) FROM countries)),
  ('cities', (SELECT COUNT(*) FROM cities)),
  ('airports', (SELECT COUNT(*) FROM airports)),
  ('circuits', (SELECT COUNT(*) FROM circuits)),
  ('drivers', (SELECT COUNT(*) FROM drivers)),
  ('constructors', (SELECT COUNT(*) FROM constructors)),
  ('races', (SELECT COUNT(*) FROM races)),
  ('users', 1 + (SELECT COUNT(*) FROM constructors) + (SELECT COUNT(*) FROM drivers)),
  ('users_log', 0)) AS t(table_name, n_rows)"""

REBUILD_WAREHOUSE_SQL = """
SELECT * FROM (VALUES
  ('continents', 7),
  ('countries', (SELECT COUNT(DISTINCT id) FROM countries)),
  ('circuits', (SELECT COUNT(*) FROM circuits)),
  ('constructors', (SELECT COUNT(*) FROM constructors)),
  ('drivers', (SELECT COUNT(*) FROM drivers)),
  ('races', (SELECT COUNT(*) FROM races)),
  ('results', (SELECT COUNT(*) FROM results)),
  ('constructor_standings', (SELECT COUNT(*) FROM constructor_standings)),
  ('driver_standings', (SELECT COUNT(*) FROM driver_standings)),
  ('cities', (SELECT COUNT(*) FROM cities)),
  ('airports', (SELECT COUNT(*) FROM airports)),
  ('airport_types', (SELECT COUNT(DISTINCT type) FROM airports)),
  ('seasons', (SELECT COUNT(DISTINCT season) FROM races)),
  ('users', 1 + (SELECT COUNT(*) FROM constructors) + (SELECT COUNT(*) FROM drivers)),
  ('users_log', 0)) AS t(table_name, n_rows)"""
