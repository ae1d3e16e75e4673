"""Appending a new slice of raw files to a published warehouse.

Keyed tables (drivers by text key, races by race id, cities and airports by
id) gain only keys they do not hold yet, the first row of a repeated key in
the slice winning; serial ids continue after the current maximum.  Fact
tables (results, driver standings) have no natural key, so the whole slice
is appended.  New seasons, airport types and driver accounts are derived.

All tables change together (:mod:`pitlane.sources.appends`), along with the
list of appended slices.  A slice is known by its content, so the same rows
are never added twice, and new rows delivered under old file names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.dedupe import first_per_key, insert_if_absent
from pitlane.operators.ids import assign_ids, max_id
from pitlane.plans import accounts
from pitlane.sources import appends, loaders, warehouse
from pitlane.sources.scan import ROW_ORDER, read_raw

SLICE_TABLES = ["drivers", "races", "results", "driver_standings", "cities", "airports"]

#: The column that identifies a row of each table a slice adds to.
ROW_KEYS = {"drivers": "id", "races": "race_id", "seasons": "season", "cities": "id", "airport_types": "id",
            "airports": "id", "results": "id", "driver_standings": "id", "users": "userid"}


def slice_key(spark: SparkSession, slice_dir: str) -> str:
    """Identity of a slice: the row count and the sum of row hashes of each of its tables."""
    parts = []
    for name in SLICE_TABLES:
        raw = read_raw(spark, slice_dir, name)
        parts.append(raw.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).alias("h")).first())
    return "-".join(f"{part['n']}:{part['h'] or 0}" for part in parts)


def new_rows(spark: SparkSession, folder: str, slice_dir: str) -> dict[str, DataFrame]:
    """Rows each warehouse table gains from the slice (nothing is written)."""
    def current(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def firsts(name: str, key: str) -> DataFrame:
        return first_per_key(read_raw(spark, slice_dir, name, ordered=True), [key], ROW_ORDER)

    def absent(name: str, rows: DataFrame, key: str) -> DataFrame:
        return insert_if_absent(current(name), rows, [key])

    def facts(name: str, typed: DataFrame) -> DataFrame:
        return assign_ids(typed, start=max_id(current(name)), scan_order=True)

    drivers = assign_ids(absent("drivers", loaders.load_drivers(firsts("drivers", "driver_ref"), ids=False), "driver_ref"),
                         order_by=["driver_ref"], start=max_id(current("drivers")))
    races = absent("races", loaders.load_races(firsts("races", "race_id")), "race_id")
    types = current("airport_types").select("id", "type")
    airports = firsts("airports", "id")
    fresh_types = airports.select("type").where(F.col("type").isNotNull()).distinct().join(types, "type", "left_anti")
    added_types = assign_ids(fresh_types, order_by=["type"], start=max_id(types))
    users = assign_ids(accounts.entity_accounts(drivers, "driver_ref", "driver"), order_by=["login"], id_col="userid",
                       start=max_id(current("users"), "userid"))
    rows = {
        "drivers": drivers,
        "races": races,
        "seasons": loaders.load_seasons(races).join(current("seasons"), "season", "left_anti"),
        "cities": absent("cities", loaders.load_cities(firsts("cities", "id")), "id"),
        "airport_types": added_types,
        "airports": absent("airports", loaders.load_airports(airports, types.unionByName(added_types.select("id", "type"))), "id"),
        "results": facts("results", loaders.load_results(read_raw(spark, slice_dir, "results"))),
        "driver_standings": facts("driver_standings", loaders.load_driver_standings(read_raw(spark, slice_dir, "driver_standings"))),
        "users": users,
    }
    return {name: df.select(*current(name).columns) for name, df in rows.items()}


def incremental_append(spark: SparkSession, warehouse_root: str, slice_dir: str) -> DataFrame:
    """Append a slice to the current warehouse version; (table_name, n_added) of this run.

    A slice that the warehouse already holds adds nothing.  A new driver whose
    login is taken stops the job before any table changes.
    """
    folder = warehouse.current_version(spark, warehouse_root)
    if folder is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_root}")
    appends.finish_appends(spark, folder)
    key = slice_key(spark, slice_dir)
    done = warehouse.read_if_exists(spark, f"{folder}/slices")
    if done is not None and not done.where(F.col("slice") == key).isEmpty():
        return spark.createDataFrame([(name, 0) for name in ROW_KEYS], "table_name string, n_added bigint")
    rows = new_rows(spark, folder, slice_dir)
    taken = rows["users"].join(spark.read.parquet(f"{folder}/users").select("login"), "login", "left_semi")
    if not taken.isEmpty():
        raise accounts.AccountError("a new driver's login is already taken")
    added = appends.append_together(spark, folder, {
        **{name: (df, ROW_KEYS[name]) for name, df in rows.items()},
        "slices": (spark.createDataFrame([(key,)], "slice string"), "slice")})
    counts = [added[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("n_added")) for name in ROW_KEYS]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
