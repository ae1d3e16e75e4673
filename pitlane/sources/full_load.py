"""Loading all twenty tables into a new version that becomes visible only if every rule of the schema holds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans import integrity
from pitlane.sources import loaders, warehouse
from pitlane.sources.scan import read_raw


class ConstraintError(ValueError):
    """Raised when loaded tables break rules of the schema; ``violations`` lists (table, rule, columns, rows)."""

    def __init__(self, violations: list[tuple]):
        super().__init__("; ".join(f"{table}: {rule} ({columns}) broken {n} times" for table, rule, columns, n in violations))
        self.violations = violations


#: Tables that are made up by the load, not read from a file or derived from one.
WITHOUT_INPUT = ["continents", "users", "users_log"]

#: Tables whose serial id only numbers their rows.
NUMBERED = ["results", "qualifying", "constructor_standings", "driver_standings"]


def loaded_columns(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that hold loaded data, by the name of their input, without ids that only number rows."""
    return {name.removeprefix("iso_"): df.drop("id") if name in NUMBERED else df for name, df in tables.items() if name not in WITHOUT_INPUT}


def all_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every table of the warehouse, typed lazily from the raw tables of ``source_dir``, with its serial ids.

    ``language_codes`` may be missing, as no other table needs it.
    """
    tables = warehouse.typed_tables(spark, source_dir)
    if not warehouse.is_missing(spark, f"{source_dir.rstrip('/')}/language_codes.parquet"):
        tables["iso_language_codes"] = loaders.load_language_codes(read_raw(spark, source_dir, "language_codes", True))
    return tables | {
        "time_zones": loaders.load_time_zones(read_raw(spark, source_dir, "time_zones", True)),
        "feature_codes": loaders.load_feature_codes(read_raw(spark, source_dir, "feature_codes", True)),
        "regions": loaders.load_regions(read_raw(spark, source_dir, "regions"), tables["continents"]),
        "qualifying": warehouse.with_serial_ids(loaders.load_qualifying(read_raw(spark, source_dir, "qualifying"))),
    }


def publish_if_sound(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str, parallel_writes: int = 4) -> dict[str, DataFrame]:
    """Write ``tables`` into a new version, check every rule on what was written, and publish it.

    Returns the written tables.  When a rule is broken, :class:`ConstraintError`
    names it, readers keep the previous version, and the written tables stay
    where they are for a look at the offending rows.
    """
    root, version = warehouse_root.rstrip("/"), warehouse.run_id()
    folder = f"{root}/{version}"
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = dict(zip(tables, pool.map(lambda name: warehouse.materialize(tables[name], f"{folder}/{name}"), tables)))
    broken = integrity.check_constraints(written).where(F.col("n_violations") > 0).orderBy("table_name", "rule", "columns").collect()
    if broken:
        raise ConstraintError([tuple(row) for row in broken])
    warehouse.publish_version(spark, root, version)
    return written
