"""Warehouse writes: published versions, failed rebuilds, JSON export."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.sources import warehouse

TABLES = ["countries", "circuits", "constructors", "constructor_standings", "drivers", "races", "results",
          "driver_standings", "cities", "airports"]


def test_failed_rebuild_keeps_previous_version(spark, data_dir, scratch):
    good = f"{data_dir}/sf0.001"
    root = f"{scratch}/warehouse"
    jobs.rebuild_warehouse(spark, good, root)
    before = warehouse.current_version(spark, root)
    # A made-up bad input: a copy of the small tables with one grid text that breaks the strict rule.
    bad = f"{scratch}/bad"
    for name in TABLES:
        df = spark.read.parquet(f"{good}/{name}.parquet")
        if name == "results":
            first = df.limit(1).withColumn("grid", F.lit("7.0"))
            df = df.unionByName(first)
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(Exception, match="not a valid int"):
        jobs.rebuild_warehouse(spark, bad, root)
    assert warehouse.current_version(spark, root) == before


def test_json_export_writes_null_fields(spark, scratch):
    df = spark.createDataFrame([("Finished", 3), (None, 1)], "status string, n_results bigint")
    counts = warehouse.export_reports(spark, {"status_counts": df}, f"{scratch}/json").collect()
    assert [(r.report_name, r.n_records) for r in counts] == [("status_counts", 2)]
    text = "".join(open(f).read() for f in glob.glob(f"{scratch}/json/status_counts/*.json"))
    assert '"status":null' in text
