"""Dense ids do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from pitlane.operators.dedupe import first_per_key, insert_if_absent
from pitlane.operators.ids import assign_ids


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordered_ids_are_dense_and_stable(spark, parts):
    rows = [(f"k{i:03d}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = {r.k: r.id for r in assign_ids(df, order_by=["k"], num_partitions=parts).collect()}
    assert got == {f"k{i:03d}": i + 1 for i in range(200)}


def test_ids_continue_after_start_frame(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    start = spark.createDataFrame([(41,)], "m long")
    assert sorted(r.id for r in assign_ids(df, order_by=["k"], start=start).collect()) == [42, 43]


def test_unordered_ids_are_a_permutation(spark):
    df = spark.range(0, 1000, numPartitions=5)
    ids = sorted(r.id for r in assign_ids(df.withColumnRenamed("id", "x")).collect())
    assert ids == list(range(1, 1001))


def test_first_wins_and_insert_if_absent_is_idempotent(spark):
    rows = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "c", 2)], "id int, v string, o int")
    assert sorted(tuple(r) for r in first_per_key(rows, ["id"], "o").collect()) == [(1, "a"), (2, "c")]
    target = spark.createDataFrame([(2, "old")], "id int, v string")
    new = insert_if_absent(target, rows, ["id"], "o")
    assert sorted(tuple(r) for r in new.collect()) == [(1, "a")]
    grown = target.unionByName(new)
    assert insert_if_absent(grown, rows, ["id"], "o").count() == 0


def test_scan_ids_survive_a_change_of_cores(spark, scratch):
    """How many splits a scan has depends on the cores there are when it starts."""
    spark.range(40_000).withColumnRenamed("id", "x").repartition(16).write.parquet(f"{scratch}/t")
    key = "spark.sql.leafNodeDefaultParallelism"
    costs = {"spark.sql.files.openCostInBytes": "1k", key: "2"}
    for k, v in costs.items():
        spark.conf.set(k, v)
    try:
        numbered = assign_ids(spark.read.parquet(f"{scratch}/t"), scan_order=True)
        few = {r.x: r.id for r in numbered.collect()}
        spark.conf.set(key, "16")
        many = {r.x: r.id for r in assign_ids(spark.read.parquet(f"{scratch}/t"), scan_order=True).collect()}
    finally:
        for k in costs:
            spark.conf.unset(k)
    assert few == many and sorted(few.values()) == list(range(1, 40_001))
