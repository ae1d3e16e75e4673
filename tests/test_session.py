"""Partition sizing for large inputs."""

from __future__ import annotations

from pitlane.session import sizing_conf


def test_sizing_scales_with_input_and_cores():
    big = sizing_conf(100 * 2**40, total_cores=8000)          # 100 TB on 1000 eight-core executors
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 << 20)
    small = sizing_conf(10 * 2**20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert small["spark.sql.files.maxPartitionBytes"] == str(128 << 20)
