"""The command-line runner writes a job's result."""

from __future__ import annotations

from pitlane.__main__ import job_names, main


def test_cli_writes_result(spark, data_dir, scratch):
    assert "driver_dashboard" in job_names() and "rebuild_warehouse" in job_names()
    main(["status_counts", f"{data_dir}/sf0.001", f"{scratch}/out", "--format", "json"])
    assert spark.read.json(f"{scratch}/out").count() > 0
