"""Plan shape: no Python evaluation, no nested loops over facts, pruned scans."""

from __future__ import annotations

import pytest

from pitlane import jobs

FACT_JOBS = ["results_enriched", "status_counts", "constructor_status_counts", "driver_status_counts",
             "circuit_lap_stats", "circuit_races", "constructor_driver_counts", "approx_constructor_driver_counts",
             "constructor_driver_wins", "constructor_summary", "driver_career_span", "driver_circuit_stats",
             "season_calendar", "season_constructor_points", "season_driver_points", "driver_points_by_season",
             "driver_latest_constructor", "orphan_facts", "airports_near_cities", "city_airport_counts",
             "search_drivers_partial", "search_drivers_exact", "constructor_dashboard", "driver_dashboard",
             "account_scope", "read_driver_upload", "validate_driver_upload", "circuit_nearest_airport",
             "login_activity", "season_final_constructor_standings", "season_final_driver_standings"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_python_and_no_nested_loop(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    if name not in ("season_calendar", "season_constructor_points", "season_driver_points"):
        assert "NestedLoopJoin" not in plan


def test_season_points_read_every_table_once(spark, data_dir):
    plan = jobs.driver_points_by_season(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 5


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.status_counts(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string>" in text or "struct<status:string>" in text


def test_large_joins_sort_no_results_and_carry_no_team_names(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were too many races and drivers to broadcast
    try:
        df = jobs.results_enriched(spark, f"{data_dir}/sf0.001")
        assert "SortMergeJoin" not in _plan(df)
        joins = [line for line in _plan(df).splitlines() if "Join " in line]
        assert "constructor_id" in joins[0] and "BroadcastHashJoin" in joins[0]  # the outermost join adds the team
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["driver_circuit_stats", "driver_dashboard"])
def test_results_are_not_sorted_to_meet_their_race(spark, data_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were too many races to broadcast
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert "ShuffledHashJoin [race_id" in plan and "SortMergeJoin [race_id" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
