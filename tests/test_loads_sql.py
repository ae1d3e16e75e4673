"""Load, account and warehouse jobs against their reference SQL."""

from __future__ import annotations

import pytest

from pitlane import jobs
from pitlane.plans import accounts
from pitlane.sources import loaders, warehouse
from tests.compare import assert_same_bag, duck, rows_of, sql_rows

CASES = {
    "load_countries": loaders.LOAD_COUNTRIES_SQL,
    "load_circuits": loaders.LOAD_CIRCUITS_SQL,
    "load_constructors": loaders.LOAD_CONSTRUCTORS_SQL,
    "load_races": loaders.LOAD_RACES_SQL,
    "load_seasons": loaders.LOAD_SEASONS_SQL,
    "load_results": loaders.LOAD_RESULTS_SQL,
    "load_constructor_standings": loaders.LOAD_CONSTRUCTOR_STANDINGS_SQL,
    "load_driver_standings": loaders.LOAD_DRIVER_STANDINGS_SQL,
    "load_cities": loaders.LOAD_CITIES_SQL,
    "load_airport_types": loaders.LOAD_AIRPORT_TYPES_SQL,
    "load_airports": loaders.LOAD_AIRPORTS_SQL,
    "build_accounts": accounts.BUILD_ACCOUNTS_SQL,
    "account_scope": accounts.ACCOUNT_SCOPE_SQL,
    "append_access_log": accounts.APPEND_ACCESS_LOG_SQL,
    "login_activity": accounts.LOGIN_ACTIVITY_SQL,
    "export_reports_json": jobs.EXPORT_REPORTS_JSON_SQL,
    "rebuild_warehouse": warehouse.REBUILD_WAREHOUSE_SQL,
    "table_row_counts": warehouse.TABLE_ROW_COUNTS_SQL,
}


CODE_CHECKED = {"load_countries", "rebuild_warehouse", "table_row_counts"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    if folder == "odd" and name in CODE_CHECKED:
        # The odd tables give one country code to two ids: such a load must fail.
        with pytest.raises(loaders.LoadError):
            getattr(jobs, name)(spark, path)
        return
    got = rows_of(getattr(jobs, name)(spark, path))
    want = sql_rows(duck(path), CASES[name])
    assert_same_bag(got, want)


def test_driver_ids_are_dense(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    ids = sorted(r.id for r in jobs.load_drivers(spark, path).select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_rebuild_replaces_previous_version(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    first = sorted(rows_of(jobs.rebuild_warehouse(spark, path, scratch)))
    first_version = warehouse.current_version(spark, scratch)
    second = sorted(rows_of(jobs.rebuild_warehouse(spark, path, scratch)))
    second_version = warehouse.current_version(spark, scratch)
    assert first == second
    assert second_version != first_version
    a = sorted(map(tuple, spark.read.parquet(f"{first_version}/results").collect()))
    b = sorted(map(tuple, spark.read.parquet(f"{second_version}/results").collect()))
    assert a == b
    counts = dict(rows_of(jobs.table_row_counts(spark, path, scratch)))
    assert counts["users_log"] == 0 and counts["continents"] == 7
