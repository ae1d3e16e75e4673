"""Constraint checks on made-up tables with known violations."""

from __future__ import annotations

from pitlane.plans.integrity import check_constraints


def test_counts_each_kind_of_violation(spark):
    countries = spark.createDataFrame(
        [(1, "AA", "Aland", "EU"), (2, "AA", "Again", "EU"), (3, "BBB", None, "XX")],
        "id bigint, code string, name string, continent_code string")
    continents = spark.createDataFrame([("EU", "Europe")], "code string, name string")
    drivers = spark.createDataFrame(
        [("a", "a", "Ann", "Lee", 1), ("a", "a", "Ann", "Lee", 9), ("b", "b", "x" * 101, "Ray", None)],
        "driver_id string, driver_ref string, given_name string, family_name string, country_id bigint")
    users = spark.createDataFrame([(1, "admin", "admin"), (2, "x_d", "pilot")], "userid bigint, login string, role string")
    got = {(r.table_name, r.rule, r.columns): r.n_violations for r in check_constraints(
        {"countries": countries, "continents": continents, "drivers": drivers, "users": users}).collect()}
    assert got[("countries", "unique_key", "code")] == 1
    assert got[("countries", "unique_key", "id")] == 0
    assert got[("countries", "not_null", "name")] == 1
    assert got[("countries", "max_length_2", "code")] == 1
    assert got[("countries", "references_continents.code", "continent_code")] == 1
    assert got[("drivers", "unique_key", "driver_id")] == 1
    assert got[("drivers", "max_length_100", "given_name")] == 1
    assert got[("drivers", "references_countries.id", "country_id")] == 1
    assert got[("users", "allowed_values", "role")] == 1


def test_repeated_ids_are_counted_without_moving_every_id(spark):
    ids = [-65, -64, -1, -1, 0, 63, 64, 64, 64, None, None, 2**63 - 1, -2**63]
    found = check_constraints({"results": spark.createDataFrame([(i,) for i in ids], "id bigint")})
    assert {(r.rule, r.columns): r.n_violations for r in found.collect()} == {("unique_key", "id"): 3, ("not_null", "id"): 2}
    assert "bit_or" in found._jdf.queryExecution().optimizedPlan().toString()  # one row for 64 ids moves
