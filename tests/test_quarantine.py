"""Rows that break a rule are set aside with their reasons, and the others are loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitlane.sources import quarantine, warehouse
from pitlane.sources.scan import with_row_order


def reasons(name, raw, key):
    return {row[key]: row[quarantine.REASONS] for row in quarantine.judged(name, raw).collect()}


def test_every_kind_of_rule_gives_its_reason(spark):
    columns = "id bigint, code string, local_code string, name string, continent_code string, country_code string, wikipedia_link string, keywords string"
    rows = [(1, "A", None, "ok", "EU", "XX"), (2, "B", "l" * 10 + "  ", "spaces beyond the length", "EU", None),
            (3, "C", "l" * 11, None, "??", "XXX"), (4, "D", None, "first", "EU", None), (5, "D", None, None, "EU", None)]
    assert reasons("regions", spark.createDataFrame([(*row, None, None) for row in rows], columns), "id") == {
        1: [], 2: [], 4: ["unique_key (code)"], 5: ["not_null (name)", "unique_key (code)"],
        3: ["not_null (name)", "max_length_10 (local_code)", "max_length_2 (country_code)", "references_continents.code (continent_code)"]}


def test_sound_rows_are_told_apart_without_listing_reasons(spark):
    raw = spark.createDataFrame([("1", "ann", None), ("2", "x" * 101, None), ("3", "é" * 100 + "  ", None), ("4", None, None)],
                                "race_id string, driver_id string, q1 string").selectExpr("*", "'arda' AS constructor_id", "'1' AS position", "q1 AS q2", "q1 AS q3")
    sound, broken = quarantine.divided("qualifying", raw)
    assert sorted(row.race_id for row in sound.collect()) == ["1", "3"]
    assert {row.race_id: row[quarantine.REASONS] for row in broken.collect()} == {"2": ["max_length_100 (driver_id)"], "4": ["not_null (driver_id)"]}
    assert "array" not in sound._jdf.queryExecution().optimizedPlan().toString()  # arrays keep Spark from compiling the filter


@pytest.mark.parametrize("values, broken", [
    ((" 7 ", "R", "2.5", "1.005", ""), []),
    (("7.0", "1", "", "x", None), ["number (grid)", "number (points)", "not_null (position_order)"]),
    ((None, None, "1e99", "10000", "99999999999"), ["number (position_order)", "number (points)", "number (laps)"]),
])
def test_number_texts(spark, values, broken):
    raw = spark.createDataFrame([("1", "ann", "arda", *values, "Finished")], "race_id string, driver_id string, constructor_id string, grid string, "
                                "position string, position_order string, points string, laps string, status string")
    assert sorted(reasons("results", raw, "race_id")["1"]) == sorted(broken)


def test_rows_that_no_load_takes_are_not_judged(spark):
    codes = spark.createDataFrame([("P.PPL", "a", None), ("null", "b", None), ("P.PPL", "c", None), ("PP.X", "d", None)], "code string, name string, description string")
    assert reasons("feature_codes", codes, "name") == {"a": ["unique_key (feature_class,feature_code)"], "c": ["unique_key (feature_class,feature_code)"],
                                                       "d": ["max_length_1 (feature_class)"]}
    countries = with_row_order(spark.createDataFrame([(1, "AA", "first", None, None, None), (1, None, "later", None, None, None), (None, "BB", "no id", None, None, None)],
                                                     "id bigint, code string, name string, continent_code string, wikipedia_link string, keywords string").coalesce(1))
    assert reasons("countries", countries, "name") == {"first": [], "no id": ["not_null (id)"]}


def test_odd_tables_load_and_bad_rows_stay_as_they_were(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    counts = {row.table_name: row for row in quarantine.load_with_quarantine(spark, source, scratch).collect()}
    assert list(counts) == list(quarantine.RAW_TABLES)
    folder = warehouse.current_version(spark, scratch)
    for name in ("countries", "regions", "results", "drivers"):
        raw, aside = spark.read.parquet(f"{source}/{name}.parquet"), spark.read.parquet(f"{folder}/set_aside_{name}")
        assert aside.where(F.size(quarantine.REASONS) == 0).isEmpty()
        assert aside.drop(quarantine.REASONS).exceptAll(raw).isEmpty()
        assert spark.read.parquet(f"{folder}/{name}").count() == counts[name].n_loaded
        if name != "countries":
            assert counts[name].n_loaded + counts[name].n_set_aside == raw.count()
