"""The three text-to-number rules, and a strict-rule failure stopping a load."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import NumberFormatException

from pitlane.functions.text_numbers import digits_only_int, rounded_int, strict_int
from pitlane.sources import loaders

CELLS = [" 7 ", "7.0", "2.5", "R", "", "  ", None, "7\n"]


def _apply(spark, rule, cells):
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    return [r[0] for r in df.select(rule("t")).collect()]


def test_digits_only(spark):
    assert _apply(spark, digits_only_int, ["7", "12"] + CELLS) == [7, 12] + [None] * len(CELLS)
    assert _apply(spark, digits_only_int, ["99999999999"]) == [None]


def test_strict_accepts_padding_and_blank(spark):
    assert _apply(spark, strict_int, [" 7 ", "", "  ", None, "12"]) == [7, None, None, None, 12]


@pytest.mark.parametrize("bad", ["7.0", "2.5", "R"])
def test_strict_rejects(spark, bad):
    with pytest.raises((NumberFormatException, PySparkException)):
        _apply(spark, strict_int, [bad])


def test_rounded_half_away_from_zero(spark):
    assert _apply(spark, rounded_int, [" 7 ", "7.0", "2.5", "3.49", "-2.5", "", None]) == [7, 7, 3, 3, -3, None, None]


def test_rounded_rejects_letters(spark):
    with pytest.raises(PySparkException):
        _apply(spark, rounded_int, ["R"])


def test_load_results_fails_on_bad_grid(spark, scratch):
    # A made-up result line whose grid text breaks the strict rule.
    raw = spark.createDataFrame(
        [("r1", "d1", "t1", "7.0", "1", "1", "1", "5", "Finished")],
        "race_id string, driver_id string, constructor_id string, grid string, position string, "
        "position_order string, points string, laps string, status string")
    with pytest.raises(PySparkException):
        loaders.load_results(raw).write.parquet(f"{scratch}/results")
    assert not os.path.exists(f"{scratch}/results/_SUCCESS")


def test_strict_rules_fail_without_ansi_too(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a valid int"):
            _apply(spark, strict_int, ["7.0"])
        with pytest.raises(Exception, match="not a valid decimal"):
            _apply(spark, rounded_int, ["R"])
        assert _apply(spark, rounded_int, ["2.5", ""]) == [3, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
