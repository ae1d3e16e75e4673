"""Season form on a hand-worked season."""

from __future__ import annotations

from decimal import Decimal

from pitlane.plans.form import constructor_standings_by_round, driver_season_form, qualifying_to_race

RACES = [("1", 2001, 1), ("2", 2001, 2), ("3", 2001, 3), ("4", 2002, 1)]
RESULTS = [("1", "ann", "red", 1, "10", "Finished"), ("1", "bob", "blue", 2, "6.5", "Finished"), ("2", "bob", "blue", 1, "3.5", None),
           ("2", "ann", "red", None, None, " Did not qualify "), ("4", "ann", "red", None, None, "withdrew"), ("9", "ann", "red", 1, "10", "Finished")]


def tables(spark):
    races = spark.createDataFrame(RACES, "race_id string, season int, round int")
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in RESULTS]
    return spark.createDataFrame(rows, "race_id string, driver_id string, constructor_id string, position int, points decimal(10,2), status string"), races


def test_driver_season_form(spark):
    found = {tuple(r) for r in driver_season_form(*tables(spark)).collect()}
    assert found == {("ann", 2001, 1, 1, 1, 10.0), ("bob", 2001, 2, 2, 1, 5.0), ("ann", 2002, 0, 0, 0, None)}


def test_standings_cumulate_and_share_places(spark):
    found = {(r.season, r.round, r.constructor_id): (r.position, float(r.points), r.wins) for r in constructor_standings_by_round(*tables(spark)).collect()}
    assert found == {(2001, 1, "red"): (1, 10.0, 1), (2001, 1, "blue"): (2, 6.5, 0), (2001, 2, "red"): (1, 10.0, 1), (2001, 2, "blue"): (1, 10.0, 1),
                     (2001, 3, "red"): (1, 10.0, 1), (2001, 3, "blue"): (1, 10.0, 1), (2002, 1, "red"): (1, 0.0, 0)}


def test_qualifying_laps_in_both_forms_lead_to_the_best_finish(spark):
    entries = [("1", "ann", "red", "1:23.456", " 83.400 ", None), ("1", "bob", "red", "DNF", "", "1:23.400"), ("1", "cat", "red", "1:24.000", None, r"\N"),
               ("1", "cat", "blue", "84.001", None, None), ("1", "dan", "red", "1:2.3", "83,4", "1:23.456\n"),
               ("1", "eve", "red", "999999999999999999:00.000", None, None)]
    qualifying = spark.createDataFrame(entries, "race_id string, driver_id string, constructor_id string, q1 string, q2 string, q3 string")
    results = spark.createDataFrame([("1", "ann", 4), ("1", "ann", 2), ("2", "bob", 1)], "race_id string, driver_id string, position_order int")
    assert sorted(map(tuple, qualifying_to_race(qualifying, results).collect())) == [
        ("1", "ann", 83400, 0, 1, 2), ("1", "bob", 83400, 0, 1, None), ("1", "cat", 84000, 600, 3, None)]
