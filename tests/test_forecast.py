"""Chances of winning: they add up, learn from earlier races only, and lose little where there is nothing to learn."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pitlane import jobs
from pitlane.plans.forecast import race_win_forecast

RESULTS = "race_id string, driver_id string, position int"
RACES = "race_id string, season int, round int"


def chances(spark, results, races):
    out = race_win_forecast(spark.createDataFrame(results, RESULTS), spark.createDataFrame(races, RACES))
    return {(row.race_id, row.driver_id): row.p_win for row in out.collect()}


def season(winner_of_last="ann"):
    """Made-up races of three drivers; ann wins all but perhaps the last, where one result is repeated."""
    races = [(str(i), 2000 + i // 10, i % 10) for i in range(25)]
    results = [(race, driver, 1 if driver == ("ann" if race != "24" else winner_of_last) else 2) for race, _, _ in races for driver in ("ann", "bo", "cy")]
    return [*results, results[-1], ("lost", "ann", 1)], races


def test_winner_of_all_races_leads_and_a_race_knows_nothing_of_its_own_result(spark):
    p = chances(spark, *season())
    assert len(p) == 75 and p["0", "ann"] == pytest.approx(1 / 3)
    assert p["24", "ann"] > 0.6 and p["24", "bo"] == pytest.approx(p["24", "cy"])
    assert chances(spark, *season("cy")) == pytest.approx(p)


def test_chances_add_up_and_lose_at_most_a_hundredth_to_equal_chances(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    by_race = defaultdict(dict)
    for row in jobs.race_win_forecast(spark, source).collect():
        assert row.p_win > 0 and row.driver_id not in by_race[row.race_id]
        by_race[row.race_id][row.driver_id] = row.p_win
    assert all(sum(p.values()) == pytest.approx(1) for p in by_race.values())
    winners = defaultdict(set)
    for row in jobs.load_results(spark, source).where("position = 1").select("race_id", "driver_id").collect():
        winners[row.race_id].add(row.driver_id)
    single = [(by_race[race], *who) for race, who in winners.items() if len(who) == 1 and race in by_race]
    loss, equal = sum(-math.log(p[who]) for p, who in single), sum(math.log(len(p)) for p, _ in single)
    assert len(single) > 100 and loss <= 1.01 * equal


def test_entries_are_not_shuffled_again_for_the_weights_and_the_result(spark):
    results, races = season()
    out = race_win_forecast(spark.createDataFrame(results, RESULTS), spark.createDataFrame(races, RACES))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(race_id" not in plan and "hashpartitioning(driver_id" not in plan
