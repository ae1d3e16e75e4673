"""Team-mate ratings against a direct solution of their equations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from pitlane import jobs
from pitlane.plans import ratings
from pitlane.plans.ratings import teammate_ratings
from pitlane.sources.tables import SourceTables


def solved(results, races) -> dict[str, tuple]:
    """Comparisons by looping over every race, ratings by Newton's method on the whole system."""
    known, places = {r.race_id for r in races}, {}
    for r in results:
        if r.race_id in known:
            key = (r.race_id, r.constructor_id, r.driver_id)
            places[key] = min(places.get(key, r.position_order), r.position_order)
    teams = defaultdict(list)
    for (race, team, driver), place in places.items():
        teams[race, team].append((place, driver))
    won = defaultdict(int)
    for entrants in teams.values():
        for place, driver in entrants:
            for other, rival in entrants:
                if place < other:
                    won[driver, rival] += 1
    names = sorted({d for pair in won for d in pair})
    index = {d: i for i, d in enumerate(names)}
    wins = np.zeros((len(names), len(names)))
    for (driver, rival), n in won.items():
        wins[index[driver], index[rival]] = n
    met, x = wins + wins.T, np.zeros(len(names))
    for _ in range(60):
        share = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        one = 1 / (1 + np.exp(-x))
        slope = met * share * (1 - share)
        missing = wins.sum(1) + 1 - 2 * one - (met * share).sum(1)
        x += np.clip(np.linalg.solve(np.diag(slope.sum(1) + 2 * one * (1 - one)) - slope, missing), -1, 1)
    return {d: (int(met[i].sum()), int(wins[i].sum()), np.exp(x[i])) for i, d in enumerate(names)}


def check(found, expected):
    assert {r.driver_id: (r.n_comparisons, r.wins) for r in found} == {d: v[:2] for d, v in expected.items()}
    assert all(r.rating == pytest.approx(expected[r.driver_id][2], rel=1e-3) for r in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ratings_solve_their_equations(spark, data_dir, folder):
    t = SourceTables(spark, f"{data_dir}/{folder}")
    found = jobs.driver_teammate_ratings(spark, f"{data_dir}/{folder}").collect()
    check(found, solved(t.results.collect(), t.races.collect()))
    assert np.mean([r.rating / (r.rating + 1) for r in found]) == pytest.approx(0.5, abs=1e-3)


def test_a_driver_with_very_many_races_and_a_long_chain(spark):
    # Made-up results: one driver beats the same rival in 3,000 races, others only meet their neighbours.
    rows = [(str(i), "t", d, p) for i in range(3000) for d, p in (("often", 1), ("rival", 2))]
    rows += [(f"c{i}", "u", f"d{i + k}", 1 + (k + i) % 3) for i in range(40) for k in (0, 1)] + [("none", "t", "often", 9), ("none", "t", "x", 1)]
    results = spark.createDataFrame(rows, "race_id string, constructor_id string, driver_id string, position_order int")
    races = results.select("race_id").where("race_id <> 'none'").distinct()
    check(teammate_ratings(results, races).collect(), solved(results.collect(), races.collect()))


def test_no_comparison_gives_no_rating(spark):
    results = spark.createDataFrame([("1", "t", "a", 1)], "race_id string, constructor_id string, driver_id string, position_order int")
    assert teammate_ratings(results, results.select("race_id")).count() == 0


def test_a_step_moves_no_comparisons(spark, data_dir, monkeypatch):
    kept, materialize = {}, ratings.materialize

    def noted(df, path):
        kept[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, path)

    monkeypatch.setattr(ratings, "materialize", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.driver_teammate_ratings(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(rival" not in kept["step-0"] and kept["step-0"].count("BroadcastHashJoin") == 2
