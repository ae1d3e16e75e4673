"""Driver ratings from comparisons between team-mates, on one scale for all teams and eras.

A driver with rating ``r`` is expected to beat a rival with rating ``s`` in ``r / (r + s)``
of their comparisons.  The ratings are those for which every driver's wins
are as many as expected, counting one more win and one more loss against a
rival rated 1, which ties drivers without common rivals to the same scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import scratch_path
from pitlane.sources.warehouse import materialize

#: Earlier steps that the solver combines with the newest one.
MEMORY = 6
#: Ratings of up to so many drivers (some 100 MB) are sent to all tasks; those of more are joined by a shuffle.
MOST_SENT = 2_000_000


def comparisons(results: DataFrame, races: DataFrame, numbers: DataFrame) -> DataFrame:
    """``driver``, ``rival``, ``n`` (races they shared a team in and were apart) and ``wins`` of the driver; both orders are listed.

    Drivers appear by their ``driver`` number in ``numbers``.  An entrant's
    place is their lowest ``position_order`` for that team in that race; equal
    places make no comparison, and unknown races don't count.
    """
    team = ["race_id", "constructor_id"]
    in_team = Window.partitionBy(*team)
    entrants = results.repartition(*team).groupBy(*team, "driver_id").agg(F.min("position_order").alias("place"))
    shared = entrants.withColumn("size", F.count("*").over(in_team)).where("size > 1")  # most entrants have no team-mate
    shared = shared.join(numbers, "driver_id").select(*team, "driver", "place")
    mates = F.collect_list(F.struct(F.col("driver").alias("rival"), F.col("place").alias("rival_place"))).over(in_team)
    met = shared.withColumn("mates", mates).select("race_id", "driver", "place", F.inline("mates")).where("driver <> rival AND place <> rival_place")
    met = met.join(races.select("race_id").distinct(), "race_id", "left_semi")
    return met.groupBy("driver", "rival").agg(F.count("*").alias("n"), F.count_if(F.col("place") < F.col("rival_place")).alias("wins"))


def _extrapolated(weights: np.ndarray) -> Column:
    """The next logarithm of a rating from the stored steps: newest first, ``x`` where they began and ``f`` how far they went."""
    terms = [(F.col("x")[i] + F.col("f")[i]) * float(w) for i, w in enumerate(weights)]
    return sum(terms[1:], terms[0])


def _weights(products: np.ndarray) -> np.ndarray:
    """Weights of the stored steps, adding up to 1, whose combined distance is smallest, given all products of the distances."""
    if len(products) == 1:
        return np.ones(1)
    moved = products[0, 0] - products[0, 1:] - products[1:, :1] + products[1:, 1:]  # of the differences from the newest step
    towards = products[0, 0] - products[0, 1:]
    back = np.linalg.lstsq(moved, towards, rcond=1e-12)[0]
    return np.concatenate([[1 - back.sum()], back])


def teammate_ratings(results: DataFrame, races: DataFrame, tolerance: float = 5e-4, most_steps: int = 500) -> DataFrame:
    """``driver_id``, ``n_comparisons``, ``wins``, ``rating`` of every driver with a comparison.

    Each step asks, for all drivers at once, which rating their wins call for
    given everyone's present one, and combines this with the latest steps.
    It ends when no rating can be further from the solution than ``tolerance``
    (relative): a driver's unexplained wins, divided by how much those
    against the rival rated 1 react, bound the error of all ratings.

    Drivers are numbered for this, and comparisons stored by driver, so that a
    step looks up numbers and adds up most of a driver's comparisons in place.
    """
    folder = scratch_path(results.sparkSession, "ratings")
    numbers = materialize(results.select("driver_id").distinct().withColumn("driver", F.monotonically_increasing_id()), f"{folder}/numbers")
    met = materialize(comparisons(results, races, numbers).hint("rebalance", "driver"), f"{folder}/comparisons")
    totals = materialize(met.groupBy("driver").agg(F.sum("n").alias("n_comparisons"), F.sum("wins").alias("wins")), f"{folder}/totals")
    sent = F.broadcast if totals.count() <= MOST_SENT else lambda ratings: ratings
    empty = F.array().cast("array<double>")
    state = totals.select("*", F.log((F.col("wins") + 1) / (F.col("n_comparisons") - F.col("wins") + 1)).alias("at"), empty.alias("x"), empty.alias("f"))
    for step in range(most_steps):
        rated = state.withColumn("r", F.exp("at"))
        shares = (met.select("driver", "rival", "n").join(sent(rated.select(F.col("driver").alias("rival"), F.col("r").alias("s"))), "rival")
                  .join(sent(rated.select("driver", "r")), "driver").groupBy("driver").agg(F.sum(F.col("n") / (F.col("r") + F.col("s"))).alias("share")))
        called = rated.join(shares, "driver")
        against_one = 2 / (F.col("r") + 1)
        expected = F.col("r") * (F.col("share") + against_one)
        distance = F.log((F.col("wins") + 1) / expected)
        state = materialize(called.select(
            "driver", "n_comparisons", "wins", F.slice(F.concat(F.array("at"), "x"), 1, MEMORY).alias("x"), F.slice(F.concat(F.array(distance), "f"), 1, MEMORY).alias("f"),
            (F.abs(F.col("wins") + 1 - expected) * (F.col("r") + 1) / (F.col("r") * against_one)).alias("error")), f"{folder}/step-{step}")
        held = min(step + 1, MEMORY)
        sums = [F.sum(F.col("f")[i] * F.col("f")[j]) for i in range(held) for j in range(held)]
        error, *products = state.agg(F.max("error"), *sums).first()
        if error is None or error < tolerance:
            return state.join(numbers, "driver").select("driver_id", "n_comparisons", "wins", F.exp(F.col("x")[0]).alias("rating"))
        state = state.withColumn("at", _extrapolated(_weights(np.array(products).reshape(held, held))))
    raise ArithmeticError(f"ratings did not settle in {most_steps} steps")
