"""Each entrant's chance of winning a race, learned only from races held before it.

Several forecasts compete: equal chances, and shares in proportion to the
drivers' earlier win rates, drawn to the average more or less strongly.  They
are mixed by how likely each made the winners so far.  Over races held one
after the other, the mixture's total loss exceeds that of the best forecast by
no more than a constant, so where past wins say nothing it stays near equal
chances.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import scratch_path
from pitlane.sources.warehouse import materialize

#: Each forecast adds this many average races to a driver's record.
STRENGTHS = (10, 50, 250)
#: No forecast's weight falls below this share, so that a record always counts.
LEAST_WEIGHT = 0.001


def _entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race and driver, dealt out by driver: whether they won, and when, as season and round in one number."""
    held = races.select("race_id", (F.col("season").cast("long") * 100_000 + F.col("round")).alias("at"))
    return (results.join(held, "race_id").repartition("driver_id").groupBy("race_id", "driver_id", "at")
            .agg(F.coalesce(F.max((F.col("position") == 1).cast("int")), F.lit(0)).alias("won")))


def race_win_forecast(results: DataFrame, races: DataFrame) -> DataFrame:
    """``p_win`` of every driver with a result in a known race; the chances of a race add up to 1.

    Races count as earlier by season, then round; races of the same round
    know nothing of each other.  A win is position 1.  Repeated results of a
    driver in a race are one entry.

    An entry moves once to its driver, for the record so far, and once to its
    race, for the field.  Entries are then stored, since the weights and the
    result both need all of them: as counts and as figures of the whole race,
    which take little room.
    """
    before = Window.partitionBy("driver_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)  # earlier rounds, not rows
    race = Window.partitionBy("race_id")
    entries = _entries(results, races).select(
        "*", F.coalesce(F.sum("won").over(before), F.lit(0)).alias("won_before"), F.count("*").over(before).alias("entered_before"))
    rated = entries.select("*", F.count("*").over(race).alias("n"), F.sum("won").over(race).alias("winners")).where("driver_id IS NOT NULL AND at IS NOT NULL")
    rated = materialize(rated.select("*", *[F.sum(_rate(k)).over(race).alias(f"total{k}") for k in STRENGTHS]),
                        f"{scratch_path(results.sparkSession, 'forecast')}/entries")
    shares = rated.select("race_id", "driver_id", "at", "won", "winners", (1 / F.col("n")).alias("p0"), *[
        (_rate(k) / F.col(f"total{k}")).alias(f"p{k}") for k in STRENGTHS])
    return shares.join(_weights(shares), "at").select(
        "race_id", "driver_id", reduce(add, [F.col(f"p{k}") * F.col(f"weight{k}") for k in (0, *STRENGTHS)]).alias("p_win"))


def _rate(strength: int) -> Column:
    """A driver's earlier win rate, drawn to the average of the field by so many average races."""
    return (F.col("won_before") + strength / F.col("n")) / (F.col("entered_before") + strength)


def _weights(shares: DataFrame) -> DataFrame:
    """The weight of each forecast per round, by the winners of earlier rounds; races without a single winner teach nothing."""
    every = (0, *STRENGTHS)
    single = (F.col("won") == 1) & (F.col("winners") == 1)
    rounds = shares.groupBy("at").agg(*[F.coalesce(F.sum(F.when(single, F.ln(f"p{k}"))), F.lit(0.0)).alias(f"fit{k}") for k in every])
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)  # one row per round ever held, however many results
    fits = rounds.select("at", *[F.coalesce(F.sum(f"fit{k}").over(before), F.lit(0.0)).alias(f"fit{k}") for k in every])
    best = F.greatest(*[F.col(f"fit{k}") for k in every])
    likely = fits.select("at", *[F.exp(F.col(f"fit{k}") - best).alias(f"likely{k}") for k in every])
    total = reduce(add, [F.col(f"likely{k}") for k in every])
    return likely.select("at", *[(LEAST_WEIGHT + (1 - LEAST_WEIGHT * len(every)) * F.col(f"likely{k}") / total).alias(f"weight{k}") for k in every])
