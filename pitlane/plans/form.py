"""Season form: how drivers and teams did race by race, from the typed results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Statuses (lower case, trimmed) of entries that never took the start.
NOT_STARTED = ["did not qualify", "withdrew"]


def driver_season_form(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: starts, finishes, wins and points per start.

    Entries that did not qualify or withdrew are no starts; a driver with no
    start in a season keeps a row of zeros and a NULL rate.
    """
    facts = results.select("race_id", "driver_id", "position", "points", "status").join(races.select("race_id", "season"), "race_id")
    started = F.coalesce(~F.lower(F.trim("status")).isin(NOT_STARTED), F.lit(True))
    out = facts.groupBy("driver_id", "season").agg(
        F.count_if(started).alias("starts"), F.count_if(started & F.col("position").isNotNull()).alias("finishes"),
        F.count_if(started & (F.col("position") == 1)).alias("wins"), F.coalesce(F.sum(F.when(started, F.col("points"))), F.lit(0)).alias("_points"))
    rate = F.when(F.col("starts") > 0, F.col("_points").cast("double") / F.col("starts"))
    return out.select("driver_id", "season", "starts", "finishes", "wins", rate.alias("points_per_start"))


def constructor_standings_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative points, wins and position of every team after every round of a season.

    A team is listed from its first result of the season on, also after rounds
    it missed.  Results are summed per round before anything is cumulated, so
    no window holds more than a season's rounds or a round's teams.
    """
    calendar = races.select("season", "round").distinct()
    facts = results.select("race_id", "constructor_id", "points", "position").join(races.select("race_id", "season", "round"), "race_id")
    scored = facts.groupBy("season", "round", "constructor_id").agg(F.sum("points").alias("_points"), F.count_if(F.col("position") == 1).alias("_wins"))
    entered = scored.groupBy("season", "constructor_id").agg(F.min("round").alias("_from"))
    listed = entered.join(calendar, "season").where(F.col("round") >= F.col("_from")).join(scored, ["season", "round", "constructor_id"], "left")
    so_far = Window.partitionBy("season", "constructor_id").orderBy("round")
    table = listed.select("season", "round", "constructor_id", F.coalesce(F.sum("_points").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("points"),
                          F.sum(F.coalesce("_wins", F.lit(0))).over(so_far).alias("wins"))
    place = F.rank().over(Window.partitionBy("season", "round").orderBy(F.desc("points"), F.desc("wins")))
    return table.select("season", "round", "constructor_id", place.alias("position"), "points", "wins")


def _lap_ms(text: str) -> Column:
    """Milliseconds of a lap time such as ``1:23.456`` or ``83.456``; NULL for anything else, or what a long can't hold."""
    part = [F.regexp_extract(F.trim(text), r"^(?:([0-9]+):([0-9]{2})|([0-9]+))\.([0-9]{3})\z", i).try_cast("bigint") for i in (1, 2, 3, 4)]
    seconds = F.coalesce(F.try_add(F.try_multiply(part[0], F.lit(60)), part[1]), part[2])
    return F.try_add(F.try_multiply(seconds, F.lit(1000)), part[3])


def qualifying_to_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and driver: best qualifying lap, gap to the fastest, place, and the best finish it led to.

    A driver's entries of one race count together, whatever the team; drivers
    without a lap time are left out.  Windows hold one race's drivers.
    """
    laps = qualifying.select("race_id", "driver_id", F.least(*[_lap_ms(q) for q in ("q1", "q2", "q3")]).alias("ms"))
    best = laps.where("ms IS NOT NULL").groupBy("race_id", "driver_id").agg(F.min("ms").alias("best_ms"))
    race = Window.partitionBy("race_id")
    placed = best.select("race_id", "driver_id", "best_ms", (F.col("best_ms") - F.min("best_ms").over(race)).alias("gap_ms"),
                         F.rank().over(race.orderBy("best_ms")).alias("place"))
    finishes = results.groupBy("race_id", "driver_id").agg(F.min("position_order").alias("finish"))
    return placed.join(finishes, ["race_id", "driver_id"], "left").select("race_id", "driver_id", "best_ms", "gap_ms", "place", "finish")


QUALIFYING_TO_RACE_SQL = r"""
WITH times AS (SELECT race_id, driver_id, trim(unnest([q1, q2, q3]), ' ') AS t FROM qualifying),
best AS (
  SELECT race_id, driver_id,
         MIN(CASE WHEN regexp_full_match(t, '[0-9]+:[0-9]{2}\.[0-9]{3}')
                  THEN CAST(split_part(t, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS BIGINT)
                  WHEN regexp_full_match(t, '[0-9]+\.[0-9]{3}') THEN CAST(replace(t, '.', '') AS BIGINT) END) AS best_ms
  FROM times GROUP BY ALL HAVING best_ms IS NOT NULL),
finishes AS (
  SELECT race_id, driver_id, MIN(CAST(round(CAST(trim(position_order, ' ') AS DECIMAL(38,10)), 0) AS INTEGER)) AS finish
  FROM results GROUP BY ALL)
SELECT b.race_id, b.driver_id, best_ms, best_ms - MIN(best_ms) OVER (PARTITION BY b.race_id) AS gap_ms,
       RANK() OVER (PARTITION BY b.race_id ORDER BY best_ms) AS place, finish
FROM best b LEFT JOIN finishes f ON b.race_id = f.race_id AND b.driver_id = f.driver_id"""
