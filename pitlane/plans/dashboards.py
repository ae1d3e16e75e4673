"""Role dashboards and the report-3 document, each one lazy plan.

Values one figure needs from another (the latest season, an entity's key)
are joins, so a dashboard is a single plan with no round trip to the
driver.  Arrays hold aggregated rows only and are sorted
explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.ordering import sorted_structs
from pitlane.plans import reports

#: The dashboard's placeholder for a driver without any team.
NO_TEAM = "—"


def admin_dashboard(drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                    circuits: DataFrame, results: DataFrame, constructor_standings: DataFrame,
                    driver_standings: DataFrame) -> DataFrame:
    """Totals, latest season, its races, team points and driver points as one row."""
    totals = reports.entity_totals(drivers, constructors, races)
    season = reports.latest_season(races)
    calendar = reports.season_calendar(races, circuits, results)
    teams = reports.season_constructor_points(constructor_standings, constructors, races)
    people = reports.season_driver_points(driver_standings, drivers, races)
    race_list = calendar.agg(sorted_structs(
        [F.col(c) for c in ("race_id", "race_name", "circuit", "race_date", "race_time", "max_laps")],
        [F.col("race_date").isNull(), F.col("race_date"), F.col("race_id")]).alias("races"))
    team_list = teams.agg(sorted_structs(
        [F.col("constructor"), F.col("points")],
        [F.col("points").isNotNull(), -F.col("points"), F.col("constructor")]).alias("constructors"))
    people_list = people.agg(sorted_structs(
        [F.col("driver"), F.col("points")],
        [F.col("points").isNotNull(), -F.col("points"), F.col("driver")]).alias("drivers"))
    return (totals.crossJoin(season).crossJoin(race_list).crossJoin(team_list).crossJoin(people_list)
            .select("n_drivers", "n_constructors", "n_seasons", "season", "races", "constructors", "drivers"))


def constructor_dashboard(constructors: DataFrame, results: DataFrame, races: DataFrame,
                          constructor_id: str | None = None) -> DataFrame:
    """Per team: name, wins, drivers, first and last season (0, 0, NULL, NULL if idle)."""
    summary = reports.constructor_summary(constructors, results, races, constructor_id)
    names = constructors.select("constructor_id", F.col("name").alias("constructor"))
    return names.join(summary, "constructor_id").select(
        "constructor_id", "constructor", "wins", "n_drivers", "first_season", "last_season")


_CIRCUIT_ENTRY = T.ArrayType(T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("circuit", T.StringType()),
    T.StructField("points", T.DecimalType(16, 2)), T.StructField("wins", T.LongType()),
    T.StructField("n_races", T.LongType())]))


def driver_dashboard(drivers: DataFrame, results: DataFrame, races: DataFrame, circuits: DataFrame,
                     constructors: DataFrame, driver_id: str | None = None) -> DataFrame:
    """Per driver: name, nationality, latest team, career span and circuit figures.

    One pass over the facts: results of known races, with the circuit and
    team names attached by broadcast (both fixed dimensions, left joins so
    unknown ones stay NULL), are reduced per (driver, season, circuit);
    a second aggregate per driver then gives the latest team (a NULL date
    counts as newest, ties to the greatest name; a packed long keeps both
    aggregates hash-based), the first and last season
    and the sorted circuit list.  The list is bounded by seasons times
    circuits, however many results a driver has.
    """
    people = drivers.select(
        F.col("driver_ref").alias("driver_id"),
        F.concat(F.col("given_name"), F.lit(" "), F.col("family_name")).alias("full_name"),
        "nationality")
    if driver_id is not None:
        people = people.where(F.col("driver_id") == driver_id)
        results = results.where(F.col("driver_id") == driver_id)
    names = F.broadcast(circuits.select("circuit_id", F.col("name").alias("circuit")))
    ranks = reports.team_name_ranks(constructors)
    teams = F.broadcast(ranks.select("constructor_id", "_rank"))
    facts = (results.select("race_id", "driver_id", "constructor_id", "points", "position")
             .join(races.select("race_id", "season", "race_date", "circuit_id").hint("shuffle_hash"), "race_id")
             .join(names, "circuit_id", "left").join(teams, "constructor_id", "left"))
    latest = F.when(F.col("_rank").isNotNull(), reports.latest_key(F.col("race_date"), F.col("_rank")))
    per_circuit = facts.groupBy("driver_id", "season", "circuit").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("decimal(16,2)").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"), F.count(F.lit(1)).alias("n_races"),
        F.max(latest).alias("latest"))
    # (season, circuit) lead the struct and are unique per driver, so the
    # struct's natural order is the list's order.
    entry = F.struct(F.col("season").cast("int").alias("season"), "circuit", "points", "wins", "n_races")
    per_driver = per_circuit.groupBy("driver_id").agg(
        F.max("latest").alias("latest"),
        F.min("season").cast("int").alias("first_season"), F.max("season").cast("int").alias("last_season"),
        F.collect_list(F.when(F.col("circuit").isNotNull(), entry)).alias("entries"))
    team_names = F.broadcast(ranks.select("_rank", F.col("constructor").alias("team")).distinct())
    out = (people.join(per_driver, "driver_id", "left")
           .withColumn("_rank", reports.key_rank(F.col("latest")))
           .join(team_names, "_rank", "left"))
    circuits_list = F.sort_array(F.col("entries"))
    return out.select(
        "driver_id", "full_name", "nationality",
        F.coalesce(F.col("team"), F.lit(NO_TEAM)).alias("constructor"),
        "first_season", "last_season",
        F.coalesce(circuits_list, F.array().cast(_CIRCUIT_ENTRY)).alias("circuits"))


def race_hierarchy(races: DataFrame, constructors: DataFrame, circuits: DataFrame,
                   results: DataFrame) -> DataFrame:
    """Report 3 as one row: totals, drivers per team, lap statistics per circuit.

    Both lists are bounded by the fixed team and circuit dimensions.  The
    drill-down per circuit is :func:`pitlane.plans.reports.circuit_races`.
    """
    totals = reports.race_totals(races, constructors)
    teams = reports.constructor_driver_counts(constructors, results).agg(sorted_structs(
        [F.col("constructor"), F.col("n_drivers")], [F.col("constructor")]).alias("constructors"))
    laps = reports.circuit_lap_stats(races, circuits, results).agg(sorted_structs(
        [F.col(c) for c in ("circuit", "n_races", "min_laps", "avg_laps", "max_laps")],
        [-F.col("n_races"), F.col("circuit")]).alias("circuits"))
    return totals.crossJoin(teams).crossJoin(laps)


# --- Reference SQL (DuckDB dialect, raw tables as views) ----------------------

_LATEST = "(SELECT MAX(season) FROM races)"

ADMIN_DASHBOARD_SQL = f"""
WITH {reports.TYPED_RESULTS_SQL},
cal AS (
  SELECT ra.race_id, ra.race_name, c.name AS circuit, ra.race_date, ra.race_time,
         (SELECT MAX(r.laps) FROM typed_results r WHERE r.race_id = ra.race_id) AS max_laps
  FROM races ra JOIN circuits c ON ra.circuit_id = c.circuit_id WHERE ra.season = {_LATEST}),
tp AS (
  SELECT t.name AS constructor,
         CAST(SUM(CAST(NULLIF(trim(s.points, ' '), '') AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS points
  FROM constructor_standings s JOIN constructors t ON s.constructor_id = t.constructor_id
  WHERE CAST(NULLIF(trim(s.season, ' '), '') AS INTEGER) = {_LATEST} GROUP BY t.name),
dp AS (
  SELECT d.given_name || ' ' || d.family_name AS driver,
         CAST(SUM(CAST(NULLIF(trim(s.points, ' '), '') AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS points
  FROM driver_standings s JOIN drivers d ON s.driver_id = d.driver_ref
  WHERE CAST(NULLIF(trim(s.season, ' '), '') AS INTEGER) = {_LATEST} GROUP BY d.given_name, d.family_name)
SELECT (SELECT COUNT(*) FROM drivers) AS n_drivers, (SELECT COUNT(*) FROM constructors) AS n_constructors,
       (SELECT COUNT(DISTINCT season) FROM races) AS n_seasons, CAST({_LATEST} AS INTEGER) AS season,
       COALESCE((SELECT list({{'race_id': race_id, 'race_name': race_name, 'circuit': circuit,
                              'race_date': race_date, 'race_time': race_time, 'max_laps': max_laps}}
                             ORDER BY race_date NULLS LAST, race_id) FROM cal), []) AS races,
       COALESCE((SELECT list({{'constructor': constructor, 'points': points}}
                             ORDER BY points DESC NULLS FIRST, constructor) FROM tp), []) AS constructors,
       COALESCE((SELECT list({{'driver': driver, 'points': points}}
                             ORDER BY points DESC NULLS FIRST, driver) FROM dp), []) AS drivers"""

RACE_HIERARCHY_SQL = f"""
WITH {reports.TYPED_RESULTS_SQL},
g AS (
  SELECT c.name AS circuit, COUNT(DISTINCT ra.race_id) AS n_races,
         MIN(r.laps) AS min_laps, MAX(r.laps) AS max_laps,
         SUM(CAST(r.laps AS HUGEINT)) AS s, COUNT(r.laps) AS n
  FROM races ra JOIN circuits c ON ra.circuit_id = c.circuit_id
  LEFT JOIN typed_results r ON r.race_id = ra.race_id
  GROUP BY c.name),
cls AS (
  SELECT circuit, n_races, min_laps,
         CASE WHEN n > 0 THEN CAST(CAST((20 * s + n) // (2 * n) AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) END
           AS avg_laps, max_laps
  FROM g),
cdc AS ({reports.CONSTRUCTOR_DRIVER_COUNTS_SQL})
SELECT (SELECT COUNT(*) FROM races) AS n_races, (SELECT COUNT(*) FROM constructors) AS n_constructors,
       (SELECT list({{'constructor': constructor, 'n_drivers': n_drivers}} ORDER BY constructor) FROM cdc)
         AS constructors,
       (SELECT list({{'circuit': circuit, 'n_races': n_races, 'min_laps': min_laps, 'avg_laps': avg_laps,
                     'max_laps': max_laps}} ORDER BY n_races DESC, circuit) FROM cls) AS circuits"""
