"""Typed loaders: raw input rows to the warehouse's typed tables.

Each loader is a pure DataFrame-to-DataFrame step over one raw table (text or
loosely typed columns as delivered) and returns the typed table in its
warehouse column order.  Text is never trimmed or case-folded unless a rule
says so.  The numeric rules live in :mod:`pitlane.functions.text_numbers`;
with ANSI casts a text that breaks a strict rule fails the job, so a load that
writes its output only after the job succeeds writes all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.text_numbers import (decimal_text, digits_only_int,
                                            required_rounded_int, rounded_int,
                                            strict_int)
from pitlane.operators.dedupe import first_per_key
from pitlane.operators.ids import assign_ids
from pitlane.sources.scan import ROW_ORDER, with_row_order

#: The seven continents (code, name) of the continents table.
CONTINENTS = [
    ("AF", "Africa"), ("AN", "Antarctica"), ("AS", "Asia"), ("EU", "Europe"),
    ("NA", "North America"), ("OC", "Oceania"), ("SA", "South America"),
]


class LoadError(ValueError):
    """Raised when an input breaks a rule that must fail the whole load."""


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def load_continents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CONTINENTS, "code string, name string")


def load_countries(raw: DataFrame) -> DataFrame:
    """One row per id, the first in the table's row order winning.

    The four columns no input fills are NULL.  Two different ids
    carrying the same code fail the load (:class:`LoadError`); the check
    runs on the de-duplicated table, whose size is bounded by the number of
    countries.
    """
    ordered = with_row_order(raw).select(
        F.col("id").cast("long").alias("id"), F.col("code").cast("string").alias("code"),
        "name", "continent_code", "wikipedia_link", "keywords", ROW_ORDER)
    first = first_per_key(ordered, ["id"], ROW_ORDER)
    typed = first.select(
        "id", "code", "name", "continent_code", "wikipedia_link", "keywords",
        _null("string").alias("capital"), _null("decimal(15,2)").alias("area_sq_km"),
        _null("bigint").alias("population"), _null("string").alias("nationality"))
    return typed


def check_country_codes(countries: DataFrame) -> None:
    """Fail when a code names more than one country id."""
    clash = (countries.groupBy("code").agg(F.count_distinct("id").alias("n"))
             .filter(F.col("n") > 1).limit(5).collect())
    if clash:
        raise LoadError(f"country codes held by several ids: {[r['code'] for r in clash]}")


def load_time_zones(raw: DataFrame, ids: bool = True) -> DataFrame:
    """Time zones with offsets kept to one decimal (5.75 becomes 5.8)."""
    typed = with_row_order(raw).select(
        "country_code", "name",
        *[F.trim(F.col(c)).cast("decimal(5,1)").alias(c)
          for c in ("gmt_offset", "dst_offset", "raw_offset")], ROW_ORDER)
    return _serial(typed, ids)


def load_feature_codes(raw: DataFrame, ids: bool = True) -> DataFrame:
    """Place-type codes: dotted codes only, split into class and code."""
    dotted = with_row_order(raw).filter(F.col("code").contains("."))
    typed = dotted.select(
        F.split_part(F.col("code"), F.lit("."), F.lit(1)).alias("feature_class"),
        F.split_part(F.col("code"), F.lit("."), F.lit(2)).alias("feature_code"),
        "name", "description", ROW_ORDER)
    return _serial(typed, ids)


def load_regions(raw: DataFrame, continents: DataFrame) -> DataFrame:
    """Country subdivisions; a continent code must name a known continent.

    A row with an unknown continent fails the load: the check is a
    ``raise_error`` inside the plan, so it fails the job that writes it.
    """
    typed = raw.select(
        F.col("id").cast("long").alias("id"), "code", "local_code", "name",
        "continent_code", "country_code", "wikipedia_link", "keywords")
    known = F.broadcast(continents.select(F.col("code").alias("_continent")))
    checked = typed.join(known, typed.continent_code == known._continent, "left")
    bad = F.col("continent_code").isNotNull() & F.col("_continent").isNull()
    return checked.select(
        *[F.when(bad, F.raise_error(F.concat(F.lit("unknown continent: "), F.col("continent_code"))))
          .otherwise(F.col(c)).alias(c) if c == "continent_code" else F.col(c)
          for c in typed.columns])


def load_language_codes(raw: DataFrame, ids: bool = True) -> DataFrame:
    """ISO language codes and names."""
    typed = with_row_order(raw).select("iso_639_3", "iso_639_2", "iso_639_1", "language_name", ROW_ORDER)
    return _serial(typed, ids)


def load_cities(raw: DataFrame) -> DataFrame:
    """The gazetteer: 19 typed columns, text as delivered."""
    return raw.select(
        F.col("id").cast("long").alias("id"), "name", "ascii_name", "alternate_names",
        F.col("latitude").cast("decimal(10,7)").alias("latitude"),
        F.col("longitude").cast("decimal(10,7)").alias("longitude"),
        "feature_class", "feature_code", "country_code", "cc2",
        "admin1_code", "admin2_code", "admin3_code", "admin4_code",
        F.col("population").cast("long").alias("population"),
        F.col("elevation").cast("int").alias("elevation"),
        F.col("dem").cast("int").alias("dem"), "time_zone_name",
        F.col("modification_date").cast("date").alias("modification_date"))


def load_airport_types(raw_airports: DataFrame) -> DataFrame:
    """The distinct type texts, numbered 1, 2, 3 ... in binary order of type."""
    types = raw_airports.select("type").where(F.col("type").isNotNull()).distinct()
    return assign_ids(types, order_by=["type"]).select("id", "type")


def load_airports(raw: DataFrame, airport_types: DataFrame) -> DataFrame:
    """Airports with the type text replaced by its id; ``city_id`` is NULL.

    The type table is joined without a hint: adaptive execution sees its
    actual (tiny) size at run time and broadcasts it.
    """
    typed = raw.join(airport_types.select(F.col("id").alias("airport_type_id"), "type"), "type")
    return typed.select(
        F.col("id").cast("long").alias("id"), "ident",
        F.col("airport_type_id").cast("long").alias("airport_type_id"), "name",
        F.col("latitude_deg").cast("decimal(10,7)").alias("latitude_deg"),
        F.col("longitude_deg").cast("decimal(10,7)").alias("longitude_deg"),
        F.col("elevation_ft").cast("int").alias("elevation_ft"),
        "continent_code", "country_code", "iso_region", "municipality",
        _null("int").alias("city_id"), "scheduled_service", "icao_code", "iata_code",
        "gps_code", "local_code", "home_link", "wikipedia_link", "keywords")


def load_circuits(raw: DataFrame) -> DataFrame:
    """Circuits; text is kept as delivered and ``city_id`` is NULL."""
    return raw.select(
        "circuit_id", "name",
        F.col("lat").cast("decimal(10,7)").alias("lat"),
        F.col("long").cast("decimal(10,7)").alias("long"),
        "locality", "country", _null("int").alias("city_id"), "wikipedia_url")


def load_constructors(raw: DataFrame, ids: bool = True) -> DataFrame:
    """Teams; ``id`` is the 1-based position in the table's row order.

    The team table is a fixed dimension of a few hundred rows, so its ids
    come from one ``row_number`` over file order rather than the
    distributed numbering used for growing tables.
    """
    columns = ["constructor_id", "name", _null("bigint").alias("country_id"), "nationality", "wikipedia_url"]
    if not ids:
        return raw.select(*columns)
    ordered = with_row_order(raw).select(*columns, ROW_ORDER)
    numbered = ordered.withColumn("id", F.row_number().over(Window.orderBy(ROW_ORDER)).cast("long"))
    return numbered.select("id", *[c for c in ordered.columns if c != ROW_ORDER])


def load_drivers(raw: DataFrame, ids: bool = True) -> DataFrame:
    """Drivers; the file key fills both ``driver_id`` and ``driver_ref``.

    Ids are 1..n in no promised order, so rows are numbered where they lie
    instead of being sorted first.
    """
    typed = raw.select(
        F.col("driver_ref").alias("driver_id"), "driver_ref", "given_name", "family_name",
        _null("bigint").alias("country_id"), "nationality",
        F.col("dob").cast("date").alias("dob"))
    if not ids:
        return typed
    return assign_ids(typed, scan_order=True)


def load_races(raw: DataFrame) -> DataFrame:
    """Races; the time of day stays ``HH:MM:SS`` text."""
    return raw.select(
        F.col("race_id").cast("string").alias("race_id"),
        strict_int(F.col("season").cast("string")).alias("season"),
        strict_int(F.col("round").cast("string")).alias("round"),
        "race_name", F.col("race_date").cast("date").alias("race_date"),
        F.col("race_time").cast("string").alias("race_time"), "circuit_id")


def load_seasons(races: DataFrame) -> DataFrame:
    """The distinct non-NULL seasons of the race table."""
    return races.select(F.col("season").cast("int").alias("season")).where(
        F.col("season").isNotNull()).distinct()


def load_qualifying(raw: DataFrame) -> DataFrame:
    """Qualifying entries: a position that is not all digits becomes NULL."""
    return raw.select(
        "race_id", "driver_id", "constructor_id",
        digits_only_int("position").alias("position"),
        *[F.col(c).cast("string").alias(c) for c in ("q1", "q2", "q3")])


def load_results(raw: DataFrame) -> DataFrame:
    """The results fact table with its three text-to-number rules.

    position: digits only, else NULL.  grid, laps: strict integers, blank is
    NULL.  position_order: decimal text rounded half away from zero, never
    blank.  points: two-place decimal, blank is NULL.  Status is untouched.
    """
    return raw.select(
        "race_id", "driver_id", "constructor_id",
        strict_int("grid").alias("grid"),
        digits_only_int("position").alias("position"),
        required_rounded_int("position_order").alias("position_order"),
        decimal_text("points", 6).alias("points"),
        strict_int("laps").alias("laps"),
        "status")


def _load_standings(raw: DataFrame, key: str) -> DataFrame:
    return raw.select(
        strict_int("season").alias("season"), strict_int("round").alias("round"), key,
        rounded_int("position").alias("position"),
        decimal_text("points", 8).alias("points"),
        rounded_int("wins").alias("wins"))


def load_constructor_standings(raw: DataFrame) -> DataFrame:
    """Team standings snapshots; unknown teams are kept."""
    return _load_standings(raw, "constructor_id")


def load_driver_standings(raw: DataFrame) -> DataFrame:
    """Driver standings snapshots; unknown drivers are kept."""
    return _load_standings(raw, "driver_id")


def _serial(typed: DataFrame, ids: bool) -> DataFrame:
    """Number rows in table order, or just drop the order column."""
    if not ids:
        return typed.drop(ROW_ORDER)
    return assign_ids(typed, order_by=[ROW_ORDER]).drop(ROW_ORDER)


# --- Reference SQL (DuckDB dialect; raw tables registered as views) -----------
# A plain scan of one Parquet file keeps file order, so ROW_NUMBER() OVER ()
# numbers rows in the table's row order.

LOAD_COUNTRIES_SQL = """
SELECT id, code, name, continent_code, wikipedia_link, keywords,
       CAST(NULL AS VARCHAR) AS capital, CAST(NULL AS DECIMAL(15,2)) AS area_sq_km,
       CAST(NULL AS BIGINT) AS population, CAST(NULL AS VARCHAR) AS nationality
FROM (SELECT *, ROW_NUMBER() OVER () AS pos FROM countries)
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY pos) = 1"""

LOAD_CIRCUITS_SQL = """
SELECT circuit_id, name, CAST(lat AS DECIMAL(10,7)) AS lat, CAST(long AS DECIMAL(10,7)) AS long,
       locality, country, CAST(NULL AS INTEGER) AS city_id, wikipedia_url
FROM circuits"""

LOAD_CONSTRUCTORS_SQL = """
SELECT ROW_NUMBER() OVER () AS id, constructor_id, name, CAST(NULL AS BIGINT) AS country_id,
       nationality, wikipedia_url
FROM constructors"""

LOAD_RACES_SQL = """
SELECT race_id, season, round, race_name, race_date, race_time, circuit_id FROM races"""

LOAD_SEASONS_SQL = "SELECT DISTINCT season FROM races WHERE season IS NOT NULL"

LOAD_RESULTS_SQL = """
SELECT race_id, driver_id, constructor_id,
       CAST(NULLIF(trim(grid, ' '), '') AS INTEGER) AS grid,
       CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS INTEGER) END AS position,
       CAST(round(CAST(trim(position_order, ' ') AS DECIMAL(38,10)), 0) AS INTEGER) AS position_order,
       CAST(NULLIF(trim(points, ' '), '') AS DECIMAL(6,2)) AS points,
       CAST(NULLIF(trim(laps, ' '), '') AS INTEGER) AS laps, status
FROM results"""


def _standings_sql(table: str, key: str) -> str:
    return f"""
SELECT CAST(NULLIF(trim(season, ' '), '') AS INTEGER) AS season,
       CAST(NULLIF(trim(round, ' '), '') AS INTEGER) AS round, {key},
       CAST(round(CAST(NULLIF(trim(position, ' '), '') AS DECIMAL(38,10)), 0) AS INTEGER) AS position,
       CAST(NULLIF(trim(points, ' '), '') AS DECIMAL(8,2)) AS points,
       CAST(round(CAST(NULLIF(trim(wins, ' '), '') AS DECIMAL(38,10)), 0) AS INTEGER) AS wins
FROM {table}"""


LOAD_CONSTRUCTOR_STANDINGS_SQL = _standings_sql("constructor_standings", "constructor_id")
LOAD_DRIVER_STANDINGS_SQL = _standings_sql("driver_standings", "driver_id")

LOAD_CITIES_SQL = """
SELECT id, name, ascii_name, alternate_names, CAST(latitude AS DECIMAL(10,7)) AS latitude,
       CAST(longitude AS DECIMAL(10,7)) AS longitude, feature_class, feature_code, country_code, cc2,
       admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, time_zone_name,
       modification_date
FROM cities"""

LOAD_AIRPORT_TYPES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY type) AS id, type
FROM (SELECT DISTINCT type FROM airports WHERE type IS NOT NULL)"""

LOAD_AIRPORTS_SQL = f"""
WITH types AS ({LOAD_AIRPORT_TYPES_SQL})
SELECT a.id, a.ident, t.id AS airport_type_id, a.name, CAST(a.latitude_deg AS DECIMAL(10,7)) AS latitude_deg,
       CAST(a.longitude_deg AS DECIMAL(10,7)) AS longitude_deg, a.elevation_ft, a.continent_code,
       a.country_code, a.iso_region, a.municipality, CAST(NULL AS INTEGER) AS city_id,
       a.scheduled_service, a.icao_code, a.iata_code, a.gps_code, a.local_code, a.home_link,
       a.wikipedia_link, a.keywords
FROM airports a JOIN types t ON a.type = t.type"""
