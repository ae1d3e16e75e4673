"""Team surname searches: drivers with a result for the team, by surname."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def like_pattern(text: str) -> str:
    """``%text%`` as a LIKE pattern; ``%`` and ``_`` in the text stay wildcards.

    A backslash before an ordinary character is dropped (it would only
    escape that character), so the pattern is valid for Spark's LIKE.
    """
    cleaned = re.sub(r"\\(?![\\%_])(.)", r"\1", text, flags=re.S)
    if cleaned.endswith("\\") and not cleaned.endswith("\\\\"):
        cleaned = cleaned[:-1]
    return f"%{cleaned}%"


def _team_drivers(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Result rows of the matching drivers, with the driver's columns.

    The (usually few) matching drivers filter the facts in the join itself,
    so only their results reach the de-duplication that follows.
    """
    return results.select("constructor_id", F.col("driver_id").alias("driver_ref")).join(drivers, "driver_ref")


def search_drivers_partial(drivers: DataFrame, results: DataFrame, countries: DataFrame,
                           text: str = "da", constructor_id: str | None = None) -> DataFrame:
    """Drivers whose surname contains ``text`` ignoring case, per team.

    Origin is the name of the driver's country when it has one, else the
    nationality.  Rows are distinct over all output columns, and in order of
    the name when one team is asked for.
    """
    if constructor_id is not None:
        results = results.where(F.col("constructor_id") == constructor_id)
    matching = drivers.where(F.col("family_name").ilike(like_pattern(text)))
    found = _team_drivers(results, matching)
    names = F.broadcast(countries.select(F.col("id").alias("country_id"), F.col("name").alias("country")))
    found = found.join(names, "country_id", "left")
    rows = found.select("constructor_id", F.concat(F.col("given_name"), F.lit(" "), F.col("family_name")).alias("full_name"),
                        "dob", F.coalesce(F.col("country"), F.col("nationality")).alias("origin")).distinct()
    return rows if constructor_id is None else rows.orderBy("full_name")


def search_drivers_exact(drivers: DataFrame, results: DataFrame, surname: str = "Zedra",
                         constructor_id: str | None = None) -> DataFrame:
    """Drivers whose whole surname equals ``surname`` ignoring case, per team."""
    if constructor_id is not None:
        results = results.where(F.col("constructor_id") == constructor_id)
    matching = drivers.where(F.lower(F.col("family_name")) == F.lower(F.lit(surname)))
    found = _team_drivers(results, matching)
    return (found.select("constructor_id",
                         F.concat(F.col("given_name"), F.lit(" "), F.col("family_name")).alias("full_name"),
                         "dob", "nationality")
            .distinct())


SEARCH_DRIVERS_PARTIAL_SQL = """
SELECT DISTINCT r.constructor_id, d.given_name || ' ' || d.family_name AS full_name, d.dob,
       d.nationality AS origin
FROM results r JOIN drivers d ON r.driver_id = d.driver_ref
WHERE lower(d.family_name) LIKE lower('%da%')"""

SEARCH_DRIVERS_EXACT_SQL = """
SELECT DISTINCT r.constructor_id, d.given_name || ' ' || d.family_name AS full_name, d.dob,
       d.nationality
FROM results r JOIN drivers d ON r.driver_id = d.driver_ref
WHERE lower(d.family_name) = lower('Zedra')"""
