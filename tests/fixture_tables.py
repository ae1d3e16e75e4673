"""A hand-sized racing warehouse with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pitlane.sources import loaders


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def fixture(spark: SparkSession) -> dict:
    constructors = spark.createDataFrame(
        [("red", "Red", None, None), ("blue", "Blue", None, None), ("idle", "Idle", None, None)],
        "constructor_id string, name string, nationality string, wikipedia_url string")
    drivers = spark.createDataFrame(
        [("ana", "Ana", "Silva", "Lusian", d("1990-01-01")),
         ("ana2", "Ana", "Silva", "Lusian", d("1995-05-05")),
         ("bo", "Bo", "da Silva", "Lusian", d("1897-03-04")),
         ("cy", "Cy", "Núñez", None, d("2000-02-02"))],
        "driver_ref string, given_name string, family_name string, nationality string, dob date")
    circuits = spark.createDataFrame(
        [("north", "North", None, None, None, None, None), ("south", "South", None, None, None, None, None)],
        "circuit_id string, name string, lat decimal(10,7), long decimal(10,7), locality string, "
        "country string, wikipedia_url string")
    races = spark.createDataFrame(
        [("r1", 2023, 1, "North GP", d("2023-03-01"), None, "north"),
         ("r2", 2024, 1, "North GP", d("2024-03-01"), None, "north"),
         ("r3", 2024, 2, "South GP", d("2024-04-01"), None, "south"),
         ("r4", 2024, 3, "Late GP", d("2024-05-01"), None, "south")],
        "race_id string, season int, round int, race_name string, race_date date, race_time string, "
        "circuit_id string")
    results = spark.createDataFrame(
        [("r1", "ana", "red", "", "1", "1", "25", "50", "Finished"),
         ("r1", "bo", "blue", "", "", "2", "0", "11", "Engine"),
         ("r2", "ana", "red", "", "2", "2", "18", "52", "Finished"),
         ("r2", "ana2", "red", "", "1", "1", "25", "52", "Finished"),
         ("r3", "ana", "blue", "", "1", "1", "12.5", "30", "Finished"),
         ("r3", "bo", "red", "", "", "3", "", "", None),
         ("r3", "ghost", "red", "", "2", "2", "9", "29", "Lapped")],
        "race_id string, driver_id string, constructor_id string, grid string, position string, "
        "position_order string, points string, laps string, status string")
    return {
        "constructors": loaders.load_constructors(constructors, ids=False),
        "drivers": loaders.load_drivers(drivers, ids=False),
        "circuits": loaders.load_circuits(circuits),
        "races": loaders.load_races(races),
        "results": loaders.load_results(results),
    }
