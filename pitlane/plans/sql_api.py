"""Reports callable from SQL: two views and thirteen table functions.

Reports are exposed as views and as table-returning functions that take one
entity key.  Each report's all-entity DataFrame is registered
as a temporary view, and each function is a SQL table function filtering
that view, so ``SELECT * FROM constructor_status_counts('corvane')`` plans
the same pushed-down filter as the DataFrame form, and a ``LATERAL`` call
answers for many keys in one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans import geo, reports

#: name -> (parameter, filter column or None for parameterless, output columns)
TABLE_FUNCTIONS = {
    "status_counts": (None, None, "status STRING, n_results BIGINT"),
    "constructor_status_counts": ("constructor_id", "constructor_id", "status STRING, n_results BIGINT"),
    "driver_status_counts": ("driver_id", "driver_id", "status STRING, n_results BIGINT"),
    "race_totals": (None, None, "n_races BIGINT, n_constructors BIGINT"),
    "circuit_lap_stats": (None, None,
                          "circuit STRING, n_races BIGINT, min_laps INT, avg_laps DECIMAL(38,1), max_laps INT"),
    "circuit_races": ("circuit", "circuit", "race_name STRING, season INT, laps INT, n_drivers BIGINT"),
    "constructor_driver_counts": (None, None, "constructor STRING, n_drivers BIGINT"),
    "constructor_driver_wins": ("constructor_id", "constructor_id", "driver STRING, wins BIGINT"),
    "constructor_summary": ("constructor_id", "constructor_id",
                            "wins BIGINT, n_drivers BIGINT, first_season INT, last_season INT"),
    "driver_career_span": ("driver_id", "driver_id", "first_season INT, last_season INT"),
    "driver_circuit_stats": ("driver_id", "driver_id",
                             "season INT, circuit STRING, points DECIMAL(16,2), wins BIGINT, n_races BIGINT"),
    "airports_near_cities": ("city", "city",
                             "city STRING, iata_code STRING, airport STRING, municipality STRING, "
                             "distance_km DECIMAL(10,2), type STRING"),
    "driver_points_by_season": ("driver_id", "driver_id",
                                "season INT, season_points DECIMAL(16,2), race_name STRING, circuit STRING, "
                                "points DECIMAL(6,2), position INT"),
}

VIEWS = ("results_enriched", "major_airports")


def report_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All-entity DataFrames behind the views and functions."""
    t = tables
    enriched = reports.results_enriched(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"])
    return {
        "results_enriched": enriched,
        "major_airports": geo.major_airports(t["airports"]),
        "status_counts": reports.status_counts(t["results"]),
        "constructor_status_counts": reports.constructor_status_counts(t["results"]),
        "driver_status_counts": reports.driver_status_counts(t["results"]),
        "race_totals": reports.race_totals(t["races"], t["constructors"]),
        "circuit_lap_stats": reports.circuit_lap_stats(t["races"], t["circuits"], t["results"]),
        "circuit_races": reports.circuit_races(t["races"], t["circuits"], t["results"]),
        "constructor_driver_counts": reports.constructor_driver_counts(t["constructors"], t["results"]),
        "constructor_driver_wins": reports.constructor_driver_wins(
            t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"]),
        "constructor_summary": reports.constructor_summary(t["constructors"], t["results"], t["races"]),
        "driver_career_span": reports.driver_career_span(t["drivers"], t["results"], t["races"]),
        "driver_circuit_stats": reports.driver_circuit_stats(t["results"], t["races"], t["circuits"]),
        "airports_near_cities": geo.airports_near_cities(t["cities"], t["airports"]),
        "driver_points_by_season": reports.driver_points_by_season(enriched),
    }


def register_sql_api(spark: SparkSession, tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Register the views and table functions; returns (name, kind) pairs."""
    frames = report_frames(tables)
    registered = []
    for name in VIEWS:
        frames[name].createOrReplaceTempView(name)
        registered.append((name, "view"))
    for name, (param, column, columns) in TABLE_FUNCTIONS.items():
        source = f"all_{name}"
        frames[name].createOrReplaceTempView(source)
        out_cols = ", ".join(c.strip().split(" ")[0] for c in columns.split(", "))
        if param is None:
            body = f"SELECT {out_cols} FROM {source}"
            signature = ""
        elif column == "city":
            body = f"SELECT {out_cols} FROM {source} WHERE lower({column}) = lower({name}.{param})"
            signature = f"{param} STRING"
        else:
            body = f"SELECT {out_cols} FROM {source} WHERE {column} = {name}.{param}"
            signature = f"{param} STRING"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) "
                  f"RETURNS TABLE ({columns}) RETURN {body}")
        registered.append((name, "table function"))
    return registered
