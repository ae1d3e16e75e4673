"""The delimited text files a warehouse is loaded from, and staging them as raw tables.

Each file has one of four layouts (:data:`pitlane.sources.scan.DIALECTS`) and its
fields are bound by position, whatever a header says.  Staging parses every
file once and in parallel, keeps all fields as text, and fails when a line has
too few or too many of them; the loaders then type the staged tables like
any other source folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.scan import read_delimited

#: Layout and fields of every file, which is called <table>.csv or <table>.tsv.
SOURCE_FILES: dict[str, tuple[str, list[str]]] = {
    "countries": ("csv", ["id", "code", "name", "continent_code", "wikipedia_link", "keywords"]),
    "time_zones": ("tsv_header", ["name", "country_code", "gmt_offset", "dst_offset", "raw_offset"]),
    "feature_codes": ("tsv", ["code", "name", "description"]),
    "cities": ("tsv_backspace", ["id", "name", "ascii_name", "alternate_names", "latitude", "longitude", "feature_class", "feature_code",
                                 "country_code", "cc2", "admin1_code", "admin2_code", "admin3_code", "admin4_code", "population",
                                 "elevation", "dem", "time_zone_name", "modification_date"]),
    "regions": ("csv", ["id", "code", "local_code", "name", "continent_code", "country_code", "wikipedia_link", "keywords"]),
    "language_codes": ("tsv_header", ["iso_639_3", "iso_639_2", "iso_639_1", "language_name"]),
    "airports": ("csv", ["id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft", "continent_code", "country_code",
                         "iso_region", "municipality", "scheduled_service", "icao_code", "iata_code", "gps_code", "local_code", "home_link",
                         "wikipedia_link", "keywords"]),
    "circuits": ("csv", ["circuit_id", "name", "lat", "long", "locality", "country", "wikipedia_url"]),
    "constructors": ("csv", ["constructor_id", "name", "nationality", "wikipedia_url"]),
    "drivers": ("csv", ["driver_ref", "given_name", "family_name", "nationality", "dob"]),
    "races": ("csv", ["race_id", "season", "round", "race_name", "race_date", "race_time", "circuit_id"]),
    "qualifying": ("csv", ["race_id", "driver_id", "constructor_id", "position", "q1", "q2", "q3"]),
    "results": ("csv", ["race_id", "driver_id", "constructor_id", "grid", "position", "position_order", "points", "laps", "status"]),
    "driver_standings": ("csv", ["season", "round", "driver_id", "position", "points", "wins"]),
    "constructor_standings": ("csv", ["season", "round", "constructor_id", "position", "points", "wins"]),
}

#: Small tables whose ids or first rows follow the order of lines.
IN_LINE_ORDER = {"countries", "time_zones", "feature_codes", "language_codes", "constructors"}


def file_name(table: str) -> str:
    return f"{table}.{'csv' if SOURCE_FILES[table][0] == 'csv' else 'tsv'}"


def read_file(spark: SparkSession, files_dir: str, table: str) -> DataFrame:
    """The lines of one file as text columns, in their order where the loaders need it."""
    layout, columns = SOURCE_FILES[table]
    lines = read_delimited(spark, f"{files_dir.rstrip('/')}/{file_name(table)}", columns, layout)
    if table not in IN_LINE_ORDER:
        return lines
    return lines.orderBy("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())


def stage_files(spark: SparkSession, files_dir: str, staged_dir: str, parallel_writes: int = 4) -> str:
    """Write every file of ``files_dir`` as a raw Parquet table under ``staged_dir``, a new folder; returns it."""
    def stage(table: str) -> None:
        read_file(spark, files_dir, table).write.mode("errorifexists").parquet(f"{staged_dir}/{table}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for done in [pool.submit(stage, table) for table in SOURCE_FILES]:
            done.result()
    return staged_dir
