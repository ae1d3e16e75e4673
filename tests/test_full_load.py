"""Loading all tables from text files, and publishing them only if every rule holds."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.sources import files, full_load, warehouse

#: Made-up lines for every file; fields left out at the end are empty.
LINES = {
    "countries": [("1", "NA", "Namibia", "AF", "", "a, b"), ("2", "BR", 'Say "hi"', "SA"), ("1", "XX", "Later", "AF")],
    "time_zones": [("Africa/Windhoek", "NA", "2.0", "5.75", "2.0")],
    "feature_codes": [("P.PPL", "populated place", "x"), ("null", "no class")],
    "cities": [("7", '"Quoted" town', "town", "", "1.5", "2.5", "P", "PPL", "NA")],
    "regions": [("3", "NA-KH", "KH", "Khomas", "AF", "NA")],
    "language_codes": [("por", "por", "pt", "Portuguese")],
    "airports": [("9", "FYWH", "large_airport", "Hosea", "-22.5", "17.5", "5640", "AF", "NA", "NA-KH")],
    "circuits": [("ring", "Ring", "1.0", "2.0", "Town", "Namibia")],
    "constructors": [("arda", "Arda", "Namibian"), ("bor", "Bor")],
    "drivers": [("ann", "Ann", "Lee", "Namibian", "1990-01-02"), ("ray", "Ray", "Poe")],
    "races": [("10", "2020", "1", "Opening", "2020-03-01", "13:00:00", "ring")],
    "qualifying": [("10", "ann", "arda", " 7 ", "1:23.456")],
    "results": [("10", "ann", "arda", "1", "1", "1.0", "25", "50", "Finished"), ("10", "ray", "arda", "", "R", "2", "", "", "")],
    "driver_standings": [("2020", "1", "ann", "1", "25", "1")],
    "constructor_standings": [("2020", "1", "arda", "1.0", "25", "1")],
}


def write_files(folder: str, extra: dict[str, list[tuple]] | None = None) -> str:
    os.makedirs(folder)
    for table, (layout, columns) in files.SOURCE_FILES.items():
        with open(f"{folder}/{files.file_name(table)}", "w", encoding="utf-8", newline="") as out:
            lines = csv.writer(out, delimiter="," if layout == "csv" else "\t", lineterminator="\n", quotechar="\b" if layout == "tsv_backspace" else '"')
            if layout in ("csv", "tsv_header"):
                lines.writerow(["any", *columns[1:]])  # fields are bound by position
            lines.writerows([*row, *[""] * (len(columns) - len(row))] for row in LINES[table])
            lines.writerows((extra or {}).get(table, []))
    return folder


def test_text_files_become_a_published_warehouse(spark, scratch):
    root = f"{scratch}/warehouse"
    found = {(r.table_name, r.column_name): (r.n_filled, r.n_chars, r.total) for r in jobs.rebuild_from_files(spark, write_files(f"{scratch}/files"), root).collect()}
    assert len({table for table, _ in found}) == 17
    assert found["countries", "name"] == (2, 7 + 8, None)
    assert found["cities", "name"] == (1, 13, None) and found["cities", "ascii_name"] == (1, 4, None)
    assert found["results", "points"][::2] == (1, 25) and found["results", "status"] == (1, 8, None)
    assert found["qualifying", "position"] == (0, None, 0) and found["feature_codes", "feature_class"] == (1, 1, None)
    assert found["drivers", "dob"] == (1, None, None)
    folder = warehouse.current_version(spark, root)
    assert spark.read.parquet(f"{folder}/users").count() == 5 and spark.read.parquet(f"{folder}/users_log").count() == 0
    assert len(os.listdir(folder)) == 20


@pytest.mark.parametrize("line", [("2020", "1", "ann"), ("2020", "1", "ann", "1", "25", "1", "more")])
def test_a_line_with_a_wrong_number_of_fields_fails_the_load(spark, scratch, line):
    with pytest.raises(Exception, match="MALFORMED"):
        jobs.rebuild_from_files(spark, write_files(f"{scratch}/files", {"driver_standings": [line]}), f"{scratch}/warehouse")
    assert warehouse.current_version(spark, f"{scratch}/warehouse") is None


def test_each_kind_of_violation_keeps_the_published_version(spark, scratch):
    root = f"{scratch}/warehouse"
    sound = {
        "continents": spark.createDataFrame([("EU", "Europe")], "code string, name string"),
        "regions": spark.createDataFrame([(1, "A-1", "North", "EU")], "id bigint, code string, name string, continent_code string"),
        "users": spark.createDataFrame([(1, "admin", "admin")], "userid bigint, login string, role string"),
    }
    full_load.publish_if_sound(spark, sound, root)
    before = warehouse.current_version(spark, root)
    regions, users = sound["regions"], sound["users"]
    broken = {
        "unique_key (code)": {"regions": regions.union(regions.withColumn("id", F.lit(2)))},
        "not_null (name)": {"regions": regions.withColumn("name", F.lit(None).cast("string"))},
        "references_continents.code (continent_code)": {"regions": regions.withColumn("continent_code", F.lit("XX"))},
        "max_length_20 (code)": {"regions": regions.withColumn("code", F.lit("x" * 21))},
        "allowed_values (role)": {"users": users.withColumn("role", F.lit("pilot"))},
    }
    for rule, change in broken.items():
        with pytest.raises(full_load.ConstraintError) as error:
            full_load.publish_if_sound(spark, sound | change, root)
        assert f"{error.value}" == f"{next(iter(change))}: {rule} broken 1 times"
        assert warehouse.current_version(spark, root) == before
