"""Loaders of the small reference tables, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pitlane.sources import loaders


def test_time_zone_offsets_keep_one_decimal(spark):
    # Made-up zones; 5.75 rounds half away from zero to 5.8.
    raw = spark.createDataFrame([("NA", "Zone/A", "5.75", "1", "-3.25"), ("XX", "Zone/B", " 2 ", None, "0")],
                                "country_code string, name string, gmt_offset string, dst_offset string, "
                                "raw_offset string")
    rows = {r.name: (r.id, r.gmt_offset, r.dst_offset, r.raw_offset) for r in loaders.load_time_zones(raw).collect()}
    assert rows["Zone/A"] == (1, Decimal("5.8"), Decimal("1.0"), Decimal("-3.3"))
    assert rows["Zone/B"] == (2, Decimal("2.0"), None, Decimal("0.0"))


def test_feature_codes_keep_dotted_codes_only(spark):
    raw = spark.createDataFrame([("P.PPL", "populated place", None), ("PPLX", "no class", None),
                                 ("A.ADM1", "first-order division", "x")], "code string, name string, description string")
    rows = sorted((r.feature_class, r.feature_code) for r in loaders.load_feature_codes(raw).collect())
    assert rows == [("A", "ADM1"), ("P", "PPL")]


def test_regions_need_a_known_continent(spark):
    columns = ("id bigint, code string, local_code string, name string, continent_code string, "
               "country_code string, wikipedia_link string, keywords string")
    good = spark.createDataFrame([(1, "BR-SP", "SP", "Sao Paulo", "SA", "BR", None, None),
                                  (2, "XX-1", "1", "Nowhere", None, "XX", None, None)], columns)
    continents = loaders.load_continents(spark)
    assert loaders.load_regions(good, continents).count() == 2
    bad = spark.createDataFrame([(3, "ZZ-1", "1", "Atlantis", "ZZ", "ZZ", None, None)], columns)
    with pytest.raises(Exception, match="unknown continent"):
        loaders.load_regions(bad, continents).collect()


def test_language_codes_numbered_in_file_order(spark):
    raw = spark.createDataFrame([("por", "por", "pt", "Portuguese"), ("eng", "eng", "en", "English")],
                                "iso_639_3 string, iso_639_2 string, iso_639_1 string, language_name string")
    assert [(r.id, r.iso_639_1) for r in loaders.load_language_codes(raw).orderBy("id").collect()] == \
        [(1, "pt"), (2, "en")]
