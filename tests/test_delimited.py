"""Reading delimited source files in their four layouts."""

from __future__ import annotations

import pytest

from pitlane.sources import loaders
from pitlane.sources.scan import read_delimited


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_with_header_quotes_and_na(spark, scratch):
    # Made-up country rows: a real code NA, quoted commas, doubled quotes, a repeated id.
    path = _write(scratch, "countries.csv",
                  'id,code,name,continent_code,wikipedia_link,keywords\n'
                  '1,NA,Namibia,AF,,"a, b"\n'
                  '2,BR,"Say ""hi""",SA,x,\n'
                  '1,XX,Later,AF,y,z\n')
    cols = ["id", "code", "name", "continent_code", "wikipedia_link", "keywords"]
    raw = read_delimited(spark, path, cols, "csv")
    got = [tuple(r) for r in raw.collect()]
    assert got[0][:4] == ("1", "NA", "Namibia", "AF") and got[0][5] == "a, b"
    assert got[1][2] == 'Say "hi"'
    countries = {r.id: r.name for r in loaders.load_countries(raw).collect()}
    assert countries == {1: "Namibia", 2: 'Say "hi"'}


def test_tsv_layouts(spark, scratch):
    # Made-up time-zone, place-type and gazetteer lines.
    header = _write(scratch, "tz.tsv", "country_code\tname\tgmt\n"
                                       "NA\tAfrica/Windhoek\t5.75\n")
    assert [tuple(r) for r in read_delimited(spark, header, ["cc", "name", "gmt"], "tsv_header").collect()] == \
        [("NA", "Africa/Windhoek", "5.75")]
    bare = _write(scratch, "codes.tsv", "P.PPL\tpopulated place\tx\n")
    assert read_delimited(spark, bare, ["code", "name", "d"], "tsv").count() == 1
    raw = _write(scratch, "cities.tsv", '1\t"Quoted" name\t\n')
    rows = [tuple(r) for r in read_delimited(spark, raw, ["id", "name", "alt"], "tsv_backspace").collect()]
    assert rows == [("1", '"Quoted" name', None)]


def test_wrong_field_count_fails(spark, scratch):
    path = _write(scratch, "bad.csv", "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(spark, path, ["a", "b"], "csv").collect()


def test_quoted_empty_is_text_and_unquoted_empty_is_null(spark, scratch):
    path = _write(scratch, "e.csv", 'a,b,c\n1,,""\n')
    assert [tuple(r) for r in read_delimited(spark, path, ["a", "b", "c"], "csv").collect()] == [("1", None, "")]
