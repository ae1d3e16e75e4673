"""Reports on a hand-sized warehouse whose answers are worked out by hand."""

from __future__ import annotations

import pytest

from pitlane import jobs
from pitlane.plans import dashboards, search
from tests.fixture_tables import fixture


@pytest.fixture(scope="module")
def t(spark):
    return fixture(spark)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_dashboard_agrees_with_the_single_reports(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    spans = {tuple(r) for r in jobs.driver_career_span(spark, path).collect()}
    teams = {tuple(r) for r in jobs.driver_latest_constructor(spark, path).collect()}
    stats = {tuple(r) for r in jobs.driver_circuit_stats(spark, path).collect()}
    rows = jobs.driver_dashboard(spark, path).collect()
    drivers = {r.driver_id for r in rows}
    assert {(r.driver_id, r.first_season, r.last_season) for r in rows} == spans
    assert {(r.driver_id, r.constructor) for r in rows if r.constructor != dashboards.NO_TEAM} == teams
    assert {(r.driver_id, *c) for r in rows for c in r.circuits} == {s for s in stats if s[0] in drivers}


def test_driver_dashboard_without_results(t):
    rows = {r.driver_id: r for r in dashboards.driver_dashboard(
        t["drivers"], t["results"], t["races"], t["circuits"], t["constructors"]).collect()}
    assert rows["cy"].constructor == "—" and rows["cy"].circuits == []
    assert [c.season for c in rows["bo"].circuits] == [2023, 2024]


def test_searches_substring_versus_whole_surname(spark, t):
    countries = spark.createDataFrame([(1, "XX", "Nowhere")], "id bigint, code string, name string")
    partial = search.search_drivers_partial(t["drivers"], t["results"], countries, "silva", "red").collect()
    exact = search.search_drivers_exact(t["drivers"], t["results"], "silva", "red").collect()
    assert len(partial) == 3 and len(exact) == 2


def test_search_pattern_wildcards(spark, t):
    countries = spark.createDataFrame([(1, "XX", "Nowhere")], "id bigint, code string, name string")
    everyone = search.search_drivers_partial(t["drivers"], t["results"], countries, "").collect()
    assert len(everyone) == 5  # red: both Ana Silvas and Bo; blue: Ana and Bo
    underscore = search.search_drivers_partial(t["drivers"], t["results"], countries, "S_lva", "red").collect()
    assert len(underscore) == 3
    assert search.like_pattern("a\\b") == "%ab%"


def test_like_pattern_escapes():
    assert search.like_pattern("") == "%%"
    assert search.like_pattern("da") == "%da%"
    assert search.like_pattern("100\\%") == "%100\\%%"     # an escaped percent stays literal
    assert search.like_pattern("a\\_b") == "%a\\_b%"       # an escaped underscore stays literal
    assert search.like_pattern("a\\b") == "%ab%"            # a backslash before a letter is dropped
    assert search.like_pattern("end\\") == "%end%"          # a trailing lone backslash is dropped
