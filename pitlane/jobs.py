"""Job entry points: each takes a session and a source folder of raw tables.

These are what a scheduler or notebook calls.  Each reads the raw tables it
needs from ``source_dir`` (one Parquet dataset per table), types them with
the loaders, and returns the job's DataFrame lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import ids
from pitlane.operators.ids import assign_ids
from pitlane.plans import (accounts, dashboards, forecast, form, geo, integrity, profile, ratings, registration,
                          reports, search, sql_api)
from pitlane.sources import appends, files, full_load, loaders, warehouse
from pitlane.sources.scan import read_raw
from pitlane.sources.tables import SourceTables


def _enriched(t: SourceTables) -> DataFrame:
    return reports.results_enriched(t.results, t.races, t.circuits, t.drivers, t.constructors)


# --- reports ---------------------------------------------------------------

def results_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each result with race, circuit, driver and team; unknown keys dropped."""
    return _enriched(SourceTables(spark, source_dir))


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results per finishing status."""
    return reports.status_counts(SourceTables(spark, source_dir).results)


def constructor_status_counts(spark: SparkSession, source_dir: str, constructor_id: str | None = None) -> DataFrame:
    """Results per status for every team key (or one)."""
    return reports.constructor_status_counts(SourceTables(spark, source_dir).results, constructor_id)


def driver_status_counts(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """Results per status for every driver key (or one)."""
    return reports.driver_status_counts(SourceTables(spark, source_dir).results, driver_id)


def race_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of races and of teams."""
    t = SourceTables(spark, source_dir)
    return reports.race_totals(t.races, t.constructors)


def circuit_lap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races held and lap statistics per circuit name."""
    t = SourceTables(spark, source_dir)
    return reports.circuit_lap_stats(t.races, t.circuits, t.results)


def circuit_races(spark: SparkSession, source_dir: str, circuit: str | None = None) -> DataFrame:
    """Most laps and distinct drivers per circuit (or one circuit name), race name and season."""
    t = SourceTables(spark, source_dir)
    return reports.circuit_races(t.races, t.circuits, t.results, circuit)


def constructor_driver_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct drivers per team name."""
    t = SourceTables(spark, source_dir)
    return reports.constructor_driver_counts(t.constructors, t.results)


def approx_constructor_driver_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct drivers per team name (HyperLogLog++)."""
    t = SourceTables(spark, source_dir)
    return reports.approx_constructor_driver_counts(t.constructors, t.results)


def constructor_driver_wins(spark: SparkSession, source_dir: str, constructor_id: str | None = None) -> DataFrame:
    """Wins per driver name for every team (or one)."""
    t = SourceTables(spark, source_dir)
    return reports.constructor_driver_wins(t.results, t.races, t.circuits, t.drivers, t.constructors,
                                           constructor_id)


def constructor_summary(spark: SparkSession, source_dir: str, constructor_id: str | None = None) -> DataFrame:
    """Wins, drivers and season span for every team (or one)."""
    t = SourceTables(spark, source_dir)
    return reports.constructor_summary(t.constructors, t.results, t.races, constructor_id)


def driver_career_span(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """First and last season with a result for every driver (or one)."""
    t = SourceTables(spark, source_dir)
    return reports.driver_career_span(t.drivers, t.results, t.races, driver_id)


def driver_season_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts, finishes, wins and points per start of every driver and season."""
    t = SourceTables(spark, source_dir)
    return form.driver_season_form(t.results, t.races)


def constructor_standings_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative team standings after every round, rebuilt from the results."""
    t = SourceTables(spark, source_dir)
    return form.constructor_standings_by_round(t.results, t.races)


def qualifying_to_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best qualifying lap, gap, place and finish of every driver and race."""
    t = SourceTables(spark, source_dir)
    return form.qualifying_to_race(t.raw("qualifying"), t.results)


def driver_circuit_stats(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """Points, wins and results per driver (or one), season and circuit name."""
    t = SourceTables(spark, source_dir)
    return reports.driver_circuit_stats(t.results, t.races, t.circuits, driver_id)


def entity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers of drivers, teams and seasons."""
    t = SourceTables(spark, source_dir)
    return reports.entity_totals(t.drivers, t.constructors, t.races)


def latest_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent season with races."""
    return reports.latest_season(SourceTables(spark, source_dir).races)


def season_calendar(spark: SparkSession, source_dir: str, season: int | None = None) -> DataFrame:
    """Races of the latest (or given) season with circuit and most laps."""
    t = SourceTables(spark, source_dir)
    return reports.season_calendar(t.races, t.circuits, t.results, season)


def season_constructor_points(spark: SparkSession, source_dir: str, season: int | None = None) -> DataFrame:
    """Latest (or given) season team points from the standings."""
    t = SourceTables(spark, source_dir)
    return reports.season_constructor_points(t.constructor_standings, t.constructors, t.races, season)


def season_driver_points(spark: SparkSession, source_dir: str, season: int | None = None) -> DataFrame:
    """Latest (or given) season driver points from the standings."""
    t = SourceTables(spark, source_dir)
    return reports.season_driver_points(t.driver_standings, t.drivers, t.races, season)


def driver_points_by_season(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """Scoring results beside their season totals, for every driver (or one)."""
    return reports.driver_points_by_season(_enriched(SourceTables(spark, source_dir)), driver_id)


def driver_latest_constructor(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """Team of each driver's (or one driver's) most recent result."""
    t = SourceTables(spark, source_dir)
    return reports.driver_latest_constructor(t.drivers, t.results, t.races, t.constructors, driver_id)


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    t = SourceTables(spark, source_dir)
    return reports.orphan_facts(t.results, t.races, t.circuits, t.drivers, t.constructors,
                                t.constructor_standings, t.driver_standings)


# --- geography and search ----------------------------------------------------

def major_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medium and large Brazilian airports."""
    return geo.major_airports(SourceTables(spark, source_dir).airports)


def airports_near_cities(spark: SparkSession, source_dir: str, city: str | None = None, country: str = "BR",
                         radius_km: float = 100.0) -> DataFrame:
    """Major airports within the radius of every city (or the cities of one name) of the country."""
    t = SourceTables(spark, source_dir)
    return geo.airports_near_cities(t.cities, t.airports, country, radius_km, city)


def city_airport_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of major airports within 100 km of every Brazilian city."""
    t = SourceTables(spark, source_dir)
    return geo.city_airport_counts(t.cities, t.airports)


def search_drivers_partial(spark: SparkSession, source_dir: str, text: str = "da",
                           constructor_id: str | None = None) -> DataFrame:
    """Per team (or for one), drivers whose surname contains ``text`` (ignoring case)."""
    t = SourceTables(spark, source_dir)
    return search.search_drivers_partial(t.drivers, t.results, t.countries, text, constructor_id)


def search_drivers_exact(spark: SparkSession, source_dir: str, surname: str = "Zedra",
                         constructor_id: str | None = None) -> DataFrame:
    """Per team (or for one), drivers whose surname equals ``surname`` (ignoring case)."""
    t = SourceTables(spark, source_dir)
    return search.search_drivers_exact(t.drivers, t.results, surname, constructor_id)


# --- dashboards ------------------------------------------------------------------

def admin_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The admin dashboard document."""
    t = SourceTables(spark, source_dir)
    return dashboards.admin_dashboard(t.drivers, t.constructors, t.races, t.circuits, t.results,
                                      t.constructor_standings, t.driver_standings)


def constructor_dashboard(spark: SparkSession, source_dir: str, constructor_id: str | None = None) -> DataFrame:
    """The team dashboard for every team (or one)."""
    t = SourceTables(spark, source_dir)
    return dashboards.constructor_dashboard(t.constructors, t.results, t.races, constructor_id)


def driver_dashboard(spark: SparkSession, source_dir: str, driver_id: str | None = None) -> DataFrame:
    """The driver dashboard for every driver (or one)."""
    t = SourceTables(spark, source_dir)
    return dashboards.driver_dashboard(t.drivers, t.results, t.races, t.circuits, t.constructors, driver_id)


def race_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3 as one document."""
    t = SourceTables(spark, source_dir)
    return dashboards.race_hierarchy(t.races, t.constructors, t.circuits, t.results)


# --- accounts ----------------------------------------------------------------------

def _accounts(t: SourceTables) -> DataFrame:
    return accounts.build_accounts(t.raw("constructors", ordered=True), t.drivers)


def build_accounts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Derive the account directory and write it as the ``users`` table.

    Fails (and writes nothing) when two accounts would share a login.
    """
    users = _accounts(SourceTables(spark, source_dir))
    accounts.check_logins(users)
    return warehouse.materialize(users, f"{warehouse.resolve(spark, warehouse_dir)}/users")


def account_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report scope of every account."""
    t = SourceTables(spark, source_dir)
    return accounts.account_scope(accounts.account_directory(t.constructors, t.drivers), t.constructors, t.drivers)


def append_access_log(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append successful sign-ins and sign-outs of known accounts to ``users_log``.

    New entries are numbered after the log's greatest id; events already in
    the log are not added again, so a rerun appends nothing.
    """
    t = SourceTables(spark, source_dir)
    rows = accounts.access_log_rows(t.access_events, _accounts(t))
    path = f"{warehouse.resolve(spark, warehouse_dir)}/users_log"
    existing = warehouse.read_if_exists(spark, path)
    entries = accounts.new_log_entries(rows, existing)
    entries.write.mode("append").parquet(path)
    logged = spark.read.parquet(path).select("event_id")
    return rows.join(logged, "event_id", "left_semi")


# --- registration -------------------------------------------------------------------

def read_driver_upload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed lines of every uploaded driver file."""
    return registration.read_driver_upload(SourceTables(spark, source_dir).write_requests)


def validate_driver_upload(spark: SparkSession, source_dir: str) -> DataFrame:
    """First failing check of every parsed upload line."""
    t = SourceTables(spark, source_dir)
    lines = registration.read_driver_upload(t.write_requests)
    return registration.validate_driver_upload(lines, t.drivers, t.countries)


def _stored(spark: SparkSession, t: SourceTables, wh: str, name: str) -> DataFrame:
    """A stored table of the warehouse, seeded from the input tables on first use."""
    existing = warehouse.read_if_exists(spark, f"{wh}/{name}")
    if existing is not None:
        return existing
    seeds = {
        "drivers": lambda: loaders.load_drivers(t.raw("drivers")),
        "constructors": lambda: loaders.load_constructors(t.raw("constructors", ordered=True)),
        "users": lambda: _accounts(t),
    }
    return warehouse.materialize(seeds[name](), f"{wh}/{name}")


def _new_accounts(users: DataFrame, entities: DataFrame, key: str, role: str, order_by: list[str]) -> DataFrame:
    """One account per new entity, numbered after the greatest userid."""
    fresh = accounts.entity_accounts(entities.select(key, *order_by), key, role).join(
        entities.select(F.col(key).alias("entity_key"), *order_by), "entity_key")
    numbered = assign_ids(fresh, order_by=order_by, id_col="userid", start=ids.max_id(users, "userid"))
    return numbered.select("userid", "login", "role", "entity_key")


def import_drivers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Import every uploaded driver file all-or-nothing; append drivers and their accounts.

    The stored drivers are the warehouse's ``drivers`` table (seeded from
    the input tables on first use).  Accepted files' drivers get ids after
    the current maximum.  They, their ``_d`` accounts and the list of
    processed files (``import_ledger``) are appended together, so a rerun
    finishes what a stopped job had recorded and adds nothing twice.
    """
    t = SourceTables(spark, source_dir)
    wh = warehouse.resolve(spark, warehouse_dir)
    appends.finish_appends(spark, wh)
    stored, users = _stored(spark, t, wh, "drivers"), _stored(spark, t, wh, "users")
    requests = t.write_requests
    ledger = warehouse.read_if_exists(spark, f"{wh}/import_ledger")
    if ledger is not None:
        requests = requests.join(ledger.select("batch_id"), "batch_id", "left_anti")
    result = registration.import_drivers(requests, stored, t.countries, t.constructors)
    run = warehouse.run_id()
    batches = warehouse.materialize(result.batches, f"{wh}/_runs/import-{run}")
    added = result.new_drivers.join(batches.where("accepted").select("batch_id"), "batch_id", "left_semi")
    new_drivers = warehouse.materialize(assign_ids(added, order_by=["batch_id", "line_no"], start=ids.max_id(stored)),
                                        f"{wh}/_runs/import-{run}-drivers")
    appends.append_together(spark, wh, {
        "drivers": (new_drivers.select(*stored.columns), "id"),
        "users": (_new_accounts(users, new_drivers, "driver_id", "driver", ["batch_id", "line_no"]), "userid"),
        "import_ledger": (batches.select("batch_id", "accepted"), "batch_id")})
    return batches


def _register(spark: SparkSession, source_dir: str, warehouse_dir: str | None, channel: str) -> DataFrame:
    """Validate form requests not yet processed; append accepted entities, accounts and the ledger together."""
    t = SourceTables(spark, source_dir)
    wh = warehouse.resolve(spark, warehouse_dir)
    appends.finish_appends(spark, wh)
    table, key, role = (("constructors", "constructor_id", "constructor") if channel == "constructor_form"
                        else ("drivers", "driver_id", "driver"))
    stored, users = _stored(spark, t, wh, table), _stored(spark, t, wh, "users")
    requests = t.write_requests
    ledger = warehouse.read_if_exists(spark, f"{wh}/registration_ledger")
    if ledger is not None:
        requests = requests.join(ledger.select("request_id"), "request_id", "left_anti")
    check = (registration.register_constructors if channel == "constructor_form"
             else registration.register_drivers)
    run = warehouse.run_id()
    outcomes = warehouse.materialize(check(requests, stored, t.countries, users),
                                     f"{wh}/_runs/{channel}-{run}")
    accepted = outcomes.where("accepted")
    if channel == "constructor_form":
        accepted = accepted.select("request_id", "constructor_id", "name", "country_id", "nationality",
                                   "wikipedia_url")
    else:
        accepted = accepted.select("request_id", "driver_id", "driver_ref", "given_name", "family_name",
                                   "country_id", "nationality", "dob")
    numbered = warehouse.materialize(assign_ids(accepted, order_by=["request_id"], start=ids.max_id(stored)),
                                     f"{wh}/_runs/{channel}-{run}-accepted")
    appends.append_together(spark, wh, {
        table: (numbered.select(*stored.columns), "id"),
        "users": (_new_accounts(users, numbered, key, role, ["request_id"]), "userid"),
        "registration_ledger": (outcomes.select("request_id", F.lit(channel).alias("channel"), "accepted", "reason"),
                                "request_id")})
    return outcomes


def register_constructors(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validated team registrations from form requests; accepted teams and ``_c`` accounts are appended."""
    out = _register(spark, source_dir, warehouse_dir, "constructor_form")
    return out.select("request_id", "accepted", "constructor_id", "name", "country_id", "nationality")


def register_drivers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validated driver registrations from form requests; accepted drivers and ``_d`` accounts are appended."""
    out = _register(spark, source_dir, warehouse_dir, "driver_form")
    return out.select("request_id", "accepted", "driver_id", "dob", "nationality")


# --- loads and the warehouse ---------------------------------------------------------

def _load(spark: SparkSession, df: DataFrame, warehouse_dir: str | None, name: str) -> DataFrame:
    return warehouse.materialize(df, f"{warehouse.resolve(spark, warehouse_dir)}/{name}")


def load_countries(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the countries table: first row per id wins; a code held by two ids fails the load."""
    countries = loaders.load_countries(read_raw(spark, source_dir, "countries", ordered=True))
    loaders.check_country_codes(countries)
    return _load(spark, countries, warehouse_dir, "countries")


def load_circuits(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the typed circuits table."""
    return _load(spark, loaders.load_circuits(read_raw(spark, source_dir, "circuits")), warehouse_dir, "circuits")


def load_constructors(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the teams with ids in file order, and one team account per row."""
    wh = warehouse.resolve(spark, warehouse_dir)
    raw = read_raw(spark, source_dir, "constructors", ordered=True)
    teams = warehouse.materialize(loaders.load_constructors(raw), f"{wh}/constructors")
    warehouse.materialize(
        teams.select((F.col("id") + 1).alias("userid"),
                     F.concat("constructor_id", F.lit(accounts.SUFFIX["constructor"])).alias("login"),
                     F.lit("constructor").alias("role"), F.col("constructor_id").alias("entity_key")),
        f"{wh}/constructor_users")
    return teams


def load_drivers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the drivers with ids 1..n, and one driver account per row, numbered after the admin's and the teams'."""
    wh = warehouse.resolve(spark, warehouse_dir)
    people = warehouse.materialize(loaders.load_drivers(read_raw(spark, source_dir, "drivers")),
                                   f"{wh}/drivers")
    teams = read_raw(spark, source_dir, "constructors").count()
    warehouse.materialize(
        people.select((F.col("id") + 1 + teams).alias("userid"),
                      F.concat("driver_ref", F.lit(accounts.SUFFIX["driver"])).alias("login"),
                      F.lit("driver").alias("role"), F.col("driver_ref").alias("entity_key")),
        f"{wh}/driver_users")
    return people


def load_time_zones(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the time zones with offsets kept to one decimal."""
    raw = read_raw(spark, source_dir, "time_zones", ordered=True)
    return _load(spark, loaders.load_time_zones(raw), warehouse_dir, "time_zones")


def load_feature_codes(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the dotted place-type codes, split into class and code."""
    raw = read_raw(spark, source_dir, "feature_codes", ordered=True)
    return _load(spark, loaders.load_feature_codes(raw), warehouse_dir, "feature_codes")


def load_regions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the country subdivisions; an unknown continent fails the load."""
    raw = read_raw(spark, source_dir, "regions")
    return _load(spark, loaders.load_regions(raw, loaders.load_continents(spark)), warehouse_dir, "regions")


def load_races(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the typed races table."""
    return _load(spark, loaders.load_races(read_raw(spark, source_dir, "races")), warehouse_dir, "races")


def load_seasons(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the seasons table: distinct years of the races."""
    races = loaders.load_races(read_raw(spark, source_dir, "races"))
    return _load(spark, loaders.load_seasons(races), warehouse_dir, "seasons")


def _load_fact(spark: SparkSession, typed: DataFrame, warehouse_dir: str | None, name: str) -> DataFrame:
    written = _load(spark, warehouse.with_serial_ids(typed), warehouse_dir, name)
    return written.select(*typed.columns)


def load_results(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the results fact table with serial ids; any strict-rule failure writes nothing."""
    typed = loaders.load_results(read_raw(spark, source_dir, "results"))
    return _load_fact(spark, typed, warehouse_dir, "results")


def load_constructor_standings(spark: SparkSession, source_dir: str,
                               warehouse_dir: str | None = None) -> DataFrame:
    """Write the typed team standings with serial ids."""
    typed = loaders.load_constructor_standings(read_raw(spark, source_dir, "constructor_standings"))
    return _load_fact(spark, typed, warehouse_dir, "constructor_standings")


def load_driver_standings(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the typed driver standings with serial ids."""
    typed = loaders.load_driver_standings(read_raw(spark, source_dir, "driver_standings"))
    return _load_fact(spark, typed, warehouse_dir, "driver_standings")


def load_cities(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the typed gazetteer."""
    return _load(spark, loaders.load_cities(read_raw(spark, source_dir, "cities")), warehouse_dir, "cities")


def load_airport_types(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the airport type dimension."""
    types = loaders.load_airport_types(read_raw(spark, source_dir, "airports"))
    return _load(spark, types, warehouse_dir, "airport_types")


def load_airports(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the airport types and the airports that reference them."""
    wh = warehouse.resolve(spark, warehouse_dir)
    raw = read_raw(spark, source_dir, "airports")
    types = warehouse.materialize(loaders.load_airport_types(raw), f"{wh}/airport_types")
    return warehouse.materialize(loaders.load_airports(raw, types), f"{wh}/airports")


def link_places_to_cities(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write airports and circuits with their nearest city within 100 km; returns the links."""
    t = SourceTables(spark, source_dir)
    wh = warehouse.resolve(spark, warehouse_dir)
    links = warehouse.materialize(geo.link_places_to_cities(t.airports, t.circuits, t.cities), f"{wh}/place_cities")
    airports = loaders.load_airports(t.airports, loaders.load_airport_types(t.airports))
    warehouse.materialize(geo.with_city(airports, "id", links, "airport"), f"{wh}/airports")
    warehouse.materialize(geo.with_city(t.circuits, "circuit_id", links, "circuit"), f"{wh}/circuits")
    return links


def rebuild_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Full rebuild into a new published warehouse version; (table_name, n_rows)."""
    return warehouse.rebuild_warehouse(spark, source_dir, warehouse.resolve(spark, warehouse_root))


def rebuild_from_files(spark: SparkSession, files_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load all tables from the delimited files of ``files_dir`` and publish them if every rule of the schema holds.

    Returns a profile of each loaded column (:func:`pitlane.plans.profile.column_profile`).
    """
    root = warehouse.resolve(spark, warehouse_root)
    staged = files.stage_files(spark, files_dir, warehouse.scratch_path(spark, "staged-files"))
    return profile.column_profile(full_load.loaded_columns(full_load.publish_if_sound(spark, full_load.all_tables(spark, staged), root)))


def table_row_counts(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Post-load counts of ten tables, rebuilding first when no version is published."""
    root = warehouse.resolve(spark, warehouse_root)
    if warehouse.current_version(spark, root) is None:
        warehouse.rebuild_warehouse(spark, source_dir, root)
    return warehouse.table_row_counts(spark, root)


#: Reports written by the JSON export, each in its all-entity form.
EXPORTED_REPORTS = ["status_counts", "airports_near_cities", "circuit_lap_stats", "constructor_driver_wins",
                    "constructor_status_counts", "driver_points_by_season", "driver_status_counts"]


#: Reference SQL (DuckDB) for the export: each exported report's row count.
EXPORT_REPORTS_JSON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS n_records FROM ({sql})"
    for name, sql in [
        ("status_counts", reports.STATUS_COUNTS_SQL),
        ("airports_near_cities", geo.AIRPORTS_NEAR_CITIES_SQL),
        ("circuit_lap_stats", reports.CIRCUIT_LAP_STATS_SQL),
        ("constructor_driver_wins", reports.CONSTRUCTOR_DRIVER_WINS_SQL),
        ("constructor_status_counts", reports.CONSTRUCTOR_STATUS_COUNTS_SQL),
        ("driver_points_by_season", reports.DRIVER_POINTS_BY_SEASON_SQL),
        ("driver_status_counts", reports.DRIVER_STATUS_COUNTS_SQL),
    ])


def export_reports_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each exported report as JSON records in its own folder; (report_name, n_records)."""
    target = out_dir or warehouse.scratch_path(spark, "reports-json")
    frames = {name: globals()[name](spark, source_dir) for name in EXPORTED_REPORTS}
    return warehouse.export_reports(spark, frames, target)


# --- integrity and SQL access -----------------------------------------------------------

def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every key, not-null, reference, allowed-value and length rule of all tables whose input is given."""
    return integrity.check_constraints(full_load.all_tables(spark, source_dir))


def sql_report_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the report views and table functions; list them with the rows each returns.

    Keyed functions are called for every key of their entity with a lateral
    join, which exercises them over the whole tables.
    """
    t = SourceTables(spark, source_dir)
    tables = {"results": t.results, "races": t.races, "circuits": t.circuits, "drivers": t.drivers,
              "constructors": t.constructors, "airports": t.airports, "cities": t.cities}
    registered = sql_api.register_sql_api(spark, tables)
    geo.cities_near_airports(t.cities, t.airports).createOrReplaceTempView("cities_near_airports")
    keys = {"constructor_id": "SELECT DISTINCT constructor_id AS k FROM all_constructor_status_counts",
            "driver_id": "SELECT DISTINCT driver_id AS k FROM all_driver_status_counts",
            "circuit": "SELECT DISTINCT circuit AS k FROM all_circuit_races",
            "city": "SELECT DISTINCT city AS k FROM cities_near_airports"}
    parts = []
    for name, kind in registered:
        if kind == "view":
            sql = f"SELECT COUNT(*) AS n_rows FROM {name}"
        else:
            param = sql_api.TABLE_FUNCTIONS[name][0]
            if param is None:
                sql = f"SELECT COUNT(*) AS n_rows FROM {name}()"
            else:
                sql = f"SELECT COUNT(*) AS n_rows FROM ({keys[param]}) keys, LATERAL {name}(keys.k)"
        parts.append(spark.sql(sql).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- further reports --------------------------------------------------------------------

def circuit_nearest_airport(spark: SparkSession, source_dir: str, radius_km: float = 300.0) -> DataFrame:
    """Nearest major airport of every circuit within the radius."""
    t = SourceTables(spark, source_dir)
    return geo.circuit_nearest_airport(t.circuits, t.airports, radius_km)


def login_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sign-ins and sign-outs per account, from the access-log rows."""
    t = SourceTables(spark, source_dir)
    return accounts.login_activity(accounts.access_log_rows(t.access_events, _accounts(t)))


def sign_in_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sign-in with when and how it ended."""
    t = SourceTables(spark, source_dir)
    return accounts.sign_in_sessions(accounts.access_log_rows(t.access_events, _accounts(t)))


def season_final_constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team's standing at the last round of each season."""
    t = SourceTables(spark, source_dir)
    return reports.season_final_constructor_standings(t.constructor_standings, t.constructors)


def season_final_driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every driver's standing at the last round of each season."""
    t = SourceTables(spark, source_dir)
    return reports.season_final_driver_standings(t.driver_standings, t.drivers)


def driver_teammate_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One rating per driver from how often they beat team-mates in the same race."""
    t = SourceTables(spark, source_dir)
    return ratings.teammate_ratings(t.results, t.races)


def race_win_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entrant's chance of winning each race, learned from the races before it."""
    t = SourceTables(spark, source_dir)
    return forecast.race_win_forecast(t.results, t.races)
