"""Account directory, report scoping, account renames and the access log.

Every team and every driver has one account whose login is its text key
plus a suffix.  Deriving, scoping and renaming accounts and appending the
sign-in log are set-based jobs over whole tables that return the rows to
write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.ids import assign_ids, max_id
from pitlane.sources.scan import ROW_ORDER, with_row_order

ADMIN_LOGIN = "admin"

#: Login suffix and role of the account derived for each entity kind.
SUFFIX = {"constructor": "_c", "driver": "_d"}

#: Reports each role may use (roles compared lower-cased; admin is not a superset).
ROLE_REPORTS = {
    "admin": ["status_counts", "airports_near_cities", "race_hierarchy", "admin_dashboard",
              "register_constructors", "register_drivers"],
    "constructor": ["constructor_driver_wins", "constructor_status_counts", "search_drivers_exact",
                    "constructor_dashboard", "search_drivers_partial", "import_drivers"],
    "driver": ["driver_points_by_season", "driver_status_counts", "driver_dashboard"],
}

USERS_SCHEMA = "userid bigint, login string, role string, entity_key string"
USERS_LOG_SCHEMA = "id bigint, event_id bigint, userid bigint, action string, ts timestamp_ntz"


class AccountError(ValueError):
    """Raised when derived accounts would collide."""


def entity_accounts(keys: DataFrame, key_col: str, role: str) -> DataFrame:
    """login = key + role suffix, pointing at the key; no ids yet."""
    return keys.select(F.concat(F.col(key_col), F.lit(SUFFIX[role])).alias("login"),
                       F.lit(role).alias("role"), F.col(key_col).alias("entity_key"),
                       *[c for c in keys.columns if c == ROW_ORDER])


def build_accounts(constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """The initial directory: admin (userid 1), then teams in table order, then drivers.

    ``constructors`` is the raw team table as scanned (its file order gives
    the team userids); ``drivers`` is any driver table with ``driver_ref``
    (driver userids follow in key order).  One numbering pass covers both
    kinds, ordered by (kind, team position, driver key).
    """
    spark = constructors.sparkSession
    teams = (entity_accounts(with_row_order(constructors), "constructor_id", "constructor")
             .select("login", "role", "entity_key", F.lit(0).alias("_kind"),
                     F.col(ROW_ORDER).alias("_team_pos"), F.lit(None).cast("string").alias("_key")))
    people = (entity_accounts(drivers, "driver_id" if "driver_id" in drivers.columns else "driver_ref", "driver")
              .select("login", "role", "entity_key", F.lit(1).alias("_kind"),
                      F.lit(None).cast(teams.schema["_team_pos"].dataType).alias("_team_pos"),
                      F.col("entity_key").alias("_key")))
    numbered = assign_ids(teams.unionByName(people), order_by=["_kind", "_team_pos", "_key"],
                          id_col="userid", start=1)
    admin = spark.createDataFrame([(1, ADMIN_LOGIN, "admin", None)], USERS_SCHEMA)
    return admin.unionByName(numbered.select("userid", "login", "role", "entity_key"))


def accounts_from_ids(constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """The initial directory from tables that already carry dense ids.

    admin is 1, a team is 1 + its id, a driver is 1 + number of teams + its
    id: the same numbering as :func:`build_accounts` without another
    numbering pass.  The team count is a one-row frame joined by broadcast.
    """
    spark = constructors.sparkSession
    n_teams = F.broadcast(constructors.agg(F.count(F.lit(1)).cast("long").alias("_n_teams")))
    key = "driver_id" if "driver_id" in drivers.columns else "driver_ref"
    teams = constructors.select((F.col("id") + 1).alias("userid"),
                                F.concat("constructor_id", F.lit(SUFFIX["constructor"])).alias("login"),
                                F.lit("constructor").alias("role"), F.col("constructor_id").alias("entity_key"))
    people = drivers.crossJoin(n_teams).select(
        (F.col("id") + 1 + F.col("_n_teams")).alias("userid"),
        F.concat(key, F.lit(SUFFIX["driver"])).alias("login"), F.lit("driver").alias("role"),
        F.col(key).alias("entity_key"))
    admin = spark.createDataFrame([(1, ADMIN_LOGIN, "admin", None)], USERS_SCHEMA)
    return admin.unionByName(teams).unionByName(people)


def account_directory(constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """login, role, entity_key of every account, without numbering them.

    For jobs that only need who holds which account (report scoping), this
    skips the ordered numbering pass of :func:`build_accounts`.
    """
    spark = constructors.sparkSession
    key = "driver_id" if "driver_id" in drivers.columns else "driver_ref"
    admin = spark.createDataFrame([(ADMIN_LOGIN, "admin", None)], "login string, role string, entity_key string")
    return (admin.unionByName(entity_accounts(constructors.select("constructor_id"), "constructor_id", "constructor"))
            .unionByName(entity_accounts(drivers.select(key), key, "driver")))


def check_logins(users: DataFrame) -> None:
    """Fail when two accounts share a login (a taken login fails the build)."""
    taken = (users.groupBy("login").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).limit(5).collect())
    if taken:
        raise AccountError(f"logins already taken: {[r['login'] for r in taken]}")


def role_reports(spark: SparkSession) -> DataFrame:
    rows = [(role, report) for role, names in ROLE_REPORTS.items() for report in names]
    return spark.createDataFrame(rows, "role_key string, report string")


def account_scope(users: DataFrame, constructors: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per (account, report its role may use) with the scoping key.

    Admin accounts are unscoped (NULL key).  A team or driver account whose
    entity is missing gets no rows, since it cannot be scoped.  The role to
    report table has a fixed handful of rows and is broadcast.
    """
    accounts = users.withColumn("role_key", F.lower(F.col("role")))
    teams = constructors.select(F.col("constructor_id").alias("entity_key")).distinct()
    people = drivers.select(F.col("driver_ref").alias("entity_key")).distinct()
    admins = accounts.where(F.col("role_key") == "admin").withColumn("entity_key", F.lit(None).cast("string"))
    team_accounts = accounts.where(F.col("role_key") == "constructor").join(teams, "entity_key", "left_semi")
    driver_accounts = accounts.where(F.col("role_key") == "driver").join(people, "entity_key", "left_semi")
    scoped = admins.unionByName(team_accounts).unionByName(driver_accounts)
    allowed = F.broadcast(role_reports(users.sparkSession))
    return scoped.join(allowed, "role_key").select("login", "role", "entity_key", "report")


# --- access log ----------------------------------------------------------------

def access_log_rows(events: DataFrame, users: DataFrame) -> DataFrame:
    """Successful sign-ins and sign-outs of known accounts, one row per event.

    Redelivered events (same ``event_id``) count once; late events are kept.
    Action and login match exactly.  ``ts`` is the event time.
    """
    good = events.where(F.col("action").isin("LOGIN", "LOGOUT") & (F.col("succeeded") == F.lit(True)))
    # Redeliveries are identical copies, so a distinct over the used columns
    # drops them with a hash aggregate (no sort of the event stream).
    once = good.select("event_id", "login", "action", "event_time").distinct()
    known = once.join(users.select("login", "userid"), "login")
    return known.select(F.col("event_id").cast("long").alias("event_id"), "login",
                        F.col("userid").cast("long").alias("userid"), "action",
                        F.col("event_time").cast("timestamp_ntz").alias("ts"))


def new_log_entries(rows: DataFrame, existing_log: DataFrame | None) -> DataFrame:
    """Log rows not yet in the log, numbered after its greatest id."""
    if existing_log is not None:
        rows = rows.join(existing_log.select("event_id"), "event_id", "left_anti")
        start = max_id(existing_log)
    else:
        start = 0
    numbered = assign_ids(rows, order_by=["ts", "event_id"], start=start)
    return numbered.select("id", "event_id", "userid", "action", "ts")


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], USERS_LOG_SCHEMA)


# --- renames -------------------------------------------------------------------

def sync_accounts(before: DataFrame, after: DataFrame, users: DataFrame, role: str,
                  key_col: str, batch_col: str | None = None) -> DataFrame:
    """Rename the accounts of entities whose text key changed.

    ``before`` and ``after`` are snapshots of the entity table joined on
    their integer ``id``.  Each changed entity's account, found by its old
    login, gets the new login and keeps its userid.  A batch (the rows of
    ``after`` with the same ``batch_col``; all rows without it) is accepted
    whole or not at all.  It is rejected when one of its new logins was held
    by an account before the run (so swaps and chains are refused), or is
    wanted by more than one entity of the run, in whatever batch.

    Returns userid, old_login, new_login, accepted, reason (the row's own).
    """
    suffix = SUFFIX[role]
    changed = (before.select("id", F.col(key_col).alias("old_key"))
               .join(after.select("id", F.col(key_col).alias("new_key"), (F.col(batch_col) if batch_col else F.lit(0)).alias("_batch")), "id")
               .where(~F.col("old_key").eqNullSafe(F.col("new_key"))))
    changed = changed.select(F.concat("old_key", F.lit(suffix)).alias("old_login"),
                             F.concat("new_key", F.lit(suffix)).alias("new_login"), "new_key", "_batch")
    accounts = users.select("userid", F.col("login").alias("old_login"))
    taken = users.select(F.col("login").alias("new_login"), F.lit(True).alias("_taken"))
    wanted = changed.groupBy("new_login").agg(F.count("*").alias("_wanted")).where("_wanted > 1")
    rows = (changed.join(accounts, "old_login", "left").join(taken, "new_login", "left")
            .join(wanted, "new_login", "left"))
    reason = (F.when(F.col("new_key").isNull(), F.lit("missing_key"))
              .when(F.col("userid").isNull(), F.lit("no_account"))
              .when(F.col("_taken").isNotNull() | F.col("_wanted").isNotNull(), F.lit("login_taken")))
    rows = rows.withColumn("reason", reason)
    verdicts = rows.groupBy(F.col("_batch").alias("_of")).agg((F.count("reason") == 0).alias("accepted"))
    return rows.join(verdicts, F.col("_batch").eqNullSafe(F.col("_of"))).select(
        "userid", "old_login", "new_login", "accepted", "reason")


def apply_renames(users: DataFrame, renames: DataFrame) -> DataFrame:
    """Users with accepted renames applied."""
    changes = renames.where("accepted").select("userid", "new_login")
    joined = users.join(changes, "userid", "left")
    return joined.select("userid", F.coalesce("new_login", "login").alias("login"), "role", "entity_key")


# --- Reference SQL (DuckDB dialect; raw tables registered as views) -----------

ACCOUNTS_SQL = """
SELECT 1 AS userid, 'admin' AS login, 'admin' AS role, CAST(NULL AS VARCHAR) AS entity_key
UNION ALL
SELECT 1 + ROW_NUMBER() OVER (ORDER BY kind, pos, entity_key), login, role, entity_key FROM (
  SELECT 0 AS kind, ROW_NUMBER() OVER () AS pos, constructor_id || '_c' AS login,
         'constructor' AS role, constructor_id AS entity_key FROM constructors
  UNION ALL
  SELECT 1, NULL, driver_ref || '_d', 'driver', driver_ref FROM drivers)"""

ACCOUNT_SCOPE_SQL = f"""
WITH users AS ({ACCOUNTS_SQL}),
allowed(role_key, report) AS (VALUES
""" + ",\n".join(f"  ('{role}', '{report}')" for role, names in ROLE_REPORTS.items() for report in names) + """)
SELECT u.login, u.role, CASE WHEN lower(u.role) = 'admin' THEN NULL ELSE u.entity_key END AS entity_key,
       a.report
FROM users u JOIN allowed a ON lower(u.role) = a.role_key
WHERE lower(u.role) = 'admin'
   OR (lower(u.role) = 'constructor' AND u.entity_key IN (SELECT constructor_id FROM constructors))
   OR (lower(u.role) = 'driver' AND u.entity_key IN (SELECT driver_ref FROM drivers))"""

APPEND_ACCESS_LOG_SQL = f"""
WITH users AS ({ACCOUNTS_SQL}),
ev AS (SELECT DISTINCT event_id, login, action, succeeded, event_time FROM access_events)
SELECT e.event_id, e.login, u.userid, e.action, CAST(e.event_time AS TIMESTAMP) AS ts
FROM ev e JOIN users u ON u.login = e.login
WHERE e.action IN ('LOGIN', 'LOGOUT') AND e.succeeded"""

BUILD_ACCOUNTS_SQL = ACCOUNTS_SQL


#: How long a sign-in is valid, in hours; a day holds a whole number of such stretches.
SESSION_HOURS = 4


def sign_in_sessions(log_rows: DataFrame) -> DataFrame:
    """Every sign-in with its end: event_id, login, started_at, ended_at, outcome.

    The account's next row ends a session, as ``signed_out`` or ``replaced`` by
    another sign-in; without one in time it has ``expired``.  That row can only
    lie in the same stretch of four hours or the next one, so rows are ordered
    within a stretch, and only each stretch's first row is looked up from the
    one before: an account's whole history never meets in one task.
    """
    stretch = F.date_diff(F.to_date("ts"), F.lit("1970-01-01").cast("date")) * (24 // SESSION_HOURS) + F.floor(F.hour("ts") / SESSION_HOURS)
    rows = log_rows.select("event_id", "login", "action", "ts", stretch.cast("long").alias("stretch"))
    row = F.struct("ts", "event_id", "action")
    inside = Window.partitionBy("login", "stretch").orderBy("ts", "event_id")
    first = rows.groupBy("login", "stretch").agg(F.min(row).alias("later")).withColumn("stretch", F.col("stretch") - 1)
    started = rows.withColumn("next", F.lead(row).over(inside)).where("action = 'LOGIN'").join(first, ["login", "stretch"], "left")
    expires = F.col("ts") + F.make_dt_interval(hours=F.lit(SESSION_HOURS))
    after = F.coalesce("next", "later")
    in_time = F.coalesce(after["ts"] < expires, F.lit(False))
    outcome = F.when(~in_time, "expired").when(after["action"] == "LOGOUT", "signed_out").otherwise("replaced")
    return started.select("event_id", "login", F.col("ts").alias("started_at"), F.when(in_time, after["ts"]).otherwise(expires).alias("ended_at"), outcome.alias("outcome"))


def login_activity(log_rows: DataFrame) -> DataFrame:
    """Per account and day: sign-ins, sign-outs, and sign-ins of that day that no sign-out ended.

    ``log_rows`` are access-log rows (event_id, login, userid, action, ts).  Rows
    are counted per task first, so the busiest account is no burden.
    """
    key = ["login", "day"]
    daily = log_rows.groupBy("userid", "login", F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("action") == "LOGIN").alias("n_logins"),
        F.count_if(F.col("action") == "LOGOUT").alias("n_logouts"))
    left_open = (sign_in_sessions(log_rows).where("outcome <> 'signed_out'")
                 .groupBy("login", F.to_date("started_at").alias("day")).agg(F.count("*").alias("n_open")))
    return daily.join(left_open, key, "left").select("userid", "login", "day", "n_logins", "n_logouts",
                                                     F.coalesce("n_open", F.lit(0)).alias("n_open"))


SIGN_IN_SESSIONS_SQL = f"""
WITH log AS ({APPEND_ACCESS_LOG_SQL}),
ordered AS (
  SELECT *, LEAD(ts) OVER next AS next_ts, LEAD(action) OVER next AS next_action
  FROM log WINDOW next AS (PARTITION BY login ORDER BY ts, event_id)),
ended AS (SELECT *, coalesce(next_ts < ts + INTERVAL 4 HOUR, FALSE) AS in_time FROM ordered WHERE action = 'LOGIN')
SELECT event_id, login, ts AS started_at, CASE WHEN in_time THEN next_ts ELSE ts + INTERVAL 4 HOUR END AS ended_at,
       CASE WHEN NOT in_time THEN 'expired' WHEN next_action = 'LOGOUT' THEN 'signed_out' ELSE 'replaced' END AS outcome
FROM ended"""

LOGIN_ACTIVITY_SQL = f"""
WITH rows AS ({APPEND_ACCESS_LOG_SQL}), sessions AS ({SIGN_IN_SESSIONS_SQL})
SELECT userid, login, CAST(ts AS DATE) AS day,
       COUNT(*) FILTER (WHERE action = 'LOGIN') AS n_logins,
       COUNT(*) FILTER (WHERE action = 'LOGOUT') AS n_logouts,
       COUNT(*) FILTER (WHERE outcome <> 'signed_out') AS n_open
FROM rows LEFT JOIN sessions USING (event_id, login) GROUP BY userid, login, CAST(ts AS DATE)"""
