"""Sign-in sessions against reference SQL and on hand-worked logs."""

from __future__ import annotations

import datetime as dt

import pytest

from pitlane import jobs
from pitlane.plans import accounts
from tests.compare import assert_same_bag, duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_and_activity_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_same_bag(rows_of(jobs.sign_in_sessions(spark, path)), sql_rows(duck(path), accounts.SIGN_IN_SESSIONS_SQL))
    assert_same_bag(rows_of(jobs.login_activity(spark, path)), sql_rows(duck(path), accounts.LOGIN_ACTIVITY_SQL))


def test_sessions_over_midnight_and_a_sign_in_left_open(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2025, 1, day, hour, minute)

    # Made-up log: signed out after midnight, signed in anew at once, left open, then signed out too late.
    log = [(1, "ann", 7, "LOGIN", at(1, 23)), (2, "ann", 7, "LOGOUT", at(2, 1)), (3, "ann", 7, "LOGIN", at(2, 1)), (4, "ann", 7, "LOGIN", at(2, 4, 59)),
           (5, "ann", 7, "LOGOUT", at(2, 8, 59)), (6, "bob", 8, "LOGOUT", at(2, 2))]
    rows = spark.createDataFrame(log, "event_id long, login string, userid long, action string, ts timestamp_ntz")
    assert sorted(map(tuple, accounts.sign_in_sessions(rows).collect())) == [
        (1, "ann", at(1, 23), at(2, 1), "signed_out"), (3, "ann", at(2, 1), at(2, 4, 59), "replaced"), (4, "ann", at(2, 4, 59), at(2, 8, 59), "expired")]
    days = {(r.login, r.day.day): (r.n_logins, r.n_logouts, r.n_open) for r in accounts.login_activity(rows).collect()}
    assert days == {("ann", 1): (1, 0, 0), ("ann", 2): (2, 2, 2), ("bob", 2): (0, 1, 0)}
