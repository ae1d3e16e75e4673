"""Account directory, scoping, renames and the access log on made-up accounts."""

from __future__ import annotations

import datetime as dt

from pitlane.plans import accounts


def _users(spark):
    teams = spark.createDataFrame([("red", "Red"), ("blue", "Blue")], "constructor_id string, name string")
    people = spark.createDataFrame([("bo",), ("ana",), ("red",)], "driver_ref string")
    return teams, people, accounts.build_accounts(teams, people)


def test_directory_order_and_suffixes(spark):
    _, _, users = _users(spark)
    got = sorted(tuple(r) for r in users.collect())
    assert got == [(1, "admin", "admin", None), (2, "red_c", "constructor", "red"),
                   (3, "blue_c", "constructor", "blue"), (4, "ana_d", "driver", "ana"),
                   (5, "bo_d", "driver", "bo"), (6, "red_d", "driver", "red")]
    accounts.check_logins(users)


def test_scope_roles_and_missing_entities(spark):
    teams, people, users = _users(spark)
    ghost = spark.createDataFrame([(7, "ghost_c", "Constructor", "ghost")], accounts.USERS_SCHEMA)
    scope = accounts.account_scope(users.unionByName(ghost), teams, people).collect()
    by_login = {}
    for r in scope:
        by_login.setdefault(r.login, set()).add(r.report)
    assert "ghost_c" not in by_login
    assert by_login["admin"] == set(accounts.ROLE_REPORTS["admin"])
    assert by_login["red_c"] == set(accounts.ROLE_REPORTS["constructor"])
    assert "status_counts" not in by_login["red_c"]          # admin is not a superset
    assert all(r.entity_key is None for r in scope if r.login == "admin")


def test_rename_keeps_userid_and_rejects_taken_login(spark):
    _, _, users = _users(spark)
    before = spark.createDataFrame([(1, "bo"), (2, "ana")], "id bigint, driver_ref string")
    renamed = spark.createDataFrame([(1, "bob"), (2, "ana")], "id bigint, driver_ref string")
    out = accounts.sync_accounts(before, renamed, users, "driver", "driver_ref").collect()
    assert [(r.userid, r.new_login, r.accepted) for r in out] == [(5, "bob_d", True)]
    applied = {r.userid: r.login for r in accounts.apply_renames(users, accounts.sync_accounts(
        before, renamed, users, "driver", "driver_ref")).collect()}
    assert applied[5] == "bob_d"

    clash = spark.createDataFrame([(1, "ana"), (2, "ana")], "id bigint, driver_ref string")
    out = accounts.sync_accounts(before, clash, users, "driver", "driver_ref").collect()
    assert [(r.new_login, r.accepted, r.reason) for r in out] == [("ana_d", False, "login_taken")]
    unchanged = {r.userid: r.login for r in accounts.apply_renames(
        users, accounts.sync_accounts(before, clash, users, "driver", "driver_ref")).collect()}
    assert unchanged[5] == "bo_d"


def test_one_taken_login_rejects_its_whole_batch(spark):
    users = spark.createDataFrame([(i, f"{k}_d", "driver", k) for i, k in enumerate("abcdef")],
                                  "userid bigint, login string, role string, entity_key string")
    before = spark.createDataFrame([(i, k) for i, k in enumerate("abcdef")], "id bigint, driver_ref string")
    after = spark.createDataFrame([(0, "x", 1), (1, "c", 1), (2, "y", 2), (3, "z", 3), (4, "z", 4), (5, "w", 4)],
                                  "id bigint, driver_ref string, batch int")
    renames = accounts.sync_accounts(before, after, users, "driver", "driver_ref", "batch")
    assert {r.old_login: r.accepted for r in renames.collect()} == {
        "a_d": False, "b_d": False, "c_d": True, "d_d": False, "e_d": False, "f_d": False}
    logins = sorted(r.login for r in accounts.apply_renames(users, renames).collect())
    assert logins == ["a_d", "b_d", "d_d", "e_d", "f_d", "y_d"]


def test_access_log_keeps_only_good_known_events(spark):
    _, _, users = _users(spark)
    t = dt.datetime(2025, 1, 1, 12, 0)
    # Made-up sign-in traffic with a redelivery, a failure and unknown logins.
    events = spark.createDataFrame([
        (1, "admin", "LOGIN", True, t, t), (1, "admin", "LOGIN", True, t, t),
        (2, "Admin", "LOGIN", True, t, t), (3, "red_c", "REFRESH", True, t, t),
        (4, "red_c", "LOGOUT", False, t, t), (5, "nobody", "LOGIN", True, t, t),
        (6, "bo_d", "LOGOUT", True, t, t + dt.timedelta(days=2)), (7, "ana_d", "login", True, t, t),
        (8, "ana_d", "LOGIN", None, t, t)],
        "event_id bigint, login string, action string, succeeded boolean, event_time timestamp_ntz, "
        "received_at timestamp_ntz")
    rows = sorted((r.event_id, r.userid, r.action) for r in accounts.access_log_rows(events, users).collect())
    assert rows == [(1, 1, "LOGIN"), (6, 5, "LOGOUT")]
    log = accounts.new_log_entries(accounts.access_log_rows(events, users), None).collect()
    assert sorted(r.id for r in log) == [1, 2]


def test_taken_login_fails_the_build(spark):
    import pytest
    # Made-up keys: two team rows share a key, so their logins collide.
    teams = spark.createDataFrame([("red", "Red"), ("red", "Red again")], "constructor_id string, name string")
    people = spark.createDataFrame([("bo",)], "driver_ref string")
    with pytest.raises(accounts.AccountError):
        accounts.check_logins(accounts.build_accounts(teams, people))
