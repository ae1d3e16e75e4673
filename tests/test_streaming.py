"""The streaming access-log append across a restart, on made-up sign-in events."""

from __future__ import annotations

import datetime as dt

from pitlane.plans import accounts
from pitlane.streaming.access_log import read_access_log, start_access_log_stream


def test_restart_keeps_late_events_and_drops_redeliveries(spark, scratch):
    users = spark.createDataFrame([(1, "admin", "admin", None), (2, "red_c", "constructor", "red")],
                                  accounts.USERS_SCHEMA)
    t0 = dt.datetime(2025, 3, 1, 9, 0)
    schema = ("event_id bigint, login string, action string, succeeded boolean, "
              "event_time timestamp_ntz, received_at timestamp_ntz")
    # Made-up sign-in traffic; event 2 is delivered again later, event 5 arrives months late.
    first = [(1, "admin", "LOGIN", True, t0, t0), (2, "red_c", "LOGIN", True, t0, t0),
             (3, "nobody", "LOGIN", True, t0, t0), (4, "admin", "LOGOUT", False, t0, t0)]
    second = [(2, "red_c", "LOGIN", True, t0, t0), (6, "admin", "LOGOUT", True, t0, t0),
              (5, "red_c", "LOGOUT", True, t0 - dt.timedelta(days=90), t0 + dt.timedelta(days=1))]
    arrivals, log, ckpt = f"{scratch}/arrivals", f"{scratch}/log", f"{scratch}/ckpt"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{arrivals}/part1")
    start_access_log_stream(spark, f"{arrivals}/*", users, log, ckpt).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{arrivals}/part2")
    start_access_log_stream(spark, f"{arrivals}/*", users, log, ckpt).awaitTermination()
    rows = sorted((r.event_id, r.userid, r.action, r.id) for r in read_access_log(spark, log).collect())
    assert [r[:3] for r in rows] == [(1, 1, "LOGIN"), (2, 2, "LOGIN"), (5, 2, "LOGOUT"), (6, 1, "LOGOUT")]
    assert sorted(r[3] for r in rows) == [1, 2, 3, 4]
    # Running again over the same arrivals appends nothing.
    start_access_log_stream(spark, f"{arrivals}/*", users, log, ckpt).awaitTermination()
    assert read_access_log(spark, log).count() == 4
    # A new checkpoint reads every arrival again: the log keeps what it holds and gains only the new event.
    third = [(7, "admin", "LOGIN", True, t0, t0)]
    spark.createDataFrame(third, schema).coalesce(1).write.parquet(f"{arrivals}/part3")
    start_access_log_stream(spark, f"{arrivals}/*", users, log, f"{scratch}/ckpt2").awaitTermination()
    rows = sorted((r.event_id, r.id) for r in read_access_log(spark, log).collect())
    assert [r[0] for r in rows] == [1, 2, 5, 6, 7] and sorted(r[1] for r in rows) == [1, 2, 3, 4, 5]
