"""Write-side jobs: imports and registrations append once, with dense ids and accounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitlane import jobs


def test_import_and_registrations_append_once(spark, data_dir, scratch):
    source, wh = f"{data_dir}/sf0.01", f"{scratch}/wh"
    batches = jobs.import_drivers(spark, source, wh).collect()
    teams = jobs.register_constructors(spark, source, wh).collect()
    people = jobs.register_drivers(spark, source, wh).collect()
    imported = sum(r.n_inserted for r in batches)
    n_source_drivers = spark.read.parquet(f"{source}/drivers.parquet").count()
    n_source_teams = spark.read.parquet(f"{source}/constructors.parquet").count()

    drivers = spark.read.parquet(f"{wh}/drivers")
    accepted_people = sum(r.accepted for r in people)
    assert drivers.count() == n_source_drivers + imported + accepted_people
    assert sorted(r.id for r in drivers.select("id").collect()) == list(range(1, drivers.count() + 1))
    constructors = spark.read.parquet(f"{wh}/constructors")
    assert constructors.count() == n_source_teams + sum(r.accepted for r in teams)

    users = spark.read.parquet(f"{wh}/users")
    assert users.count() == 1 + constructors.count() + drivers.count()
    assert users.select("login").distinct().count() == users.count()
    assert sorted(r.userid for r in users.select("userid").collect()) == list(range(1, users.count() + 1))
    accepted = {r.driver_id for r in people if r.accepted}
    assert users.where(F.col("login").isin([k + "_d" for k in accepted])).count() == len(accepted)

    # Reruns find every request recorded and add nothing.
    assert jobs.import_drivers(spark, source, wh).count() == 0
    assert jobs.register_drivers(spark, source, wh).count() == 0
    assert spark.read.parquet(f"{wh}/drivers").count() == drivers.count()
    assert spark.read.parquet(f"{wh}/users").count() == users.count()
