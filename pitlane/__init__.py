"""pitlane: a Spark-native motor-racing and geography warehouse.

The package loads raw racing and gazetteer tables into typed tables, checks
their integrity, and computes driver, team, circuit and season reports,
dashboards, surname searches and a city-to-airport radius join.  Every job is
a DataFrame transformation, so Catalyst plans it and the cluster runs it; a
report is computed for every entity at once, with the entity key as a column.

Layout:

* ``sources``    scans, typed loaders, the warehouse build and JSON export
* ``functions``  column expressions: text-to-number rules, distances, sort keys
* ``operators``  reusable relational building blocks (dense ids, first-wins
                 dedupe, radius join, scoped aggregation helpers)
* ``plans``      the reports, dashboards, searches, account and write jobs
* ``streaming``  the continuously running access-log append
* ``jobs``       one ``(spark, source_dir)`` entry point per job
"""

__version__ = "0.1.0"
