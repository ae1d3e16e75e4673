"""The access-log append as a Structured Streaming query.

Sign-in events arrive as Parquet files in a folder.  Each micro-batch keeps
successful ``LOGIN``/``LOGOUT`` events of known accounts, drops events the
log already holds (a redelivery may land in a later batch), numbers the new
entries after the log's greatest id and appends them.

Layout: the log is partitioned by ``log_month`` (the first day of the
event's month), ``query`` and ``batch_id``.  ``query`` is the id that Spark keeps
in the query's checkpoint: batch numbers start anew with a new checkpoint, and
must not meet the earlier query's partitions.  A redelivered event has the same event
time, so the duplicate check only reads the month partitions the batch
touches; months rather than days keep late batches from writing one small
file per day they touch.  The id base is
carried from one batch to the next inside the sink and recomputed from the
log only after a restart.

Exactly once across restarts: the streaming checkpoint records which files
each batch read, and a batch replayed after a failure rewrites exactly its
own ``batch_id`` partitions (dynamic partition overwrite) with identical rows,
because its duplicate check and id base ignore the batch itself.
Lateness does not matter: no watermark is used, so a late event is appended
whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.operators.ids import assign_ids
from pitlane.plans.accounts import access_log_rows
from pitlane.sources.warehouse import read_if_exists

EVENTS_SCHEMA = ("event_id bigint, login string, action string, succeeded boolean, "
                 "event_time timestamp_ntz, received_at timestamp_ntz")

LOG_COLUMNS = ["id", "event_id", "login", "userid", "action", "ts"]


class AccessLogSink:
    """``foreachBatch`` handler appending one micro-batch to the log folder."""

    def __init__(self, spark: SparkSession, users: DataFrame, log_path: str):
        self.spark = spark
        self.users = users
        self.log_path = log_path.rstrip("/")
        self._max_after: dict[int, int] = {}

    def _earlier(self, query: str, batch_id: int) -> DataFrame | None:
        log = read_if_exists(self.spark, self.log_path)
        if log is None or "batch_id" not in log.columns:
            return None
        return log.where((F.col("query") != query) | (F.col("batch_id") < batch_id))

    def _id_base(self, earlier: DataFrame | None, batch_id: int) -> int:
        if batch_id - 1 in self._max_after:
            return self._max_after[batch_id - 1]
        if earlier is None:
            return 0
        return earlier.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = access_log_rows(batch, self.users).withColumn("log_month", F.trunc(F.to_date("ts"), "month"))
        rows = rows.checkpoint(eager=True)
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        months = [r[0] for r in rows.select("log_month").distinct().collect()]
        earlier = self._earlier(query, batch_id)
        if earlier is not None and months:
            seen = earlier.where(F.col("log_month").isin(months)).select("event_id")
            rows = rows.join(seen, "event_id", "left_anti")
        base = self._id_base(earlier, batch_id)
        numbered = assign_ids(rows, order_by=["ts", "event_id"], start=base)
        numbered = numbered.withColumns({"query": F.lit(query), "batch_id": F.lit(batch_id)}).checkpoint(eager=True)
        (numbered.select(*LOG_COLUMNS, "log_month", "query", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("log_month", "query", "batch_id")
         .parquet(self.log_path))
        added = numbered.agg(F.max("id")).first()[0]
        self._max_after[batch_id] = added if added is not None else base


def start_access_log_stream(spark: SparkSession, events_dir: str, users: DataFrame, log_path: str,
                            checkpoint_location: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the append; with ``available_now`` it drains what has arrived and stops.

    ``users`` is the account directory (a static table joined per batch).
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_dir)
    relevant = events.where(F.col("action").isin("LOGIN", "LOGOUT") & (F.col("succeeded") == F.lit(True)))
    writer = (relevant.writeStream.foreachBatch(AccessLogSink(spark, users, log_path))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_access_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log as one table (the partition columns dropped)."""
    return spark.read.parquet(log_path).drop("batch_id", "query", "log_month")
