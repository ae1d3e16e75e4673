"""Session helpers: building a session and locating shared scratch storage.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage writes need a
folder every executor can reach.  A cluster names it in ``spark.checkpoint.dir``;
the helpers read it from the running session and only invent a local folder
when Spark itself runs in local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job in this package assumes: ANSI casts (a bad number fails
#: the load instead of turning into NULL), adaptive execution for runtime
#: re-planning and skew splitting, and a fixed session time zone.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def sizing_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans are split into pieces of about ``target_partition_bytes`` so each
    task's input fits comfortably in executor memory; the initial number of
    shuffle partitions gives every core several tasks and every partition
    at most about the same size, and adaptive execution then coalesces
    small partitions and splits skewed ones at run time.
    """
    by_size = -(-int(input_bytes) // int(target_partition_bytes))
    partitions = max(int(total_cores) * 3, by_size, 1)
    return {
        "spark.sql.files.maxPartitionBytes": str(int(target_partition_bytes)),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(target_partition_bytes)),
    }


def build_session(app_name: str = "pitlane", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged writes.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir``.
    Only a local-mode session may fall back to a fresh temporary folder; a
    cluster without the setting is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="pitlane-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/pitlane-{label}-{uuid.uuid4().hex}"
