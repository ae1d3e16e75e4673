"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from pitlane.session import scratch_path

#: The folder of each table written by this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark, label: str) -> str:
    """An unused folder under the shared checkpoint folder, removed when this Spark application ends."""
    path = scratch_path(spark, label)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage, so a lost executor costs one task and not the whole
    plan, and leaves joins on the table with plain shuffles on both sides,
    which adaptive execution can split when a key is hot.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(f"{folder}/data")
    out = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")
    _folders[out] = folder
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` made, once nothing reads them any more; anything else is left alone."""
    for df in tables:
        folder = _folders.pop(df, None)
        if folder is not None:
            path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
