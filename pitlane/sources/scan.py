"""Scanning raw inputs: Parquet tables, row order and delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column carrying a row's position in its table: struct(file path, row index).
ROW_ORDER = "_row_order"

#: The four layouts of the input files: (separator, header, quote character, which is doubled inside quotes).
DIALECTS = {
    "csv": (",", True, '"'),
    "tsv_header": ("\t", True, '"'),
    "tsv": ("\t", False, '"'),
    "tsv_backspace": ("\t", False, "\b"),  # double quotes are data
}


def read_raw(spark: SparkSession, source_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Scan one raw table.

    With ``ordered`` each row is tagged with its position in the table
    (:data:`ROW_ORDER`: file path and row index, read from the scan's file
    metadata), which survives any later shuffle.  Only loaders whose result
    depends on file order ask for it, since reading the row index costs a
    little on every row.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if not ordered:
        return df
    order = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    return df.withColumn(ROW_ORDER, order)


def with_row_order(df: DataFrame) -> DataFrame:
    """Ensure a :data:`ROW_ORDER` column.

    Scans from ``read_raw(..., ordered=True)`` carry their file position.  Other
    frames (built in memory or derived) are numbered in partition order,
    which is their creation order.
    """
    if ROW_ORDER in df.columns:
        return df
    order = F.struct(F.lit("").alias("f"), F.monotonically_increasing_id().alias("i"))
    return df.withColumn(ROW_ORDER, order)


def read_delimited(spark: SparkSession, path: str, columns: list[str], dialect: str = "csv",
                   multiline: bool = False) -> DataFrame:
    """Read a delimited file binding fields to ``columns`` by position, all as text.

    A quoted empty field is an empty string and an unquoted one is NULL, as
    a database bulk copy reads them.  A line with the wrong number of
    fields fails the read (``FAILFAST``) once every column is read.
    ``multiline`` allows newlines inside quotes, at the price of reading each
    file in one task.
    """
    sep, header, quote = DIALECTS[dialect]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = (spark.read.schema(schema).option("quote", quote).option("escape", quote)
              .option("sep", sep).option("header", header)
              .option("mode", "FAILFAST").option("encoding", "UTF-8")
              .option("multiLine", multiline)
              .option("nullValue", "\u0001")   # an unused marker: unquoted empty stays NULL
              .option("emptyValue", ""))       # and a quoted empty field stays ''
    return reader.csv(path)
