"""Dense serial ids without funnelling the table through one partition.

A database sequence hands out 1, 2, 3 ... one row at a time.  On Spark a
global ``row_number()`` would move every row into a single task, so instead:

1. optionally range-partition on the requested total order and sort inside
   each partition (no single-task step);
2. tag each row with its partition and its position inside the partition,
   and materialise once with ``checkpoint()`` so that the tags cannot change
   if a task is recomputed after an executor loss.  Rows of a Parquet scan
   are tagged with their file and their index in it instead, which no later
   scan can change, however it splits the files;
3. count rows per partition or file; that table has one row for each, so it
   is small by construction and is broadcast back;
4. id = start + rows in earlier partitions or files + position in its own + 1.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import checkpoint_dir

_PART, _POS = "_id_part", "_id_pos"


def _has_row_index(df: DataFrame) -> bool:
    """Whether the rows of ``df`` know their place in a file (Parquet scans do)."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def assign_ids(df: DataFrame, order_by: list | None = None, id_col: str = "id",
               start: int | DataFrame = 0, num_partitions: int | None = None,
               scan_order: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1 .. start + n``.

    ``order_by``: columns giving the numbering order (ties are numbered in an
    arbitrary but fixed order); ``None`` numbers in the existing partition
    order.  ``start`` is an int or a one-row, one-column DataFrame (for
    example the current maximum id of a table being appended to).
    ``scan_order=True`` declares that ``df`` is a file scan with only
    row-wise steps after it that keep every row, numbered without
    ``order_by`` by file name and place; no checkpoint is taken then.
    """
    spark = df.sparkSession
    in_files = scan_order and not order_by and _has_row_index(df)
    staged = df
    if order_by:
        keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    if in_files:
        staged = df.select("*", F.col("_metadata.file_path").alias(_PART), F.col("_metadata.row_index").alias(_POS))
    else:
        staged = staged.withColumn(_PART, F.spark_partition_id()).withColumn(
            _POS, F.monotonically_increasing_id())
        checkpoint_dir(spark)
        staged = staged.checkpoint(eager=True)

    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy(_PART)
               .agg(F.count(F.lit(1)).alias("_id_n"), F.min(_POS).alias("_id_first"))
               .withColumn("_id_offset", F.coalesce(F.sum("_id_n").over(before), F.lit(0)))
               .drop("_id_n"))
    numbered = staged.join(F.broadcast(offsets), _PART)
    local = F.col("_id_offset") + (F.col(_POS) - F.col("_id_first")) + F.lit(1)
    if isinstance(start, DataFrame):
        base = start.select(F.coalesce(F.col(start.columns[0]).cast("long"), F.lit(0)).alias("_id_base"))
        numbered = numbered.crossJoin(F.broadcast(base))
        new_id = F.col("_id_base") + local
    else:
        new_id = F.lit(int(start)) + local
    out = numbered.withColumn(id_col, new_id.cast("long"))
    return out.select(id_col, *[c for c in df.columns if c != id_col])


def max_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One-row frame with the greatest id (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(id_col).cast("long"), F.lit(0)).alias("max_id"))
