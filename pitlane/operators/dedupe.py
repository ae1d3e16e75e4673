"""First-wins de-duplication and insert-if-absent, as set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_col``.

    ``min_by`` is a partial aggregate, so a key holding a large share of the
    rows is reduced map-side before the shuffle instead of landing whole in
    one task.  ``order_col`` is dropped from the result.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order_col)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str],
                     order_col: str | None = None) -> DataFrame:
    """Rows of ``rows`` whose key is neither in ``target`` nor earlier in the batch.

    Returns only the new rows; the caller appends them.  Without
    ``order_col`` an arbitrary row per repeated key is kept.
    """
    batch = first_per_key(rows, keys, order_col) if order_col else rows.dropDuplicates(keys)
    return batch.join(target.select(*keys).distinct(), keys, "left_anti")
