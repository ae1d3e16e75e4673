"""Column profiles: how full every column is, and totals by which two loads can be compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOTAL = "decimal(38,7)"


def _one(name: str, df: DataFrame) -> DataFrame:
    """All columns of one table in a single pass over it."""
    measures, rows = [], []
    for i, field in enumerate(df.schema):
        value = F.col(field.name)
        text, number = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.NumericType)
        chars = F.coalesce(F.sum(F.char_length(value)), F.lit(0)) if text else F.first(F.lit(None))
        total = F.coalesce(F.sum(value.cast(_TOTAL)), F.lit(0)) if number else F.first(F.lit(None))
        measures += [F.count(value).alias(f"filled{i}"), chars.cast("long").alias(f"chars{i}"), total.cast(_TOTAL).alias(f"total{i}")]
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"filled{i}").alias("n_filled"),
                             F.col(f"chars{i}").alias("n_chars"), F.col(f"total{i}").alias("total")))
    return df.agg(*measures).select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: table_name, column_name, n_filled, n_chars and total.

    ``n_filled`` counts values that are not NULL, ``n_chars`` the characters of
    a text column and ``total`` sums a numeric one; each is NULL for columns
    of other types and 0 where there is no value.
    """
    return reduce(DataFrame.unionByName, [_one(name, df) for name, df in tables.items()])
