"""Cutting byte spans out of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def row_key(doc_id: Column, text: Column) -> Column:
    """A number for a document row, so that rows with a null or repeated id are told apart by their text."""
    return F.xxhash64(doc_id, text)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text, removed):
        data, out, at = text.encode(), [], 0
        for span in removed:
            out.append(data[at:span["start"]])
            at = span["end"]
        return b"".join([*out, data[at:]]).decode()

    return pd.Series([t if s is None else cut(t, s) for t, s in zip(texts, spans)])


def cut_spans(docs: DataFrame, spans: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with its own columns, the spans cut out of ``text``, and ``removed``: the spans' offsets in the original.

    ``spans`` has ``doc`` (see :func:`row_key`), ``start`` and ``end``: UTF-8 byte
    offsets of spans that do not overlap.  A null text stays null.
    """
    removed = spans.groupBy(F.col("doc").alias("_doc")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_removed"))
    packed = docs.select(F.struct("*").alias("_row"), docs[text].alias("_text"), row_key(docs[doc_id], docs[text]).alias("_key"))
    joined = packed.join(removed, F.col("_key") == F.col("_doc"), "left")
    cut = F.when(F.col("_text").isNotNull(), _without(F.coalesce("_text", F.lit("")), "_removed"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    columns = [F.col("_cut").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed"]
    return joined.withColumn("_cut", cut).select(*columns, F.coalesce("_removed", nothing).alias("removed"))
