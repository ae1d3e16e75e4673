"""Exact de-duplication in two passes: a Bloom filter of repeated digests, then grouping of only what it lets through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.repeat_filter import repeat_filter
from pitlane.llm.storage import written
from pitlane.llm.words import WHITE_SPACE


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.translate(text, WHITE_SPACE.decode(), "").cast("binary"), 256))


def _text(docs: DataFrame, text: str):
    return F.coalesce(docs[text], F.lit(""))


def _with_groups(rows: DataFrame, groups: DataFrame, possibly_repeated) -> DataFrame:
    """``rows`` with the decision of their group; rows without a possible copy never shuffle."""
    rows = rows.withColumn("_again", possibly_repeated(F.xxhash64("_digest")))
    alone = rows.where(~F.col("_again")).withColumns({"_keep": F.col("_id"), "_size": F.lit(1).cast("long")})
    shared = rows.where("_again").join(groups, "_digest")
    columns = [c for c in rows.columns if c != "_again"] + ["_keep", "_size"]
    return alone.select(columns).unionByName(shared.select(columns))


def _groups(digests: DataFrame) -> tuple[DataFrame, object]:
    keys = digests.select(F.xxhash64("_digest").alias("_key"))
    possibly_repeated = repeat_filter(keys, "_key")
    best = F.min(F.struct((-F.col("_chars")).alias("chars"), F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"), F.col("_place").alias("place")))
    groups = (digests.where(possibly_repeated(F.xxhash64("_digest"))).groupBy("_digest")
              .agg(best.alias("best"), F.count("*").alias("_size"))
              .select("_digest", F.col("best.id").alias("_keep"), F.col("best.place").alias("_first"), "_size"))
    return written(groups, "copy-groups"), possibly_repeated


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are copies when they are identical without ASCII white space; a null
    text is empty, so all null, empty and blank texts form one group.  The
    longest original stays, of equally long ones that with the smallest id (a
    null id comes last).  Rows repeated with the same id share its decision.
    An empty table gives no rows; other columns are ignored.
    """
    body = _text(docs, text)
    digests = written(docs.select(docs[doc_id].alias("_id"), _digest(body).alias("_digest"), F.char_length(body).cast("long").alias("_chars"),
                                  F.monotonically_increasing_id().alias("_place")), "digests")
    rows = _with_groups(digests, *_groups(digests))
    return rows.select(F.col("_id").alias("doc_id"), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
                       F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with its own columns and one row per group of copies, chosen as in :func:`copy_groups`.

    Rows repeated with the same id and text are copies too: one of them stays.
    """
    body = _text(docs, text)
    packed = written(docs.select(F.struct("*").alias("_row"), docs[doc_id].alias("_id"), _digest(body).alias("_digest"), F.char_length(body).cast("long").alias("_chars"),
                                 F.monotonically_increasing_id().alias("_place")), "digested-rows")
    groups, possibly_repeated = _groups(packed.drop("_row"))
    marked = packed.withColumn("_again", possibly_repeated(F.xxhash64("_digest")))
    kept = marked.where("_again").join(groups.select(F.col("_first").alias("_place")), "_place", "left_semi")
    return marked.where(~F.col("_again")).select("_row.*").unionByName(kept.select("_row.*"))
