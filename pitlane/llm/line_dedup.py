"""Repeated and nearly repeated lines by a join of deletion neighbourhoods."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from pitlane.llm.repeat_filter import repeat_filter
from pitlane.llm.spans import cut_spans, row_key
from pitlane.llm.storage import discard, written
from pitlane.llm.words import RunHashes, slices, word_table

#: One changed word leaves four fifths of a line of five words; shorter lines must be equal.
MIN_WORDS = 5
LINE = "doc_id long, doc long, start int, end int, words int, digest long, halves array<long>"


def lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All lines that hold words: byte span, number of words, digest, and hashes of their halves.

    Two lines one word apart share their first or their last half, counted
    in words of the shorter one, so each line names halves for both cases.
    """
    def run(batches):
        for piece, texts in slices(batches, "text"):
            words = word_table(texts)
            if not len(words.hash):
                continue
            start = np.flatnonzero(np.append(True, words.line[1:] != words.line[:-1]))
            end = np.append(start[1:], len(words.hash))
            doc, size, hashes = words.text_of()[start], end - start, RunHashes(words.hash)
            halves = []
            for half in (size // 2, (size - 1) // 2):
                halves += [hashes.run(start, start + half), hashes.run(end - half, end) + np.uint64(1)]
            offsets = np.arange(len(start) + 1, dtype=np.int32) * 4
            columns = [words.start[start], words.end[end - 1], size]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(doc)), piece.column("doc").take(pa.array(doc)),
                                              *[pa.array(c.astype(np.int32)) for c in columns], pa.array(hashes.run(start, end).view(np.int64)),
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.stack(halves, axis=1).ravel().view(np.int64)))],
                                             ["doc_id", "doc", "start", "end", "words", "digest", "halves"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), row_key(docs[doc_id], docs[text]).alias("doc"), docs[text].alias("text"))
    return rows.mapInArrow(run, LINE)


def variants(near: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line: its digest, and that of every way to leave out one word.

    Place 0 pairs a line with those that have one word more; place i pairs
    lines that differ in their i-th word.
    """
    def run(batches):
        for piece, texts in slices(batches, "line", 1 << 19):
            words = word_table([t.replace(b"\n", b" ") for t in texts])
            line, hashes = words.text_of(), RunHashes(words.hash)
            first, last = words.first[:-1], words.first[1:]
            less = hashes.without(first[line], last[line], np.arange(len(line)))
            place = np.arange(len(line)) - first[line] + 1
            who = np.concatenate([np.arange(len(texts)), line, line])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([hashes.run(first, last), less, less]).view(np.int64)),
                                              pa.array(np.concatenate([np.zeros(len(texts) + len(line)), place]).astype(np.int32)),
                                              pa.array(np.arange(len(who)) < len(texts)), piece.column("digest").take(pa.array(who)), piece.column("rank").take(pa.array(who))],
                                             ["variant", "place", "whole", "digest", "rank"])

    return near.select("digest", "rank", "line").mapInArrow(run, "variant long, place int, whole boolean, digest long, rank struct<doc_id:long,doc:long,start:int,end:int>")


def word_distance(a: str, b: str) -> int:
    """Edits (insert, delete or change a word) between two lines, 2 standing for more than one; ASCII case does not count."""
    a, b = a.encode().lower().split(), b.encode().lower().split()
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return 2
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return 0 if same == len(a) else 1 if a[same + 1:] == b[same + 1:] else 2
    return 1 if a[same:] == b[same + 1:] else 2


@F.pandas_udf(BooleanType())
def _one_word_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([word_distance(x, y) <= 1 for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(ArrayType(StringType()))
def _parts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text, wanted):
        data = text.encode()
        return [data[s["start"]:s["end"]].decode() for s in wanted]

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)])


def _near_pairs(docs: DataFrame, groups: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``digest`` of each line that has an earlier one a single word apart."""
    halves = groups.where(F.col("words") >= MIN_WORDS).select("digest", "rank", F.explode(F.array_distinct("halves")).alias("half"))
    halves = halves.where(repeat_filter(halves, "half")("half"))  # most halves are unique, and needn't be shuffled
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = (halves.join(shared, "half").select("digest", "rank").distinct().groupBy(F.col("rank.doc").alias("doc"))
              .agg(F.collect_list(F.struct("rank.start", "rank.end", "digest", "rank")).alias("spans")))  # at most a document's lines
    texts = docs.select(row_key(docs[doc_id], docs[text]).alias("doc"), docs[text].alias("text"))
    held = texts.join(wanted, "doc").select("spans", _parts("text", "spans").alias("parts"))
    near = held.select(F.explode(F.arrays_zip("spans", "parts")).alias("x")).select("x.spans.digest", "x.spans.rank", F.col("x.parts").alias("line"))
    near = written(near, "near-lines")
    every = variants(near)
    key = ["variant", "place"]
    who = F.struct("rank", "digest")
    met = written(every.groupBy(key).agg(F.count("*").alias("n"), F.min(who).alias("least"), F.min(F.when(F.col("whole"), who)).alias("shorter"))
                  .where("n > 1 AND (place > 0 OR shorter IS NOT NULL)").drop("n"), "shared-variants")
    other = F.when((F.col("place") == 0) & ~F.col("whole"), F.col("shorter")).otherwise(F.col("least"))
    pairs = every.join(met, key).withColumn("other", other).where(F.col("other.rank") < F.col("rank")).select("digest", F.col("other.digest").alias("earlier")).distinct()
    line = near.select("digest", "line").dropDuplicates(["digest"])
    pairs = pairs.join(line, "digest").join(line.select(F.col("digest").alias("earlier"), F.col("line").alias("model")), "earlier")
    found = written(pairs.where(_one_word_apart("line", "model")).select("digest").distinct(), "near-digests")
    discard(near, met)
    return found


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: doc_id, doc (the row's key), start, end (UTF-8 byte offsets).

    A line goes when an equal line, or from five words on one that differs by a
    single inserted, deleted or changed word, comes earlier in the order of
    doc_id (null first) and place.  ASCII case and white space do not count;
    lines without words stay.  Rows repeated with the same id and text share
    their decision.
    """
    every = written(lines(docs, doc_id, text), "lines")
    rank = F.struct("doc_id", "doc", "start", "end")
    groups = written(every.groupBy("digest").agg(F.min(rank).alias("rank"), F.count("*").alias("n"), F.first("words").alias("words"), F.first("halves").alias("halves")), "line-groups")
    near = _near_pairs(docs, groups, doc_id, text).withColumn("near", F.lit(True))
    decided = groups.join(near, "digest", "left").where("n > 1 OR near").select("digest", F.col("rank").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    decided = written(decided, "repeated-lines")
    discard(groups)
    gone = every.join(decided, "digest").where(F.col("near") | (rank != F.col("first")))
    return gone.select("doc_id", "doc", "start", "end").distinct()


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``removed``: their offsets in the original text."""
    return cut_spans(docs, repeated_lines(docs, doc_id, text), doc_id, text)
