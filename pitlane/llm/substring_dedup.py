"""Passages repeated across documents, found by hashing units of lines."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.spans import cut_spans, row_key
from pitlane.llm.storage import discard, written
from pitlane.llm.words import RunHashes, WordTable, slices, word_table

#: A word starts a unit when its hash is the least among this many words on either side.
REACH = 4
UNIT = "doc_id long, doc long, number int, word int, start int, end int, words int, previous int, next int, digest long"
#: Words first compared beyond a unit: more than lie between most borders. Where all are equal, eight times as many follow.
AROUND = 64


def _repetitions(words: WordTable) -> np.ndarray:
    """Which words stand in a stretch of a line that repeats itself at least every ``REACH`` words."""
    h, n = words.hash, len(words.hash)
    depth = np.zeros(n + 1, dtype=np.int32)
    for step in range(1, min(REACH, n - 1) + 1):
        same = np.zeros(n + 2 - step, dtype=np.int8)
        same[1:-1] = (h[step:] == h[:-step]) & (words.line[step:] == words.line[:-step])
        turns = np.flatnonzero(np.diff(same))
        start, end = turns[::2], turns[1::2] + step
        long = end - start > 2 * REACH
        np.add.at(depth, start[long], 1)
        np.add.at(depth, end[long], -1)
    return np.cumsum(depth[:-1]) > 0


def unit_starts(words: WordTable) -> np.ndarray:
    """The first word of every unit: lines, and within long lines stretches whose borders depend on nearby words only.

    A passage pasted into the middle of another line so has the same units
    as elsewhere, but for those at its ends.  Words repeated over and over have
    no least one among them: such a stretch is a unit of its own.
    """
    h, n = words.hash, len(words.hash)
    least = np.ones(n, dtype=bool)
    for step in range(1, min(REACH, n - 1) + 1):
        least[step:] &= h[step:] < h[:-step]
        least[:-step] &= h[:-step] <= h[step:]
    repeated = _repetitions(words)
    least &= ~repeated
    least[1:] |= (words.line[1:] != words.line[:-1]) | (repeated[1:] != repeated[:-1])
    least[:1] = True
    return np.flatnonzero(least)


def units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All units of all texts with their byte spans and digests; ASCII case and white space do not count."""
    def run(batches):
        for piece, texts in slices(batches, "text"):
            words = word_table(texts)
            if not len(words.hash):
                continue
            start = unit_starts(words)
            end = np.append(start[1:], len(words.hash))
            doc = words.text_of()[start]
            number = np.arange(len(start)) - np.searchsorted(start, words.first[:-1])[doc]
            last = np.append(doc[1:] != doc[:-1], True)
            stop = np.where(last, words.end[end - 1], words.start[np.minimum(end, len(words.start) - 1)])
            short = np.append(words.hash.astype(np.uint32).view(np.int32), np.int32(0))
            previous = np.where(start > words.first[doc], short[start - 1], 0)
            following = np.where(end < words.first[doc + 1], short[end], 0)
            columns = [number, start - words.first[doc], words.start[start], stop, end - start, previous, following]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(doc)), piece.column("doc").take(pa.array(doc)),
                                              *[pa.array(c.astype(np.int32)) for c in columns], pa.array(RunHashes(words.hash).run(start, end).view(np.int64))],
                                             ["doc_id", "doc", "number", "word", "start", "end", "words", "previous", "next", "digest"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), row_key(docs[doc_id], docs[text]).alias("doc"), docs[text].alias("text"))
    return rows.mapInArrow(run, UNIT)


def _surroundings(docs: DataFrame, places: DataFrame, doc_id: str, text: str, reach: int) -> DataFrame:
    """Up to ``reach`` words before (side -1) or after (side 1) each of ``places`` (doc, at, side), nearest first, and the byte offset where each ends that side."""
    def run(batches):
        for piece, texts in slices(batches, "text"):
            words = word_table(texts)
            rows = []
            for nth, (doc, places) in enumerate(zip(piece.column("doc").to_pylist(), piece.column("places").to_pylist())):
                low, high = int(words.first[nth]), int(words.first[nth + 1])
                for place in places:
                    border = low + int(np.searchsorted(words.start[low:high], place["at"]))
                    if place["side"] < 0:
                        part = slice(max(low, border - reach), border)
                        near, edges = words.hash[part][::-1], words.start[part][::-1]
                    else:
                        part = slice(border, min(high, border + reach))
                        near, edges = words.hash[part], np.append(words.start[border + 1:min(high, border + reach + 1)], words.end[high - 1:high])
                    rows.append((doc, place["at"], place["side"], near.astype(np.uint32).view(np.int32), edges[:len(near)].astype(np.int32)))
            if rows:
                types = pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc", "at", "side", "near", "edges"])

    wanted = places.groupBy("doc").agg(F.collect_set(F.struct("at", "side")).alias("places"))
    texts = docs.select(row_key(docs[doc_id], docs[text]).alias("doc"), docs[text].alias("text"))
    found = texts.join(wanted, "doc").select("doc", "text", "places").mapInArrow(run, "doc long, at int, side int, near array<int>, edges array<int>")
    return written(found.dropDuplicates(["doc", "at", "side"]), "surroundings")


def _extended(docs: DataFrame, ends: DataFrame, doc_id: str, text: str) -> DataFrame:
    """How far each of ``ends`` moves outwards over words equal to those around the other place.

    One row per step with doc, run, side and the ``to`` (word, edge) reached;
    ends whose words are all equal go on with a longer reach.
    """
    steps, reach = [], AROUND
    while not steps or not ends.isEmpty():
        around = _surroundings(docs, ends.select("doc", "at", "side").union(ends.select("other", "other_at", "side")).distinct(), doc_id, text, reach)
        there = around.select(F.col("doc").alias("other"), F.col("at").alias("other_at"), "side", F.col("near").alias("other_near"), F.col("edges").alias("other_edges"))
        same = F.array_position(F.zip_with("near", "other_near", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
        n = F.when(same > 0, same - 1).otherwise(F.greatest(F.size("near"), F.size("other_near"))).cast("int")
        met = ends.join(around, ["doc", "at", "side"]).join(there, ["other", "other_at", "side"]).withColumn("n", n).where("n > 0")
        met = written(met.select("doc", "run", "side", (F.col("border") + F.col("side") * F.col("n")).alias("border"), F.element_at("edges", F.col("n")).alias("at"),
                                 "other", F.element_at("other_edges", F.col("n")).alias("other_at"), "n"), "steps")
        steps.append(met.select("doc", "run", "side", F.struct(F.col("border").alias("word"), F.col("at").alias("edge")).alias("to")))
        ends = met.where(F.col("n") == reach)
        reach *= 8
    return reduce(DataFrame.union, steps)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """Spans to remove: passages of at least ``min_words`` words that occurred before.

    Runs of units that all occurred before are extended word by word at both
    ends, as far as the words are those around the earlier occurrence.
    Occurrences rank by doc_id (null first), then by place; the first of each
    unit stays.  Columns: doc_id, doc (the row's key), start, end (UTF-8 byte
    offsets), words.  Rows repeated with the same id and text share their
    decision.
    """
    every = written(units(docs, doc_id, text), "units")
    place = F.struct("doc_id", "doc", "start", "end", "previous", "next")
    first = every.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    first = written(first, "repeated-units")
    again = every.join(first, "digest").where(place != F.col("first"))
    by_doc = Window.partitionBy("doc").orderBy("number")  # a group is one document's units
    runs = again.dropDuplicates(["doc", "number"]).withColumn("run", F.col("number") - F.row_number().over(by_doc))
    # The longest unit near each end tells best where the passage stood before: short ones occur anywhere.
    in_run = Window.partitionBy("doc", "run")
    runs = runs.withColumn("from_start", F.col("number") - F.min("number").over(in_run)).withColumn("from_end", F.max("number").over(in_run) - F.col("number"))
    left = F.struct("words", F.lit(-1).alias("side"), F.col("start").alias("at"), F.col("word").alias("border"), F.col("first.doc").alias("other"), F.col("first.start").alias("other_at"),
                    (F.col("previous") == F.col("first.previous")).alias("goes_on"))
    right = F.struct("words", F.lit(1).alias("side"), F.col("end").alias("at"), (F.col("word") + F.col("words")).alias("border"), F.col("first.doc").alias("other"), F.col("first.end").alias("other_at"),
                     (F.col("next") == F.col("first.next")).alias("goes_on"))
    runs = written(runs.groupBy("doc", "run").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("word").alias("low"), F.max(F.col("word") + F.col("words")).alias("high"),
        F.max(F.when(F.col("from_start") < 3, left)).alias("left"), F.max(F.when(F.col("from_end") < 3, right)).alias("right")), "runs")
    discard(every, first)
    ends = written(runs.select("doc", "run", F.explode(F.array("left", "right")).alias("e")).select("doc", "run", "e.*").where("goes_on"), "ends")
    moved = _extended(docs, ends, doc_id, text).groupBy("doc", "run").agg(F.min(F.when(F.col("side") < 0, F.col("to"))).alias("from"), F.max(F.when(F.col("side") > 0, F.col("to"))).alias("to"))
    spans = runs.join(moved, ["doc", "run"], "left").select(
        "doc", "doc_id", F.least("low", "from.word").alias("low"), F.greatest("high", "to.word").alias("high"), F.least("start", "from.edge").alias("start"), F.greatest("end", "to.edge").alias("end"))
    # Neighbouring runs may now touch or overlap.
    before = Window.partitionBy("doc").orderBy("low", "high")
    apart = F.col("low") > F.coalesce(F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = spans.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("doc", "span").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), (F.max("high") - F.min("low")).alias("words"))
    return spans.where(F.col("words") >= min_words).select("doc_id", "doc", "start", "end", "words")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: their offsets in the original text."""
    return cut_spans(docs, repeated_passages(docs, doc_id, text, min_words), doc_id, text)
