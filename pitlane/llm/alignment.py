"""Aligning the tokens of two tokenizers by interval coalescing, and counting which tokens meet across the corpus.

The tokens of both sides are byte intervals of the same text.  Sorted by their
start, they fall into groups wherever a token starts at or after the end of
all earlier ones; within a group, every two tokens of different sides that
share a byte are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.storage import written
from pitlane.llm.tree_bpe import TreeEncoder, Vocabulary, id_lists
from pitlane.llm.words import slices

#: Tokens handled at once, and links counted in a task before they are summed up.
BLOCK_TOKENS = 400_000
COUNTED_AT_ONCE = 2_000_000

_SPACE = "▁"


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: U+2581 is a space, byte pieces are their byte."""
    return [bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace(_SPACE, " ").encode()
            for i in range(processor.get_piece_size())]


@dataclass
class Sizes:
    """Bytes of every token id on both sides; an id pair is the number ``a * len(b) + b``."""

    a: np.ndarray
    b: np.ndarray


def sizes_of(a: Vocabulary, b_model: bytes) -> Sizes:
    first = np.zeros(max(a.bytes) + 1, dtype=np.int64)
    for token, content in a.bytes.items():
        first[token] = len(content)
    pieces = piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=b_model))
    return Sizes(first, np.array([len(p) for p in pieces], dtype=np.int64))


class Alignment:
    """The groups and links of several texts at once.

    ``a_first`` and ``b_first`` say where the tokens of each text begin, with one
    more entry at the end.  Both sides of a text must cover the same bytes.
    """

    def __init__(self, a: np.ndarray, a_first: np.ndarray, b: np.ndarray, b_first: np.ndarray, sizes: Sizes):
        self.a, self.b, self.a_first, self.b_first, self.base = a.astype(np.int64), b.astype(np.int64), a_first, b_first, len(sizes.b)
        a_end, b_end = np.cumsum(sizes.a[a]), np.cumsum(sizes.b[b])
        a_start, b_start = a_end - sizes.a[a], b_end - sizes.b[b]
        start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
        self.side = np.repeat(np.array([0, 1], dtype=np.int8), [len(a), len(b)])
        order = np.lexsort((self.side, start))
        reached = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), dtype=np.int64)
        opens[1:] = start[order][1:] >= reached[:-1]
        self.group = np.empty(len(order), dtype=np.int64)
        self.group[order] = np.cumsum(opens) - 1
        first = np.searchsorted(b_end, a_start, side="right")
        self.partners = np.searchsorted(b_start, a_end, side="left") - first
        self.links = np.concatenate([[0], np.cumsum(self.partners)])
        within = np.arange(self.links[-1]) - np.repeat(self.links[:-1], self.partners)
        #: The id pair of every link, text by text.
        self.pairs = np.repeat(self.a, self.partners) * self.base + self.b[np.repeat(first, self.partners) + within]

    def links_of_text(self) -> np.ndarray:
        """Where the links of each text begin, with one more entry at the end."""
        return self.links[self.a_first]

    def groups_of_text(self) -> np.ndarray:
        """How many groups each text has."""
        return np.diff(np.concatenate([[0], self.group[:len(self.a)] + 1])[self.a_first])

    def written_groups(self, signs: pa.LargeBinaryArray) -> pa.LargeStringArray:
        """Each text's groups as text: ``a1,a2|b1;a3|b2,b3``.  ``signs`` comes from :func:`id_signs`."""
        order = np.lexsort((self.side, self.group))
        group, side = self.group[order], self.side[order]
        last = np.ones(len(order), dtype=bool)
        last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        mark = np.where(last, 1 + side.astype(np.int64), 0) * (len(signs) // 3)
        found = signs.take(pa.array(np.concatenate([self.a, self.b])[order] + mark))
        ends = np.frombuffer(found.buffers()[1], dtype=np.int64, count=len(found) + 1) if len(found) else np.zeros(1, dtype=np.int64)
        data = memoryview(found.buffers()[2] or b"")
        bounds = ends[self.a_first + self.b_first]
        return pa.array([bytes(data[s:max(s, e - 1)]).decode() for s, e in zip(bounds[:-1], bounds[1:])], pa.large_string())


def id_signs(sizes: Sizes) -> pa.LargeBinaryArray:
    """Every id in decimal followed by a comma, then all again followed by a bar, then by a semicolon."""
    n = max(len(sizes.a), len(sizes.b))
    return pa.array([b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(n)], pa.large_binary())


def _aligned(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Align rows with ``a_ids`` and ``b_ids`` in blocks of about BLOCK_TOKENS tokens, one row at least."""
    for batch in batches:
        first = [np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(batch.column(c))), dtype=np.int64)]) for c in ("a_ids", "b_ids")]
        ids = [np.asarray(batch.column(c).flatten()) for c in ("a_ids", "b_ids")]
        total, at = first[0] + first[1], 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(total, total[at] + BLOCK_TOKENS, side="right")) - 1)
            (a_first, b_first), (a, b) = [f[at:stop + 1] for f in first], ids
            yield batch.slice(at, stop - at), Alignment(a[a_first[0]:a_first[-1]], a_first - a_first[0], b[b_first[0]:b_first[-1]], b_first - b_first[0], sizes)
            at = stop


def tokens_of_both(docs: DataFrame, a: Vocabulary, b_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``a_ids``, ``b_ids``: each text with one space before it, as both tokenizers cut it.

    ``b_model`` is a SentencePiece model that adds this space itself.  No ids
    where a text is null or empty, or where the pieces do not spell it out
    (signs that the model changes).
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b_model))

    def run(batches):
        vocabulary, model = shared.value
        encoder, processor = TreeEncoder(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = piece_bytes(processor)
        for batch, texts in slices(batches, "text"):
            spaced = [b" " + t if t else b"" for t in texts]
            b_ids = processor.encode([t.decode() for t in texts], num_threads=1)
            b_ids = [ids if b"".join([pieces[i] for i in ids]) == t else [] for ids, t in zip(b_ids, spaced)]
            a_ids = [encoder.encode(t) if ids else [] for ids, t in zip(b_ids, spaced)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(a_ids), id_lists(b_ids)], ["doc_id", "a_ids", "b_ids"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, "doc_id long, a_ids array<int>, b_ids array<int>")


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(place, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)


def pair_counts(tokens: DataFrame, sizes: Sizes) -> DataFrame:
    """``pair``, ``n``, ``best``: in how many rows of ``tokens`` an id pair is linked, and whether no pair of its A id is in more.

    Every task sums up its own rows first, so what is shuffled grows with the
    number of different pairs and not with the text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(sizes)

    def run(batches):
        pairs, counts, held = [], [], 0

        def tables():
            found, n = _summed(pairs, counts)
            return pa.Table.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"]).to_batches(max_chunksize=100_000)

        for _, block in _aligned(batches, shared.value):
            text = np.repeat(np.arange(len(block.a_first) - 1), np.diff(block.links_of_text()))
            most = len(shared.value.a) * len(shared.value.b)
            found, n = np.unique(np.unique(text * most + block.pairs) % most, return_counts=True)
            pairs.append(found)
            counts.append(n)
            held += len(found)
            if held > COUNTED_AT_ONCE:
                found, n = _summed(pairs, counts)
                pairs, counts, held = [found], [n], len(found)
                if held > COUNTED_AT_ONCE // 2:
                    yield from tables()
                    pairs, counts, held = [], [], 0
        if pairs:
            yield from tables()

    summed = tokens.select("a_ids", "b_ids").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    partners = Window.partitionBy(F.floor(F.col("pair") / len(sizes.b)))  # at most one row per token of the other side
    return summed.withColumn("best", F.col("n") == F.max("n").over(partners))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The pairs whose count reaches a power of two, the smallest that leaves at most ``most`` of them."""
    level = F.floor(F.log2("n")).cast("int")
    total, least = 0, 62
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(F.col("n") >= F.lit(1 << least))


def _rare_links(tokens: DataFrame, counts: DataFrame, shared) -> DataFrame:
    """``row``, ``n_best``, ``count_sum`` over links whose pair is not among the broadcast ones."""
    def run(batches):
        sizes, known = shared.value
        for batch, block in _aligned(batches, sizes):
            rare = ~_known(known, block.pairs)[1]
            row = np.repeat(np.asarray(batch.column("row")), np.diff(block.links_of_text()))
            yield pa.RecordBatch.from_arrays([pa.array(row[rare]), pa.array(block.pairs[rare])], ["row", "pair"])

    links = tokens.select("row", "a_ids", "b_ids").mapInArrow(run, "row long, pair long")
    return links.join(counts, "pair").groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))


def _known(known: pa.Table, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands in the broadcast table, and whether it is there."""
    table = known["pair"]
    if not len(table):
        return np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
    place = np.minimum(np.searchsorted(table, pairs), len(table) - 1)
    return place, table[place] == pairs


def align(docs: DataFrame, a: Vocabulary, b_model: bytes, doc_id: str = "doc_id", text: str = "text", most_broadcast: int = 1_000_000) -> DataFrame:
    """Align both tokenizations of every text and weigh each link by how many texts share it.

    Returns per row ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose id pair is in as many texts as any pair of its A
    id), ``count_sum`` (texts that hold each link's id pair, summed) and
    ``groups``: ids in decimal, ``a1,a2|b1;a3|b2,b3``.  Null, empty and
    changed texts (see :func:`tokens_of_both`) have zeros and an empty ``groups``;
    repeated rows count as texts of their own.

    The counts of the most frequent pairs, ``most_broadcast`` at most, are sent
    to all tasks; links of other pairs are joined with their counts.
    """
    spark = docs.sparkSession
    sizes = sizes_of(a, b_model)
    tokens = written(tokens_of_both(docs, a, b_model, doc_id, text).withColumn("row", F.monotonically_increasing_id()), "tokens")
    counts = written(pair_counts(tokens, sizes), "pair-counts")
    frequent = _most_frequent(counts, most_broadcast).toArrow().sort_by("pair")
    known = {name: np.asarray(frequent[name].combine_chunks()) if len(frequent) else np.zeros(0, dtype=np.int64) for name in ("pair", "n", "best")}
    shared = spark.sparkContext.broadcast((sizes, known))
    if counts.count() > len(frequent):
        more = written(_rare_links(tokens, counts, shared), "rare-links")
        tokens = tokens.join(more, "row", "left")
    else:
        tokens = tokens.withColumns({"more_best": F.lit(None).cast("long"), "more_count": F.lit(None).cast("long")})

    def run(batches):
        lengths, table = shared.value
        signs = id_signs(lengths)
        for batch, block in _aligned(batches, lengths):
            place, there = _known(table, block.pairs)
            bounds = block.links_of_text()
            sums = {}
            for name in ("best", "n"):
                values = np.where(there, table[name][place], 0) if len(table["pair"]) else np.zeros(len(place), dtype=np.int64)
                sums[name] = np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
            more = [np.asarray(pc.fill_null(batch.column(c), 0)) for c in ("more_best", "more_count")]
            numbers = [np.diff(block.a_first), np.diff(block.b_first), block.groups_of_text(), np.diff(bounds), sums["best"] + more[0], sums["n"] + more[1]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers), block.written_groups(signs).cast(pa.string())],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return tokens.select("doc_id", "a_ids", "b_ids", "more_best", "more_count").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
