"""Near-duplicate documents by SimHash fingerprints, linked through a join of a binary trie with itself."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.storage import written
from pitlane.llm.words import slices

_BLOCK = 1 << 15
#: Bits of a trie node's path that the shuffle resolves; below it tasks descend.
TOP = 21
#: Fingerprints a task compares at once; larger nodes are dealt out in pairs of blocks.
NODE_LIMIT = 1 << 14
_LEAF = 64
_PAIRS = 1 << 21


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words are runs without ASCII white
    space.  Fewer words than a shingle form one; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    last = end[shingle - 1:] if len(words) >= shingle else end[-1:]
    first = np.concatenate([[0], end[:-1] + 1])[:len(last)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), _BLOCK):
        cuts = map(slice, first[at:at + _BLOCK].tolist(), last[at:at + _BLOCK].tolist())
        values = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), dtype=np.uint64)
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (the 64 bits as a long) of every row; a null text is empty."""
    def run(batches):
        for piece, texts in slices(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found)], ["id", "fingerprint"])

    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _merged(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of i and j: each element's label is the smallest index it is linked to."""
    while len(i):
        a, b = label[i], label[j]
        keep = a != b
        if not keep.any():
            break
        i, j, a, b = i[keep], j[keep], a[keep], b[keep]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
    return label


def trie_links(group: np.ndarray, visiting: np.ndarray, value: np.ndarray, max_bits: int, depth: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``max_bits`` among the fingerprints of each group, as a spanning forest.

    ``value`` holds fingerprints turned so that a group's path is on top;
    visitors differ from it in one bit and meet only the group's own.  Pairs
    of nodes descend together, adding up the bits in which their paths
    differ, and a pair over the budget is dropped with all below it.
    """
    order = np.lexsort((value, visiting, group))
    group, visiting, value = group[order], visiting[order], value[order]
    n = len(value)
    label = np.arange(n)
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    start, end = edge[:-1], edge[1:]
    guests = np.concatenate([[0], np.cumsum(visiting)])
    own_end = end - (guests[end] - guests[start])
    pairs = np.concatenate([np.stack([start, own_end, start, own_end, np.zeros_like(start)]),
                            np.stack([start, own_end, own_end, end, np.ones_like(start)])], axis=1)
    while True:
        a0, a1, b0, b1, errors = pairs
        same = a0 == b0
        size = (a1 - a0) * (b1 - b0)
        live = (size > 0) & (errors <= max_bits) & ~(same & (a1 - a0 < 2))
        pairs, size = pairs[:, live], size[live]
        leaf = (size <= _LEAF) | (depth == 64)
        leaves, sizes = pairs[:, leaf], size[leaf]
        cut = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < len(sizes):
            stop = max(at + 1, int(np.searchsorted(cut, cut[at] + _PAIRS, side="right")) - 1)
            a0, a1, b0, b1, _ = leaves[:, at:stop]
            k = sizes[at:stop]
            nth = np.arange(cut[stop] - cut[at]) - np.repeat(cut[at:stop] - cut[at], k)
            width = np.repeat(b1 - b0, k)
            i, j = np.repeat(a0, k) + nth // width, np.repeat(b0, k) + nth % width
            near = (i < j) & (np.bitwise_count(value[i] ^ value[j]) <= max_bits)
            label = _merged(label, i[near], j[near])
            at = stop
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum((value >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a0, a1, b0, b1, errors = pairs
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        crossed = a0 != b0
        pairs = np.concatenate([np.stack([a0, a, b0, b, errors]), np.stack([a, a1, b, b1, errors]), np.stack([a0, a, b, b1, errors + 1]),
                                np.stack([a, a1, b0, b, errors + 1])[:, crossed]], axis=1)
        depth += 1
    linked = np.flatnonzero(label != np.arange(n))
    return order[linked], order[label[linked]]


def _turned(values: np.ndarray, by: int) -> np.ndarray:
    return (values << np.uint64(by)) | (values >> np.uint64(64 - by)) if by else values


def link_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` (up to 5) apart.

    Of three stretches of 21 bits, one holds at most one differing bit.  So
    three tries, each with another stretch on top, are joined with
    themselves: the shuffle brings a node together with those whose path
    differs in one bit, and tasks descend the rest.  Nodes with very many
    fingerprints are dealt out as pairs of blocks.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")

    def nodes(batches):
        flips = np.uint64(1) << np.arange(TOP, dtype=np.uint64)
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for trie in range(3):
                path = _turned(values, trie * TOP) >> np.uint64(64 - TOP)
                row, bit = np.nonzero(path[:, None] & flips)
                node = np.concatenate([path, path[row] ^ flips[bit]]).astype(np.int64) | trie << 32
                visiting = np.concatenate([np.zeros(len(path), dtype=bool), np.ones(len(row), dtype=bool)])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.concatenate([values, values[row]]).view(np.int64)), pa.array(visiting)], ["node", "fingerprint", "visiting"])

    def descend(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < 1 << 17:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            node, block = np.asarray(table["node"]), np.asarray(table["block"])
            whole = np.flatnonzero((node != node[-1]) | (block != block[-1]))
            if len(whole):
                cut = int(whole[-1]) + 1
                yield from linked(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = table.num_rows - cut
        if size:
            yield from linked(pa.Table.from_batches(held))

    def linked(table):
        node, block = np.asarray(table["node"]), np.asarray(table["block"])
        values = np.asarray(table["fingerprint"]).view(np.uint64)
        group = np.cumsum(np.concatenate([[0], (node[1:] != node[:-1]) | (block[1:] != block[:-1])]))
        visiting = np.asarray(table["visiting"])
        for trie in range(3):
            at = np.flatnonzero(node >> 32 == trie)
            if len(at):
                i, j = trie_links(group[at], visiting[at], _turned(values[at], trie * TOP), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(values[at][x].view(np.int64)) for x in (i, j)], ["a", "b"])

    rows = distinct.select("fingerprint").mapInArrow(nodes, "node long, fingerprint long, visiting boolean")
    crowded = rows.groupBy("node").count().where(F.col("count") > NODE_LIMIT).select("node", F.ceil(F.col("count") / (NODE_LIMIT // 2)).alias("blocks"))
    rows = rows.join(crowded, "node", "left")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(other, lambda x: F.greatest(x, own) * F.col("blocks") + F.least(x, own)))
    rows = rows.select("node", "fingerprint", "visiting", F.explode(blocks).alias("block"))
    return rows.repartition("node", "block").sortWithinPartitions("node", "block").mapInArrow(descend, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id reachable over
    links.  Null, empty and blank texts have fingerprint zero and are linked
    like any other.  Rows with a null id keep their row; a group of such rows
    only has a null component_id.  An empty table gives no rows.
    """
    marked = written(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    rooted = written(rooted, "components")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = written(rooted.join(groups, "root").select("fingerprint", "component_id"), "components")
    return marked.join(members, "fingerprint").select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with its own columns, keeping of each component the document with the smallest id.

    Rows with a null id are kept; rows repeated with the same id stay together.
    """
    groups = near_duplicates(docs, doc_id, text, shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id].cast("long") == F.col("_dropped"), "left_anti")
