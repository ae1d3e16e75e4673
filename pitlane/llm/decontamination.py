"""Benchmark passages in training documents, found by latent semantic retrieval and checked word by word."""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import WHITE_SPACE_AND_PUNCTUATION, slices, word_table

#: Words of a passage, as it is compared in the latent space.
PASSAGE = 8
#: Words are counted by this many hashed terms.
TERMS = 1 << 14
_PARTS = 16
#: Benchmark items searched at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 5_000
#: An item is in a document whatever its answer there, if this share of its words is, or half of them and so many at a stretch.
NEARLY_ALL = 0.9
VERBATIM = 2 * PASSAGE - 1
HIT = "doc_id long, item_id long, start int, end int, similarity double, common double"


@dataclass
class LatentSpace:
    """A vector per term: its weight times its row of the right singular vectors, each axis scaled by its singular value."""

    terms: np.ndarray

    def vectors(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Unit vectors of the passages that begin at ``starts`` and lie end to end."""
        found = _passage_sums(self.terms, _terms(hashes), starts)
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _passage_starts(first: np.ndarray) -> np.ndarray:
    """The first words of stretches of PASSAGE words, anew in each text."""
    size = np.diff(first)
    count = -(-size // PASSAGE)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first[:-1], count) + nth * PASSAGE


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(TERMS - 1)).astype(np.int32)


def _passage_sums(rows: np.ndarray, terms: np.ndarray, starts: np.ndarray, block: int = 4096) -> np.ndarray:
    """Per passage, the sum of its terms' ``rows``: first words, then second words and so on, few enough at once for the cache."""
    size = np.diff(np.append(starts, len(terms)))
    rows = np.vstack([rows, np.zeros_like(rows[:1])])  # shorter passages go on with a row of zeros
    terms = np.append(terms, np.full(PASSAGE, TERMS, dtype=terms.dtype))
    found = np.take(rows, terms[starts], axis=0)
    for nth in range(1, PASSAGE):
        term = np.where(size > nth, terms[starts + nth], TERMS)
        for at in range(0, len(starts), block):
            found[at:at + block] += np.take(rows, term[at:at + block], axis=0)
    return found


def _term_sums(rows: np.ndarray, passage: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """The sum of ``rows`` over each stretch of ``passage`` that begins at ``edge``."""
    stops = np.append(edge[1:], len(passage))
    ones = np.ones(int((stops - edge).max()), dtype=rows.dtype)
    found = np.empty((len(edge), rows.shape[1]), dtype=rows.dtype)
    for i, (start, stop) in enumerate(zip(edge.tolist(), stops.tolist())):
        found[i] = ones[:stop - start] @ np.take(rows, passage[start:stop], axis=0)
    return found


def fit_space(docs: DataFrame, text: str = "text", axes: int = 32) -> LatentSpace:
    """Randomised singular value decomposition of the TF-IDF matrix of all passages of all documents.

    With term counts T and weights D, one pass sums T'(TG) for a random matrix
    G and the number of passages with each term.  As G = D(D^-1 G), this is
    the sketch of (TD)'(TD) that the decomposition needs, whatever the
    weights turn out to be.  A task sends a few MB, however much it has read.
    """
    test = np.random.default_rng(0).normal(size=(TERMS, axes)).astype(np.float32)

    def sketch(batches):
        total, passages = np.zeros((TERMS, axes + 1)), 0
        for _, texts in slices(batches, "text"):
            words = word_table(texts, WHITE_SPACE_AND_PUNCTUATION)
            if not len(words.hash):
                continue
            term = _terms(words.hash)
            starts = _passage_starts(words.first)
            passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(term))))
            mixed = _passage_sums(test, term, starts)
            order = np.argsort(term.astype(np.uint16), kind="stable")  # short integers are sorted in linear time
            term, passage = term[order], passage[order]
            edge = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
            anew = np.append(True, (term[1:] != term[:-1]) | (passage[1:] != passage[:-1]))
            total[term[edge], :axes] += _term_sums(mixed, passage, edge)
            total[term[edge], axes] += np.add.reduceat(anew, edge, dtype=np.int64)
            passages += len(starts)
        if passages:
            width = TERMS // _PARTS
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_PARTS), pa.int32()), pa.array([passages] * _PARTS),
                                              pa.array([total[p * width:(p + 1) * width].astype(np.float32).tobytes() for p in range(_PARTS)], pa.binary())], ["part", "passages", "sums"])

    def add(batches):
        sums, passages = {}, {}
        for batch in batches:
            for part, n, data in zip(*[c.to_pylist() for c in batch.columns]):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, dtype=np.float32).astype(np.float64)
                passages[part] = passages.get(part, 0) + n
        for part, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([passages[part]]), pa.array([found.astype(np.float32).tobytes()], pa.binary())], ["part", "passages", "sums"])

    schema = "part int, passages long, sums binary"
    parts = docs.select(docs[text].alias("text")).mapInArrow(sketch, schema).repartition(_PARTS, "part").mapInArrow(add, schema)
    found = sorted(parts.collect())  # _PARTS rows of a fixed size
    if not found:
        return LatentSpace(np.zeros((TERMS, axes), dtype=np.float32))
    sums = np.concatenate([np.frombuffer(r.sums, dtype=np.float32).reshape(-1, axes + 1) for r in found]).astype(np.float64)
    weight = np.log((1 + found[0].passages) / (1 + sums[:, axes]))
    core = test.T @ sums[:, :axes]
    core = (core + core.T) / 2
    values, turn = np.linalg.eigh(core)
    keep = values > values[-1] * 1e-9
    left, singular, _ = np.linalg.svd((weight[:, None] * sums[:, :axes]) @ (turn[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return LatentSpace((weight[:, None] * left / np.maximum(singular, singular[0] * 1e-6)).astype(np.float32))


def common_words(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, by bit-parallel rows."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        hit = row & where.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class Items:
    """Benchmark items as word hashes, and unit vectors of their passages: at every offset in short items, at every other one in longer ones."""

    ids: list
    words: list[list[int]]
    vectors: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    known: np.ndarray  # all items' different words, sorted
    word: np.ndarray  # each word of each item in turn, as its place in ``known``
    first: np.ndarray  # where each item begins in ``word``; one more entry than items

    @classmethod
    def of(cls, rows: list, space: LatentSpace) -> Items:
        table = word_table([r[1].encode() for r in rows], WHITE_SPACE_AND_PUNCTUATION)
        owner, offset, starts, hashes, at = [], [], [], [], 0
        for item, (first, last) in enumerate(zip(table.first, table.first[1:])):
            if last == first:
                continue
            # A longer item covers whole passages of any document, each at most one word off a compared one; shorter items also need their parts.
            whole = last - first >= 2 * PASSAGE - 1
            least = PASSAGE if whole else PASSAGE // 2 + 1
            for begin in range(least - PASSAGE, last - first - PASSAGE + 1 if whole else last - first, 2 if whole else 1):
                part = table.hash[first + max(begin, 0):min(first + begin + PASSAGE, last)]
                if len(part) >= min(least, last - first):
                    owner.append(item)
                    offset.append(begin)
                    starts.append(at)
                    hashes.append(part)
                    at += len(part)
        vectors = space.vectors(np.concatenate(hashes), np.array(starts)) if hashes else np.zeros((0, space.terms.shape[1]), dtype=np.float32)
        return cls([r[0] for r in rows], [table.hash[a:b].tolist() for a, b in zip(table.first, table.first[1:])], vectors, np.array(owner, dtype=int), np.array(offset, dtype=int),
                   *np.unique(table.hash, return_inverse=True), table.first)

    def __post_init__(self):
        size = np.diff(self.first)
        self.filled = np.flatnonzero(size)
        self.size = size[self.filled]
        #: Per item, its different words and how often it has each.
        self.counts = [np.unique(self.word[a:b], return_counts=True) for a, b in zip(self.first, self.first[1:])]
        # The only known word whose hash ends in certain bits, or -2 where there are several, or -1.
        self.bits = np.uint64((1 << (16 * len(self.known)).bit_length()) - 1)
        self.slot = np.full(int(self.bits) + 1, -1, dtype=np.int32)
        ends, at, times = np.unique(self.known & self.bits, return_index=True, return_counts=True)
        self.slot[ends] = np.where(times == 1, at, -2)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place in ``known`` of each word, or its length for other words."""
        found = self.slot[hashes & self.bits]
        several = np.flatnonzero(found == -2)
        found[several] = np.minimum(np.searchsorted(self.known, hashes[several]), len(self.known) - 1)
        return np.where((found >= 0) & (self.known[found] == hashes), found, len(self.known))

    def within(self, places: np.ndarray, min_common: float) -> dict[int, np.ndarray]:
        """The items of which a text with these words has ``min_common`` near each other.

        Per item, whether the stretch to search that begins at each word holds
        so many of the item's words.
        """
        held = np.zeros(len(self.known) + 1, dtype=np.int32)
        held[places] = 1
        out = {}
        for item in self.filled[np.add.reduceat(held[self.word], self.first[self.filled]) >= min_common * self.size].tolist():
            words, times = self.counts[item]
            held[:] = 0
            held[words] = times
            at = np.flatnonzero(held[places])
            at = at[np.argsort(places[at], kind="stable")]
            low, high = _around(0, len(self.words[item]))
            # A word counts once in a stretch: where it stands first, so from after its last place, if that is nearer than the stretch is long.
            again = np.append(False, places[at[1:]] == places[at[:-1]])
            begins = np.maximum(np.where(again, np.append(0, at[:-1] + 1), 0), at - (high - low) + 1)
            n, times = len(places) + 1, held[places[at]]
            common = np.cumsum(np.bincount(begins, times, n) - np.bincount(at + 1, times, n))
            enough = common >= min_common * len(self.words[item])
            if enough.any():
                out[item] = enough
        return out


def _around(begin: int, size: int) -> tuple[int, int]:
    """Where to look for an item of ``size`` words that seems to begin at ``begin``."""
    return begin - size // 4, begin + size + size // 4 + 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", min_cosine: float = 0.75, min_common: float = 0.7, answer_words: int = 4) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, start, end (UTF-8 bytes), similarity (cosine), common (share of words).

    Candidates are passages of eight words near one of an item's in the latent
    space, where the text has ``min_common`` of its words near each other.  Around each, the longest common subsequence must hold
    ``min_common`` of the item's words.  Unless it holds nearly all, or half of the item stands
    there verbatim, it must also hold half of the last ``answer_words`` words,
    where the answer stands; so paraphrases count and shared phrases do not.
    Null or empty texts and items match nothing; repeated rows are all reported.
    """
    space = space or fit_space(docs, text)
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    items = benchmark.where(F.trim(item_text) != "").select(F.col(item_id).cast("long"), item_text)
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == number).collect()  # about ITEMS_AT_ONCE rows
        hits = rows.mapInArrow(_search(spark.sparkContext.broadcast((space, Items.of(part, space))), min_cosine, min_common, answer_words), HIT)
        found = hits if found is None else found.union(hits)
    return found


def _search(shared, min_cosine: float, min_common: float, answer_words: int):
    def verbatim(wanted, near):
        return SequenceMatcher(None, wanted, near, autojunk=False).find_longest_match().size >= max(VERBATIM, len(wanted) / 2)

    def checked(words, text, place, item, begin, items):
        """Where the item lies around a candidate, and the share of its words found there; None if it doesn't."""
        wanted = items.words[item]
        low, high = _around(place - begin, len(wanted))
        low, high = max(int(words.first[text]), low), min(int(words.first[text + 1]), high)
        near = words.hash[low:high].tolist()
        common = common_words(wanted, near) / len(wanted)
        answer = wanted[-answer_words:]
        if common < min_common or common < NEARLY_ALL and 2 * common_words(answer, near) < len(answer) and not verbatim(wanted, near):
            return None
        known = set(wanted)
        inside = [i for i, w in enumerate(near) if w in known]
        return int(words.start[low + inside[0]]), int(words.end[low + inside[-1]]), common

    def search(batches):
        space, items = shared.value
        for piece, texts in slices(batches, "text", 1 << 20):
            words = word_table(texts, WHITE_SPACE_AND_PUNCTUATION)
            if not len(words.hash) or not len(items.owner):
                continue
            starts = _passage_starts(words.first)
            places, edge, best = items.places(words.hash), np.searchsorted(starts, words.first), {}
            for text, (first, last) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
                possible = items.within(places[first:last], min_common) if last > first else {}
                if not possible:  # most texts have too few words of every item
                    continue
                queries, looked = np.flatnonzero(np.isin(items.owner, list(possible))), set()
                wanted = items.vectors[queries].T
                passages = starts[edge[text]:edge[text + 1]]
                vectors = space.vectors(words.hash[first:last], passages - first)
                for at in range(0, len(passages), 128):
                    cosine = vectors[at:at + 128] @ wanted
                    for passage, query in zip(*(x.tolist() for x in np.nonzero(cosine >= min_cosine))):
                        item, place, begin = int(items.owner[queries[query]]), int(passages[at + passage]), int(items.offset[queries[query]])
                        if (text, item) in best or (item, place - begin) in looked:
                            continue
                        low = _around(place - begin, len(items.words[item]))[0] - first
                        if not possible[item][min(max(0, low), last - first)]:  # no order of words could do
                            continue
                        looked.add((item, place - begin))
                        if hit := checked(words, text, place, item, begin, items):
                            best[text, item] = (*hit[:2], float(cosine[passage, query]), hit[2])
            if best:
                ids = piece.column("doc_id").to_pylist()
                columns = zip(*[(ids[text], items.ids[item], *hit) for (text, item), hit in best.items()])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64()))],
                                                 ["doc_id", "item_id", "start", "end", "similarity", "common"])

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows with a null id stay."""
    leaks = find_leaks(docs, benchmark, doc_id=doc_id, text=text, **options).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[doc_id].cast("long") == F.col("_leak"), "left_anti")
