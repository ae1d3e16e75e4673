"""Byte-level BPE by dynamic programming over prefixes, with exact appends and local re-encoding."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pitlane.llm.words import slices

#: How texts are cut before encoding: contractions, letters, digits and other signs with one space before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ADJACENT_SPACE = re.compile(r"\s\s")


_NEVER = 1 << 60


class Vocabulary:
    """Tokens and ranks: neighbours join when what they make is a token, the lowest rank first, then the leftmost."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self._edge = lru_cache(30_000)(self._edge)

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that join last when ``token`` is made."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], _NEVER))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What lies at one edge of ``token`` while it is made, from a single byte on, with the rank that ends each."""
        steps, until = [], _NEVER
        while True:
            steps.append((token, until))
            if len(token) == 1:
                return steps[::-1]
            until, token = self.ranks[token], self._halves(token)[side]

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right`` side by side stay two tokens: at no time does a join across their border come first."""
        before, after = iter(self._edge(left, 1)), iter(self._edge(right, 0))
        (x, x_until), (y, y_until) = next(before), next(after)
        while True:
            across = self.ranks.get(x + y, _NEVER)
            if across < x_until and across <= y_until and across < _NEVER:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                x, x_until = next(before)
            else:
                y, y_until = next(after)


class PrefixEncoding:
    """The encoding of one byte string, kept as the length of the last token of each of its prefixes.

    Of the tokens that end a prefix exactly one may follow the last token of
    what precedes it, so the table extends byte by byte: appending keeps
    all earlier entries, and an edit only redoes entries near it.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [0]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def _last_token(self, end: int) -> int:
        ranks, data, last, follows = self.vocabulary.ranks, self.data, self.last, self.vocabulary.follows
        for start in range(max(0, end - self.vocabulary.longest), end):
            token = data[start:end]
            if token in ranks and (not start or follows(data[start - last[start]:start], token)):
                return end - start
        raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of bytes start..end-1; entries after the edit are reused once they agree again."""
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start + 1]
        agreed = 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(at))
            agreed = agreed + 1 if at > start + len(data) and self.last[at] == old[at - shift] else 0
            if agreed >= 2 * self.vocabulary.longest:
                self.last += old[at + 1 - shift:]
                break

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            start = end - self.last[end]
            out.append(self.vocabulary.ranks[self.data[start:end]])
            end = start
        return out[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary at ``path``: a line per token with its bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def make_room(table: dict, capacity: int) -> None:
    """Drop the older half of a full table; what is still in use comes back at its next use."""
    if len(table) >= capacity:
        for key in list(islice(table, capacity // 2)):
            del table[key]


class PieceTable(dict):
    """Token ids, as packed 32-bit integers, of pieces and of the prefixes that their encoding rests on.

    The last token of a piece is the one that may follow the encoding of what
    precedes it, so a new piece asks only for the prefixes where such a token
    could start, and known ones are not worked out again.  ``sizes`` holds the
    lengths of the tokens for each ending of three bytes, the longest first.
    """

    def __init__(self, vocabulary: Vocabulary, capacity: int = 200_000):
        super().__init__()
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in vocabulary.ranks.items()}
        self.tokens = {packed: token for token, packed in self.ids.items()}
        self.vocabulary, self.capacity, self.joins = vocabulary, capacity, {}
        self.limit = min(4 * vocabulary.longest, 500)  # longer pieces would fill the table and nest too deeply
        sizes: dict[bytes, set[int]] = {}
        for token in vocabulary.ranks:
            sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        self.sizes = {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}

    def __missing__(self, piece: bytes) -> bytes:
        if len(piece) > self.limit:
            return np.array(PrefixEncoding(self.vocabulary, piece).tokens(), dtype="<i4").tobytes()
        found = self.ids.get(piece) if piece else b""
        if found is None:
            found = self._extended(piece)
        make_room(self, self.capacity)
        self[piece] = found
        return found

    def _extended(self, piece: bytes) -> bytes:
        """The ids of a prefix of ``piece`` and of the token that follows it."""
        ids, joins, end = self.ids, self.joins, len(piece)
        for size in self.sizes.get(piece[-3:], (2, 1)):
            packed = ids.get(piece[end - size:]) if size < end else None
            if packed is not None:
                before = self[piece[:end - size]]
                pair = before[-4:] + packed
                if joins[pair] if pair in joins else self._joins(pair):
                    return before + packed
        raise ValueError("the vocabulary lacks a single byte")

    def _joins(self, pair: bytes) -> bool:
        make_room(self.joins, 2 * self.capacity)
        found = self.joins[pair] = self.vocabulary.follows(self.tokens[pair[:4]], self.tokens[pair[4:]])
        return found


class TextEncoder(dict):
    """Encodes whole texts; as a mapping, the packed ids of a word with one space before it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, capacity: int = 120_000):
        super().__init__()
        self.table, self.find, self.capacity = PieceTable(Vocabulary(ranks)), regex.compile(pattern).findall, capacity

    def _packed(self, text: str) -> bytes:
        return b"".join([self.table[piece.encode()] for piece in self.find(text)])

    def __missing__(self, word: str) -> bytes:
        found = self.table[b" " + word.encode()] if word.isalpha() else self._packed(" " + word)  # letters are one piece
        if len(word) < 40:
            make_room(self, self.capacity)
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``.

        A single space between two visible signs always starts a piece, so
        words can be looked up one by one; a text with longer runs of white
        space is cut by the pattern as a whole.
        """
        if _ADJACENT_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
            packed = self._packed(text)
        else:
            first, *rest = text.split(" ")
            packed = self._packed(first) + b"".join(map(self.__getitem__, rest))
        return np.frombuffer(packed, dtype="<i4")


def _encoding(shared, pattern: str):
    def run(batches):
        encoder = TextEncoder(shared.value, pattern)  # its tables end with the task, so idle workers hold no memory
        for piece, texts in slices(batches, "text"):
            ids = [encoder.encode(t.decode()) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "token_ids"])

    return run


def _decoding(shared):
    def run(batches):
        pieces = [None] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            pieces[rank] = token
        pieces = pa.array(pieces, pa.large_binary())
        for batch in batches:
            ids = batch.column("token_ids")
            bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)), dtype=np.int64)])
            found = pieces.take(ids.flatten())
            ends = np.frombuffer(found.buffers()[1], dtype=np.int64, count=len(found) + 1) if len(found) else np.zeros(1, dtype=np.int64)
            data = found.buffers()[2] or pa.py_buffer(b"")
            content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends[bounds].tobytes()), data])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, content.cast(pa.binary())], ["doc_id", "token_ids", "content"])

    return run


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))


def encode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``token_ids`` of every row's whole text.

    Each match of ``pattern`` is encoded by itself and nothing is taken as a
    special token.  A null or empty text has no tokens; repeated rows and null
    ids are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return _texts(docs, doc_id, text).mapInArrow(_encoding(shared, pattern), "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with ``content``: the bytes of each row's tokens (null ids: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "token_ids").mapInArrow(_decoding(shared), "doc_id long, token_ids array<int>, content binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """:func:`encode`, then :func:`decode`, in one Python worker per task, which halves the workers that hold encoder tables."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encoding, decoding = _encoding(shared, pattern), _decoding(shared)
    return _texts(docs, doc_id, text).mapInArrow(lambda batches: decoding(encoding(batches)), "doc_id long, token_ids array<int>, content binary")
