"""Byte-level BPE by halves: parts of a text are encoded apart and joined by re-encoding a window around each border.

A row of tokens is what BPE makes of its bytes exactly if that holds for every
two neighbours.  So two encoded halves join by encoding some bytes around
their border anew: once the first token of that window is one that the left
half has there, and the last token one that the right half has, everything
outside the window stands.  Otherwise the window grows.  Texts are cut into
small leaves within a task; texts longer than a part are dealt to many tasks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.storage import written
from pitlane.llm.words import slices

#: How byte-level BPE cuts texts before joining bytes: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")

LEAF_BYTES = 4096
PART_BYTES = 1 << 16


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1 signs themselves, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The tokens of a byte-level BPE file in JSON: bytes by id, ids by bytes, and the ids of special tokens by their text."""

    def __init__(self, path: str, special_tokens: bool = True):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        signs = byte_of_sign()
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        model = content["model"]
        self.ids = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("the ids of merged tokens must rise in the order of the merges")
        self.special = added if special_tokens else {}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: token.encode() for token, i in added.items()}


class TreeEncoder:
    """Encodes texts by halves; ``leaf_bytes`` is the most that is encoded at once."""

    def __init__(self, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES):
        self.bytes, self.leaf_bytes = vocabulary.bytes, leaf_bytes
        self.special = {text.encode(): i for text, i in vocabulary.special.items()}
        self._hard = set(self.special.values())
        self._specials = re.compile(b"(" + b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + b")") if self.special else None
        self._leaf = tiktoken.Encoding("leaf", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={}).encode_ordinary

    def parts(self, data: bytes, most: int) -> Iterable[bytes]:
        """``data`` cut into parts of at most ``most`` bytes between characters; special tokens are parts of their own."""
        for piece in self._specials.split(data) if self._specials else [data]:
            at = 0
            while at < len(piece):
                end = at + most
                while at + 1 < end < len(piece) and piece[end] & 0xC0 == 0x80:
                    end -= 1
                if piece in self.special:
                    end = len(piece)
                elif end == at + 1:  # a part holds one character at least
                    while end < len(piece) and piece[end] & 0xC0 == 0x80:
                        end += 1
                yield piece[at:end]
                at = end

    def encode(self, data: bytes) -> list[int]:
        """The token ids of a text in UTF-8."""
        if len(data) <= self.leaf_bytes and not (self._specials and self._specials.search(data)):
            return self._leaf(data.decode())
        return self.joined([[self.special[p]] if p in self.special else self._leaf(p.decode()) for p in self.parts(data, self.leaf_bytes)])

    def joined(self, nodes: list[list[int]]) -> list[int]:
        """The encoding of the texts of ``nodes`` put together, each given by its own encoding; special tokens are nodes of their own."""
        out = []
        for special, run in groupby(filter(None, nodes), key=lambda ids: ids[0] in self._hard):
            level = list(run)
            while not special and len(level) > 1:
                pairs = [self.join(*level[i:i + 2]) for i in range(0, len(level) - 1, 2)]
                level = pairs + level[len(level) - len(level) % 2:]
            out += chain.from_iterable(level)
        return out

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts from their own encodings."""
        ids, border = left + right, len(left)
        before, after = 2, 2
        while True:
            start, stop = self._place(ids, border - before, -1), self._place(ids, border + after, 1)
            window = self._leaf(self._text(ids[start:stop]).decode())
            left_agrees = start == 0 or window[0] == ids[start]
            right_agrees = stop == len(ids) or window[-1] == ids[stop - 1]
            if left_agrees and right_agrees:
                return ids[:start] + window + ids[stop:]
            before, after = before * (1 if left_agrees else 2), after * (1 if right_agrees else 2)

    def _text(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])

    def _place(self, ids: list[int], at: int, step: int) -> int:
        """The first place from ``at`` on where a window may begin or end: the split pattern treats both sides as it would without the cut."""
        while 0 < at < len(ids) and not self._divides(self._text(ids[max(at - 4, 0):at])[-3:], self._text(ids[at:at + 4])[:3]):
            at += step
        return min(max(at, 0), len(ids))

    @staticmethod
    def _divides(before: bytes, after: bytes) -> bool:
        """Whether a cut lies between two characters, and neither inside a contraction nor before one that may belong to a run of signs."""
        if after[0] & 0xC0 == 0x80:
            return False
        return not any(found.end() > len(before) and (found.start() < len(before) or not before[-1:].isalnum())
                       for found in _CONTRACTION.finditer(before + after))


_encoders: dict[tuple, TreeEncoder] = {}


def _encoder(shared) -> TreeEncoder:
    """A worker's encoder, kept from task to task."""
    key = (len(shared.value.ids), tuple(shared.value.special), hash(frozenset(shared.value.ids.items())))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TreeEncoder(shared.value)
    return _encoders[key]


def id_lists(ids: list[list[int]]) -> pa.ListArray:
    """Lists of ids as an Arrow array."""
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    values = np.fromiter((token for row in ids for token in row), dtype=np.int32, count=int(offsets[-1]))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id``, ``token_ids`` of every row's whole text.

    Special tokens of the vocabulary that stand in a text become their ids.
    Texts over ``part_bytes`` are dealt to tasks in parts, whose encodings
    then meet in one task per text.  A null or empty text has no tokens;
    repeated rows and null ids are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > part_bytes

    def whole(batches):
        encoder = _encoder(shared)
        for piece, texts in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), id_lists([encoder.encode(t) for t in texts])], ["doc_id", "token_ids"])

    def cut(batches):
        encoder = _encoder(shared)
        for piece, texts in slices(batches, "text"):
            for row, doc, data in zip(piece.column("row").to_pylist(), piece.column("doc_id").to_pylist(), texts):
                for at, part in enumerate(encoder.parts(data, part_bytes)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "doc_id": pa.array([doc], pa.int64()), "at": pa.array([at], pa.int32()), "part": [part.decode()]})

    def parts_encoded(batches):
        encoder = _encoder(shared)
        for piece, texts in slices(batches, "part"):
            yield pa.RecordBatch.from_arrays([*map(piece.column, ("row", "doc_id", "at")), id_lists([encoder.encode(t) for t in texts])], ["row", "doc_id", "at", "ids"])

    def joined(batches):
        encoder = _encoder(shared)
        for batch in batches:
            for doc, parts in zip(batch.column("doc_id"), batch.column("parts")):
                ids = encoder.joined([part["ids"] for part in parts.as_py()])
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], pa.int64()), id_lists([ids])], ["doc_id", "token_ids"])

    numbered = written(rows.where(long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = numbered.mapInArrow(cut, "row long, doc_id long, at int, part string").repartition("row", "at")
    found = parts.mapInArrow(parts_encoded, "row long, doc_id long, at int, ids array<int>")
    together = found.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("parts"))
    schema = "doc_id long, token_ids array<int>"
    return rows.where(~long).mapInArrow(whole, schema).unionByName(together.select("doc_id", "parts").mapInArrow(joined, schema))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with ``content``: the text of each row's tokens, special ones included (null ids: empty).

    Bytes that form no character become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        token = shared.value.bytes
        for batch in batches:
            ids = batch.column("token_ids")
            texts = [b"".join(map(token.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else ())).decode(errors="replace") for row in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "token_ids", "content"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, content string")


def digests(decoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (as little-endian 32-bit integers) and of the decoded text."""
    def run(batches):
        for batch in batches:
            ids = [row.values.to_numpy(zero_copy_only=False).astype("<u4") for row in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                                              pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in batch.column("content")])],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
