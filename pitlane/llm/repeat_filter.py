"""A two-layer Bloom filter that tells which keys possibly occur more than once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 64
#: No filter grows beyond this many bits (32 MB), which bounds what is collected and broadcast.
MAX_BITS = 1 << 28
_FLUSH = 1 << 20


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two places per key."""
    keys = keys.view(np.uint64)
    second = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return np.stack([keys % np.uint64(bits), second % np.uint64(bits)]).astype(np.int64)


def repeat_filter(keys: DataFrame, key: str, max_bits: int = MAX_BITS):
    """A column function: true for every key that occurs at least twice in ``keys``, and for few others.

    Each task sends only the places its keys set; a first layer of bits marks
    places that were set, a second layer those set again.  A repeated key has
    both its places in the second layer, so none is missed at any size;
    beyond ``max_bits`` / 16 keys, more keys without a copy are let through.
    """
    spark = keys.sparkSession
    bits = min(max_bits, max(1 << 16, 1 << int(16 * keys.count()).bit_length()))
    width = bits // SEGMENTS

    def places(batches):
        held, n = [], 0

        def flush():
            every = np.sort(np.concatenate(held))
            cuts = np.searchsorted(every, np.arange(SEGMENTS + 1) * width)
            rows = [(s, (every[a:b] - s * width).astype(np.uint32).tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["segment", "places"])

        for batch in batches:
            if batch.num_rows:
                held.append(_places(np.asarray(batch.column(0)), bits).ravel())
                n += batch.num_rows
            if n >= _FLUSH:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def layers(batches):
        seen, again = {}, {}
        for batch in batches:
            for segment, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                once = seen.setdefault(segment, np.zeros(width, dtype=bool))
                twice = again.setdefault(segment, np.zeros(width, dtype=bool))
                at, count = np.unique(np.frombuffer(found, dtype=np.uint32), return_counts=True)
                twice[at[(count > 1) | once[at]]] = True
                once[at] = True
        for segment, twice in again.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "places"])

    schema = "segment int, places binary"
    table = np.zeros(bits // 8, dtype=np.uint8)
    found = keys.select(F.col(key).cast("long").alias("key")).where("key IS NOT NULL").mapInArrow(places, schema)
    for row in found.repartition(SEGMENTS, "segment").mapInArrow(layers, schema).toLocalIterator():
        table[row.segment * width // 8:(row.segment + 1) * width // 8] = np.frombuffer(row.places, dtype=np.uint8)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def possibly_repeated(column):
        at = _places(column.to_numpy(), bits)
        return type(column)(((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))

    return possibly_repeated
