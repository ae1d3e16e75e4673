"""Exact and near duplicates against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from pitlane.llm.components import connected_components
from pitlane.llm.exact_dedup import copy_groups, drop_copies
from pitlane.llm.repeat_filter import repeat_filter
from pitlane.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, digest string, component_id int"
ODD = [(1, "a b", "x", 1), (2, "ab ", "x", 2), (3, None, None, None), (4, "", "y", 4), (5, " \n", "y", 5), (None, "ab", "z", 6),
       (7, "word " * 50_000, "z", 7), (7, "word " * 50_000, "z", 7), (8, "é b", "z", 7)]


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_copy_groups_match_brute_force(spark):
    found = {(r.doc_id, r.text_sha256): r for r in copy_groups(spark.createDataFrame(ODD, SCHEMA)).collect()}
    groups = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    for bare, members in groups.items():
        digest = hashlib.sha256(bare.encode()).hexdigest()
        for member in members:
            row = found[member[3], digest]
            assert (row.keep_id, row.group_size, row.kept) == (min(members)[3], len(members), member[3] == min(members)[3])


def test_drop_copies_keeps_columns_and_one_row_a_group(spark):
    kept = drop_copies(spark.createDataFrame(ODD, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 7, 8]


def test_repeat_filter_misses_no_repeat_even_when_full(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id % 15000) k")
    for bits in (1 << 16, 1 << 28):
        passed = keys.where(repeat_filter(keys, "k", bits)("k"))
        assert passed.groupBy("k").count().where("count > 1").count() == 5_000
    assert passed.count() < 11_000


def test_fingerprint_matches_plain_definition():
    for text in ("", "One two", "the cat SAT on the mat the cat\x0bsat on the mat É", "x " * 40_000):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        values = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


@pytest.mark.parametrize("limit", [1 << 14, 64])
def test_trie_join_connects_exactly_the_near_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr("pitlane.llm.simhash.NODE_LIMIT", limit)
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(12):
            flips = rng.sample(range(64), rng.randint(0, 5))
            values.add(base ^ sum(1 << f for f in flips))
    hot = rng.getrandbits(64)
    values |= {hot ^ rng.getrandbits(9) for _ in range(400)}
    values = sorted(np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist())
    near = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {(r.a, r.b) for r in links.collect()}
    assert roots(found, values) == roots(near, values)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: v for k, v in roots(edges, {n for e in edges for n in e}).items() if k != 200}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [*ODD, (20, text, "", 1), (21, text + " more", "", 1), (22, text.upper(), "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    component = {r.doc_id: r.component_id for r in found}
    assert component[20] == component[21] == component[22] == 20 and component[4] == component[5] == component[3] == 3
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {3, 20} <= {r.doc_id for r in kept.collect()} and not {4, 5, 21, 22} & {r.doc_id for r in kept.collect()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (copy_groups, drop_copies, near_duplicates, drop_near_duplicates)] == [0, 0, 0, 0]
