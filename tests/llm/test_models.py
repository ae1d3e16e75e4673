"""Encoding, quality, decontamination and sharding on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitlane.llm import byte_bpe, quality
from pitlane.llm.decontamination import TERMS, Items, LatentSpace, common_words, drop_leaks, find_leaks
from pitlane.llm.jobs import document_shards
from pitlane.llm.sharding import balanced_shards, copy_links
from pitlane.llm.words import WHITE_SPACE_AND_PUNCTUATION, word_table

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
MODEL = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
WORDS = byte_bpe.Vocabulary(RANKS)
ENCODER = byte_bpe.TextEncoder(RANKS, capacity=50)


def prose(rng, n):
    return " ".join(f"{rng.choice('bcdfghklmnprst')}{rng.choice('aeiou')}{rng.choice('bcdfghklmnprst')}{rng.choice('aeiou')}" for _ in range(n))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab  '\n\t \x1csé漢1½!<|"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_encoding_equals_the_reference_encoder(text):
    assert ENCODER.encode(text).tolist() == MODEL.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.text("abthe n", max_size=80), st.text("abthe n", max_size=9), st.data())
def test_prefix_table_survives_appends_and_edits(text, more, data):
    whole = byte_bpe.PrefixEncoding(WORDS, text.encode())
    whole.append(more.encode())
    assert whole.last == byte_bpe.PrefixEncoding(WORDS, (text + more).encode()).last
    start = data.draw(st.integers(0, len(text)))
    end = data.draw(st.integers(start, len(text)))
    whole.replace(start, end, more.encode())
    edited = (text[:start] + more + text[end:] + more).encode()
    assert whole.data == edited and whole.last == byte_bpe.PrefixEncoding(WORDS, edited).last


def test_long_edit_reuses_what_follows():
    text = ("the cat sat on the mat " * 40).encode()
    whole = byte_bpe.PrefixEncoding(WORDS, text)
    whole.replace(100, 103, b"dogs")
    assert whole.last == byte_bpe.PrefixEncoding(WORDS, text[:100] + b"dogs" + text[103:]).last


def test_a_new_piece_asks_only_for_prefixes_it_rests_on():
    table, piece = byte_bpe.PieceTable(WORDS), b" internationalisationally"
    assert np.frombuffer(table[piece], dtype="<i4").tolist() == MODEL.encode_ordinary(piece.decode())
    assert len(table) < len(piece) // 2


def test_encode_and_decode_tables(spark):
    rows = [(1, "Hello  world\n", 1), (2, None, 1), (3, "", 1), (None, "é" * 30_000, 1), (1, "Hello  world\n", 1), (4, " <|endoftext|> ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, r.token_ids, bytes(r.content)) for r in found) == sorted((i or 0, MODEL.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted(found, key=str) == sorted(byte_bpe.round_trip(docs, RANKS).collect(), key=str)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), RANKS), RANKS).count() == 0


def test_quality_is_learnt_from_documents_not_held_out(spark):
    rng = random.Random(1)
    texts = [(i, prose(rng, rng.randint(20, 300)) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, rng.randint(20, 300)).split())) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (None, "x"), (5, texts[5][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("text")).alias("score")).collect()
    judged = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.held_out and r.doc_id < 300]
    assert len(found) == 304 and len(judged) > 60 and np.mean(judged) > 0.97 and all(0 <= r.score <= 1 for r in found)
    none = quality.train(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.score(none, docs.text)).collect()} == {0.5} and quality.keep_good(docs, none).columns == docs.columns


def test_attention_gradients():
    rng = np.random.default_rng(2)
    x, first = quality.passages([b"Some words here. " * 40, b"MORE!! " * 100, b""])
    y = np.array([1.0, 0, 1])
    model = quality.AttentionModel(*[rng.normal(size=s) / 4 for s in ((quality.FEATURES + 1, 5), (5, 5), (5, 5), 5, 6)])

    def loss():
        p = model._forward(x, first)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for weights, gradient in zip((model.encoder, model.content, model.gate, model.attention, model.output), model._gradients(x, first, y)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 1e-4
        up = loss()
        weights[at] -= 2e-4
        assert gradient[at] == pytest.approx((up - loss()) / 2e-4, rel=0.02)
        weights[at] += 1e-4


def test_common_words():
    assert common_words([1, 2, 3, 4, 2], [9, 2, 4, 2, 1]) == 3 and common_words([1], []) == 0


def test_leaks_are_found_and_shared_phrases_are_not(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, n)) for i, n in enumerate((10, 14, 30, 60))] + [(8, None), (9, " ")]
    docs, held = [], set()
    for i in range(60):
        text = prose(rng, 150)
        if i % 4 == 0:
            item, words = items[i // 4 % 4][0], items[i // 4 % 4][1].upper().split()
            if len(words) >= 30:
                words[5], words[15:17] = "changed", ["swapped"]
            text = f"{text[:300 + i]} {' '.join(words)}, {text[300 + i:]}"
            held.add((i, item))
        elif i % 4 == 1:
            text = f"{text} {' '.join(items[3][1].split()[20:30])} {text}"
        docs.append((i, text, i))
    docs = spark.createDataFrame([*docs, (70, None, 1), (71, "", 1), (None, "some text", 1)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == held
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 63 - len(held)
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_with_a_reworded_or_missing_opening_are_found(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, 60)) for i in range(8)]
    docs = [(i, f"{prose(rng, 90 + i)} {prose(rng, 15 * (i % 2))} {' '.join(text.split()[15:])} {prose(rng, 90)}") for i, text in items]
    docs = spark.createDataFrame([*docs, *[(i, prose(rng, 200)) for i in range(20, 40)]], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(8)}


def test_nearly_whole_and_verbatim_items_are_found_without_their_answer(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 60)) for i in range(4)]
    words = [text.split() for _, text in items]
    loose = [w if k % 5 else "other" for k, w in enumerate(words[3][:56])]  # every fifth word and the answer differ
    parts = [words[0][:57], words[1][:45], words[2][:40], loose]
    docs = spark.createDataFrame([(i, f"{prose(rng, 90 + i)} {' '.join(part)} {prose(rng, 90)}") for i, part in enumerate(parts)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}


def test_only_texts_with_an_items_words_near_each_other_are_searched():
    item = [f"word{i}" for i in range(20)]
    items = Items.of([(7, " ".join(item)), (8, "")], LatentSpace(np.ones((TERMS, 2), dtype=np.float32)))

    def within(words):
        return items.within(items.places(word_table([" ".join(words).encode()], WHITE_SPACE_AND_PUNCTUATION).hash), 0.7)

    scattered = [w for word in item for w in [word, *["other"] * 9]]
    assert within(scattered) == within(["word1", "word2"] * 30) == within(["other"]) == {}
    found = within(["other"] * 50 + item[:14] + ["other"] * 50)
    assert list(found) == [0] and np.flatnonzero(found[0]).tolist() == list(range(50 + 14 - 31, 51))


def test_an_item_is_found_after_a_text_that_ends_with_its_opening(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, 60)) for i in range(20)]
    docs = []
    for i, text in items:
        words = text.split()
        docs += [(2 * i, f"{prose(rng, 80)} {' '.join(words[:8])}"), (2 * i + 1, f"{' '.join(words[8:])} {prose(rng, 84)}")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), min_cosine=0.95).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2 * i + 1, i) for i in range(20)}


def test_shards_are_even_and_keep_copies_together(spark):
    groups = [*range(100), *[200] * 150, *[201] * 12, *[202] * 9, *[203] * 20]
    rows = spark.createDataFrame([(i, str(g)) for i, g in enumerate(groups)] + [(None, "x"), (3, "3")], "id long, digest string")
    found = balanced_shards(rows, copy_links(rows, "digest", 9), 8).collect()
    count = Counter(r.shard for r in found)
    assert len(found) == len(groups) + 2 and set(count) == set(range(8)) and max(count.values()) - min(count.values()) <= 1
    slots, of = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        of[r.digest].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    links = copy_links(rows, "digest", 9).collect()
    shard = {r.id: r.shard for r in found}
    assert len(links) > 160 and sum(shard[r.a] != shard[r.b] for r in links) < 0.3 * len(links)
    assert balanced_shards(rows.limit(0), copy_links(rows.limit(0), "digest", 1), 8).count() == 0


def test_groups_that_fit_into_a_shard_stay_whole(spark, scratch):
    texts = [*[f"text {i}" for i in range(900)], *["same"] * 100]
    spark.createDataFrame([(i * 7919 % 1000, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = document_shards(spark, scratch).collect()
    shards = Counter(r.shard for r in found if r.size == 5)
    assert len(found) == 1000 and len(shards) == 1, shards


def test_pairs_of_small_tables_are_linked(spark, scratch):
    spark.createDataFrame([(i, f"text {i // 2}") for i in range(40)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    shards = defaultdict(set)
    for r in document_shards(spark, scratch).collect():
        shards[r.text_crc32].add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) >= 16  # a shard of five rows holds two pairs


def test_only_groups_without_room_are_divided(spark):
    rng = random.Random(8)
    groups = [g for g in range(300) for _ in range(rng.choice([1, 1, 2, 3, 5, 40 if g % 50 == 0 else 4]))] + [-1] * 180 + [*range(1000, 1900)]
    rng.shuffle(groups)
    rows = spark.createDataFrame([(i, g, "x", 1) for i, g in enumerate(groups)], "id long, digest long, near string, position int")
    found = balanced_shards(rows, copy_links(rows, "digest", 60, len(groups) // 8), 8)
    assert found.columns == [*rows.columns, "shard", "slot"]
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found.collect():
        shards[r.digest].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) - len(groups) // 8 for s in slots.values()} <= {0, 1}


def test_leaks_with_every_nth_word_replaced_are_found_at_default_settings(spark):
    rng = random.Random(4)

    def words(mark, n):  # made-up words
        return [f"{mark}{rng.randrange(5000)}" for _ in range(n)]

    items = [(i, words("w", 60)) for i in range(40)]
    docs = [(100 * n + i, " ".join(words("f", rng.randint(20, 40)) + [words("z", 1)[0] if k % n == 0 else w for k, w in enumerate(item, 1)] + words("f", 30)))
            for n in (5, 6, 7, 8) for i, item in items]
    benchmark = [(-1, "???"), (-2, None), (-3, "Paris"), *[(i, " ".join(item)) for i, item in items]]
    found = find_leaks(spark.createDataFrame([*docs, (1, "paris"), (2, "!!!")], "doc_id long, text string"),
                                       spark.createDataFrame(benchmark, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert (1, -3) in pairs
    assert pairs - {(1, -3)} <= {(100 * n + i, i) for n in (5, 6, 7, 8) for i, _ in items}
    for n in (5, 6, 7, 8):
        assert sum((100 * n + i, i) in pairs for i, _ in items) >= 36
