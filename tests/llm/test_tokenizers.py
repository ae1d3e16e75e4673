"""Encoding by halves and aligning two tokenizers, against the tokenizers' own libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from struct import pack

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitlane.llm import alignment, jobs, tree_bpe

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

#: Made-up scraps that the split pattern treats in different ways, alone and side by side.
SCRAPS = ["a", "the", "'s", "'re", "'", "r", "e", "ll", " ", "  ", "\n", "\t", "1", "23", "!", "''", "é", "漢字", "　", "<|endoftext|>", "<|endof", "text|>",
          "    ", "==", "'t", "'v", "ve", "\U0001F600", "▁", " ", "\x00"]


def random_texts(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(rng.sample(SCRAPS, rng.randint(1, 6)), k=rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return tree_bpe.Vocabulary(BYTE_BPE)


@pytest.mark.parametrize("leaf_bytes", [1, 5, 16])
def test_halves_join_to_what_the_library_encodes(vocabulary, leaf_bytes):
    encoder, library = tree_bpe.TreeEncoder(vocabulary, leaf_bytes), Tokenizer.from_file(BYTE_BPE)
    for text in random_texts(1500):
        assert encoder.encode(text.encode()) == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 100_000 + "y", "'s" * 50_000, "漢字" * 20_000])
def test_long_unsplit_text(vocabulary, text):
    assert tree_bpe.TreeEncoder(vocabulary).encode(text.encode()) == Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids


def test_encode_and_decode_rows(spark, vocabulary):
    texts = [None, "", *random_texts(40), "word " * 900 + "<|endoftext|>" + "x" * 700, "same", "same"]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = tree_bpe.decode(tree_bpe.encode(docs, vocabulary, part_bytes=50), vocabulary).collect()  # most texts are dealt in parts
    library = Tokenizer.from_file(BYTE_BPE)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    assert {r.doc_id: r.token_ids for r in found} == expected and len(found) == len(rows)
    assert all(r.content == (texts[r.doc_id or 0] or "") for r in found)


def test_rejoined_encodings_returns_digests(spark, scratch):
    texts = [None, "", "two words", "<|endoftext|>"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(BYTE_BPE)
    for r in jobs.rejoined_encodings(spark, scratch).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        packed = b"".join(pack("<I", i) for i in ids)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Tokens, groups and links of every text, byte by byte, then the weight of its links."""
    library, processor = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    signs, pieces = tree_bpe.byte_of_sign(), alignment.piece_bytes(processor)
    found = []
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False) if text else None
        b = processor.encode(text) if text else []
        if not text or b"".join(pieces[i] for i in b) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        spans = []
        for contents in ([bytes(signs[c] for c in t) for t in a.tokens], [pieces[i] for i in b]):
            at, side = 0, []
            for content in contents:
                side.append((at, at + len(content)))
                at += len(content)
            spans.append(side)
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [(",".join(str(i) for i, (s, e) in zip(a.ids, spans[0]) if low <= s and e <= high)) + "|"
                  + ",".join(str(i) for i, (s, e) in zip(b, spans[1]) if low <= s and e <= high) for low, high in zip([0, *common], common)]
        links = [(x, y) for x, (s, e) in zip(a.ids, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        found.append((a.ids, b, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for a, b, groups, links in found]


@pytest.mark.parametrize("most_broadcast", [1_000_000, 20, 0])
def test_alignment_matches_plain_python(spark, most_broadcast, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", 100)
    texts = [None, "", *random_texts(120, seed=3), "the same words", "the same words", "Größe und Maß der Dinge " * 40]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    with open(PIECES, "rb") as file:
        found = alignment.align(docs, tree_bpe.Vocabulary(BYTE_BPE, special_tokens=False), file.read(), most_broadcast=most_broadcast).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain_alignment(texts)


def test_aligned_tokenizations_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.aligned_tokenizations(spark, scratch)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] and found.count() == 0
