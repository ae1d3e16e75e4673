"""Repeated passages and lines on texts made up for the tests, against brute force."""

from __future__ import annotations

import random

import numpy as np

from pitlane.llm.line_dedup import remove_repeated_lines, word_distance
from pitlane.llm.substring_dedup import remove_repeated_passages
from pitlane.llm.words import RunHashes, word_table

SCHEMA = "doc_id long, text string, digest string, start int"


def prose(rng, n):
    return " ".join(f"{rng.choice('bcdfghklmnprst')}{rng.choice('aeiou')}{rng.randint(0, 400)}" for _ in range(n))


def test_word_table_and_run_hashes():
    texts = ["Ab cd\n ef".encode(), b"", b"  ", "é ab CD ef".encode(), b"x" * 1_200_000 + b" ab"]
    words = word_table(texts)
    found = [[texts[t][a:b] for a, b in zip(words.start[i:j], words.end[i:j])] for t, (i, j) in enumerate(zip(words.first, words.first[1:]))]
    assert found[:4] == [t.split() for t in texts[:4]]
    assert words.hash[0] == words.hash[4] and words.hash[1] == words.hash[5] and len(set(words.line[:3])) == 2
    runs = RunHashes(words.hash)
    at = np.array
    assert runs.run(at([0]), at([3])) == runs.run(at([4]), at([7])) != runs.run(at([3]), at([6]))
    assert runs.without(at([3]), at([7]), at([3])) == runs.run(at([0]), at([3]))


def test_passages_pasted_mid_line_are_cut_once(spark):
    rng = random.Random(3)
    shared = prose(rng, 70)
    texts = {i: prose(rng, 80) for i in range(12)}
    for i in (2, 5, 9):
        texts[i] = texts[i][:200].rsplit(" ", 1)[0] + " " + shared + " " + texts[i][200:]
    rows = [(i, t, "x", i) for i, t in texts.items()] + [(None, None, None, None), (20, "", "", 1), (21, texts[7], "", 1), (5, texts[5], "x", 5)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "digest", "start", "removed"]
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        original = texts.get(r.doc_id, texts[7] if r.doc_id == 21 else None)
        if r.doc_id in (5, 9):
            lost = sum(s.end - s.start for s in r.removed)
            assert 0.6 * len(shared) < lost <= len(shared) + 1 and len(r.text) == len(original) - lost
            assert all(original[s.start:s.end].strip() in shared for s in r.removed)
        elif r.doc_id == 21:
            assert r.text == ""
        elif original:
            assert (r.text, r.removed) == (original, [])


def test_short_passages_pasted_mid_line_are_cut_whole(spark):
    rng = random.Random(11)
    passages = [prose(rng, 51) for _ in range(60)]
    rows = [(k * 100 + i, f"{prose(rng, 30 + i)} {p} {prose(rng, 30)}", "", 0) for k in (0, 1) for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, passage in enumerate(passages):
        assert found[i].text == rows[i][1] and found[100 + i].text == rows[60 + i][1].replace(passage + " ", "")


def test_repetitive_passages_pasted_mid_line_are_cut_from_later_documents(spark):
    rng = random.Random(5)
    shared = [" ".join(["again"] * 200), " ".join(["one two three"] * 70), " ".join(["la", "li"] * 15), prose(rng, 20) + " no" * 40 + " " + prose(rng, 20)]
    rows = [(k * 10 + i, f"{prose(rng, 40)} {p} {prose(rng, 40)}", "", 0) for k in (0, 1) for i, p in enumerate(shared)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, passage in enumerate(shared):
        assert found[i].text == rows[i][1] and found[10 + i].text == rows[len(shared) + i][1].replace(passage + " ", "")


def test_passages_extend_over_any_number_of_words(spark):
    table = word_table([" ".join(f"w{i}" for i in range(5000)).encode()])
    words = [f"w{i}" for i in np.argsort(table.hash)]  # ever greater hashes: no border within
    rng = random.Random(6)
    tail = prose(rng, 60)
    rows = [(i, f"{prose(rng, 30)} {' '.join(words[:900])} {tail} {prose(rng, 30)}", "", 0) for i in range(2)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == rows[0][1] and len(found[1].split()) == 60


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_one_word_apart_keep_the_earliest(spark):
    rng = random.Random(4)
    lines = []
    for _ in range(40):
        words = prose(rng, rng.randint(3, 9)).split()
        for _ in range(rng.randint(1, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["other"]])
            lines.append(" ".join(copy or ["one"]))
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 5:i * 5 + 5]), "x", 1) for i in range(-(-len(lines) // 5))]
    gone, order = set(), [(i, k, line.split()) for i, text, *_ in docs for k, line in enumerate(text.split("\n"))]
    for n, (i, k, words) in enumerate(order):
        if any(w == words or min(len(w), len(words)) >= 5 and edits(w, words) <= 1 for _, _, w in order[:n]):
            gone.add((i, k))
    rows = remove_repeated_lines(spark.createDataFrame([*docs, (99, None, "", 1), (100, " \n\n", "", 1)], SCHEMA)).collect()
    kept = {r.doc_id: r.text for r in rows}
    assert kept[99] is None and kept[100] == " \n\n"
    assert {(i, k) for i, text, *_ in docs for k, line in enumerate(text.split("\n")) if not kept[i].split("\n")[k]} == gone and gone


def test_word_distance():
    assert [word_distance("a b c", x) for x in ("A b  c", "a c", "a b d c", "a x c", "c b a", "a")] == [0, 1, 1, 1, 2, 2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == 0
