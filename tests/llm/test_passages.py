"""Repeated passages and byte runs against brute-force versions on small rows made up for the test."""

from __future__ import annotations

import random
import re

import pytest


def made_up_texts(seed: int, n: int = 60) -> list[tuple]:
    """Random texts over a tiny vocabulary, with shared passages, copies, odd spaces and empty texts."""
    pick = random.Random(seed)
    vocabulary = ["a", "bb", "été", "the", "of", "x" * 30, "和", "don't", "###"]
    shared = [" ".join(pick.choice(vocabulary) for _ in range(pick.randint(15, 60))) for _ in range(5)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(pick.randint(0, 4)):
            own = pick.choice([" ", "\n", "  ", "\t"]).join(pick.choice(vocabulary) + str(pick.randint(0, 99)) for _ in range(pick.randint(0, 40)))
            parts += [own, pick.choice(shared)]
        rows.append((pick.choice([i, i * 7 % n + 100]), pick.choice([" ", "\n"]).join(parts)))
    rows = list({k: t for k, t in rows}.items())
    return rows + [(1000, None), (1001, ""), (1002, "  \n "), (1003, "one"), (None, shared[0] + " end"), rows[0], rows[0]]


def cut_by_hand(rows: list[tuple], window: int) -> dict:
    """Reference: look every window up among all earlier starts."""
    words = {(k, t): re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    order = {key: key[0] if key[0] is not None else 1 << 62 for key in words}
    first: dict = {}
    for key, w in words.items():
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), []).append((order[key], i, key))
    out = {}
    for key, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if any(o < order[key] or (other == key and j < i) for o, j, other in first[tuple(w[i:i + window])]):
                gone.update(range(i, i + window))
        kept = [x for i, x in enumerate(w) if i not in gone]
        out[key] = (len(w), len(gone), kept)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    from custodia.llm.passages import cut_repeated_passages

    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(k, t, "kept", 5) for k, t in rows], "doc_id long, text string, _rid string, n_words int")
    out = cut_repeated_passages(docs, shards=3).collect()
    expected = cut_by_hand(rows, 20)
    assert len(out) == len(rows)
    texts = {k: t for k, t in rows}
    for row in out:
        n_words, n_removed, kept = expected[(row.doc_id, texts[row.doc_id])]
        assert (row.n_words, row.n_removed, (row.text or "").split(), row["_rid"]) == (
            n_words, n_removed, kept, "kept")
        assert (row.text is None) == (texts[row.doc_id] is None)


def test_empty_table(spark):
    from custodia.llm.passages import cut_repeated_passages

    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeated_passages(docs, shards=2).collect() == []


def remains_by_hand(rows: list[tuple], length: int) -> dict:
    """Reference: look every byte string up among the documents with smaller ids."""
    data = {(k, t): (t or "").encode() for k, t in rows}
    order = {key: key[0] if key[0] is not None else 1 << 62 for key in data}
    least: dict = {}
    for key, b in data.items():
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            least[s] = min(least.get(s, 1 << 63), order[key])
    out = {}
    for key, b in data.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if least[b[i:i + length]] < order[key]:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_strings_match_brute_force(spark, seed):
    from custodia.llm.suffixes import remove_repeated_strings

    rows = made_up_texts(seed) + [(2000 + i, "=" * (40 + 9 * i)) for i in range(5)]
    docs = spark.createDataFrame([(t, k, "x") for k, t in rows], "text string, doc_id long, kept string")
    out = remove_repeated_strings(docs, shards=3).collect()
    expected = remains_by_hand(rows, 50)
    texts = {k: t for k, t in rows}
    assert len(out) == len(rows)
    for row in out:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[(row.doc_id, texts[row.doc_id])]


def test_long_runs_of_one_byte(spark):
    """Runs longer than the surroundings of an anchor, at the edges of texts, in the middle, and next to each other."""
    from custodia.llm.suffixes import remove_repeated_strings

    rows = [(1, "=" * 200), (2, "start " + "=" * 150 + " middle " + "-" * 400 + " end"), (3, "-" * 90 + "=" * 300 + "-" * 500), (4, "=" * 49),
            (5, "=" * 2000), (6, "x" * 120), (7, "-" * 401 + " end"), (None, "=" * 77 + "é" * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts, expected = dict(rows), remains_by_hand(rows, 50)
    for row in remove_repeated_strings(docs, shards=2).collect():
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[(row.doc_id, texts[row.doc_id])]


def test_empty_table_of_strings(spark):
    from custodia.llm.suffixes import remove_repeated_strings

    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string"), shards=2).collect() == []
