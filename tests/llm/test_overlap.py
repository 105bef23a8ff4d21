"""Overlap with test items against a brute-force version on small rows made up for the test."""

from __future__ import annotations

import random
import re

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap_by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    if item is not None:
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_overlap_matches_brute_force(spark):
    from custodia.llm.overlap import mark_overlap

    pick = random.Random(5)
    vocabulary = ["the", "Été", "a", "b2", "和和", "x"]
    sentence = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(pick.choice([2, 5, 9, 10, 11, 30]))) for i in range(30)]
    items += [(None, sentence(12)), (7, sentence(14)), (90, None), (91, "?!"), (92, ""), items[0]]
    docs = [(i, " ".join(pick.choice([sentence(25), "filler%d words%d" % (i, i), pick.choice(items)[1] or ""]).upper()
                         for _ in range(pick.randint(0, 5))), i) for i in range(50)]
    docs += [(200, None, 1), (201, "", 1), (None, items[3][1], 1), docs[4], docs[4]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit int")
    out = mark_overlap(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(out) == len(docs)
    for row in out:
        assert (row.n_words, row.n_hit, row["items"]) == overlap_by_hand(row.text, items)


def test_no_items_or_no_documents(spark):
    from custodia.llm.overlap import mark_overlap

    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in mark_overlap(docs, none).collect()] == [(3, 0, [])]
    assert mark_overlap(docs.limit(0), none.union(docs)).collect() == []


def test_documents_with_hits_go(spark, sf001):
    from custodia.llm.overlap import drop_overlap, mark_overlap

    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    clean = {row.doc_id for row in mark_overlap(docs, items).where("n_hit = 0").collect()}
    left = drop_overlap(docs, items)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == clean and 0 < len(clean) < docs.count()
