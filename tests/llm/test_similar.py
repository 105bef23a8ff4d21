"""Similar documents against all pairs compared directly, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def classes_by_hand(rows):
    sets = {key: shingles(text) for key, text in rows}
    distinct = {s for s in sets.values() if s}
    near = {s: {o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)} for s in distinct}
    root, keys = {}, defaultdict(list)
    for s in distinct:
        reached, todo = {s}, [s]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        root[s] = frozenset(reached)
    for key, s in sets.items():
        if s:
            keys[root[s]].append(key)
    return {key: (min(keys[root[s]]) if s else key, len(near[s]) if s else 0) for key, s in sets.items()}


def test_classes_match_all_pairs(spark):
    from custodia.llm.similar import link_similar

    pick = random.Random(8)
    word = lambda: pick.choice("abcdefgh") + str(pick.randint(0, 999))
    rows = []
    for _ in range(30):
        base = [word() for _ in range(pick.choice([3, 20, 80, 300]))]
        for _ in range(pick.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(pick.randint(0, len(base) // 40)):
                copy[pick.randrange(len(copy))] = word()
            rows.append((len(rows), pick.choice([" ", ", "]).join(copy)))
    base = [word() for _ in range(80)]  # one large group of near copies
    for _ in range(560):
        base[pick.randrange(80)] = word()
        rows.append((len(rows), " ".join(base).upper()))
    rows += [(5000, None), (5001, ""), (5002, "?!"), (5003, "hi"), (5004, "Hi!")]
    docs = spark.createDataFrame([*rows, rows[3], rows[3]], "doc_id long, text string").withColumnRenamed("text", "row")
    out = link_similar(docs, text="row").collect()
    expected = classes_by_hand(rows)
    assert len(out) == len(rows) + 2
    right = sum((r.class_id, r.n_links) == expected[r.doc_id] for r in out)
    assert right >= 0.99 * len(out), [(r.doc_id, r.class_id, r.n_links, expected[r.doc_id]) for r in out if (r.class_id, r.n_links) != expected[r.doc_id]][:9]
    assert {r.doc_id for r in out if r.leads} == {r.class_id for r in out}
    assert link_similar(docs.limit(0), text="row").collect() == []
