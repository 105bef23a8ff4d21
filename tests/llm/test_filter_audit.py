"""Filter audits against filters applied one after another."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F


def outcomes(docs, labels):
    """Failed filters and labels of each document, by source."""
    known = defaultdict(lambda: [0, 0])
    for row in labels:
        known[row.doc_id][0] |= row.quality == 1
        known[row.doc_id][1] |= row.toxic == 1
    least = {}
    for row in docs:
        if row.doc_id is not None:
            least[row.text or ""] = min(least.get(row.text or "", row.doc_id), row.doc_id)
    found = defaultdict(list)
    for row in docs:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": row.doc_id is not None and row.doc_id > least[text]}
        found[row.source or ""].append(("".join(name for name in failed if failed[name]), *(known[row.doc_id] if row.doc_id is not None else (0, 0))))
    return found


def expected(parts, names):
    out = set()
    for part, docs in parts.items():
        rows, share = [], Counter()
        for order in permutations(names):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                share[name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(name in doc[0] for doc in docs) - len(gone),
                             sum(doc[0] == name for doc in docs), sum(doc[1] for doc in gone), sum(doc[2] for doc in gone)))
        out |= {(*row, share[row[1][row[2] - 1]]) for row in rows}
    return out


def test_every_order_equals_filters_in_turn(spark, odd):
    from custodia.llm.filter_audit import document_filters

    found = document_filters(spark, odd).collect()
    parts = outcomes(spark.read.parquet(f"{odd}/documents.parquet").collect(), spark.read.parquet(f"{odd}/labels.parquet").collect())
    assert len(found) == 600 * len(parts)
    assert set(map(tuple, found)) == expected(parts, "ABCDE")


def test_odd_rows(spark):
    from custodia.llm.filter_audit import audit_filters, count_copies

    docs = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "x", "a"), (None, "x", "a"), (3, "y", "a"), (4, None, "a"), (5, None, "a")],
                                 "doc_id long, text string, part string")
    rows = docs.withColumn("n", F.length("text"))
    found = audit_filters(rows, {"P": F.col("n") > 0, "Q": F.col("doc_id") > 2}, F.col("part")).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in found} == {
        ("", "PQ", 1): (0, 2, 0, 2, 4), ("", "PQ", 2): (0, 0, 0, 0, 0), ("", "QP", 1): (2, 0, 0, 0, 0), ("", "QP", 2): (0, 2, 0, 2, 4),
        ("a", "PQ", 1): (2, 3, 0, 2, 5), ("a", "PQ", 2): (0, 2, 1, 2, 5), ("a", "QP", 1): (2, 3, 0, 2, 5), ("a", "QP", 2): (0, 2, 1, 2, 5)}
    assert audit_filters(rows.limit(0), {"P": F.col("n") > 0}, F.col("part")).collect() == []
    copies = {(r.part, r.copy): r.n for r in count_copies(docs.where("text is not null"), "doc_id", "text", ["part"]).collect()}
    assert copies == {(None, False): 2, ("a", True): 1, ("a", False): 2}
