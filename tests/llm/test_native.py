"""Reply order and licence scans on small rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter


def test_replies_follow_what_they_quote(spark):
    from custodia.llm.quotations import order_replies

    rows = [  # a made-up exchange
        (1, 0, "Shall we meet on Monday? I have time.\nBring the plans."), (1, 1, "A new subject. Who has the key?"),
        (1, 2, "> Shall we meet on\n> Monday? I have time.\nYes, at nine."), (1, 3, ">> Shall we meet on Monday?\n> Yes, at nine.\nToo early!"),
        (1, 4, "> who has the KEY?\nI do."), (1, 5, "> Never said by anyone.\nHm."), (2, 0, "> Yes, at nine.\nAnother room."),
        (None, 1, "> Yes, at nine."), (1, None, "> Yes, at nine."), (3, 0, None), (3, 1, ""), (3, 1, ""), (1, 6, "a > b\n5 > 4")]
    out = order_replies(spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, text string, thread int")).collect()
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.reply_depth, r.n_quotes, r.n_linked, r.text) for r in out}
    assert len(out) == len(rows)
    assert found[1, 2] == (0, 0, 1, 1, 1, "Yes, at nine.")
    assert found[1, 3] == (2, 0, 2, 2, 2, "Too early!")
    assert found[1, 4] == (1, 1, 1, 1, 1, "I do.")
    assert found[1, 5] == (None, 5, 0, 1, 0, "Hm.") and found[2, 0] == (None, 0, 0, 1, 0, "Another room.")
    assert found[3, 0] == (None, 0, 0, 0, 0, None) and found[1, 6][5] == "a > b\n5 > 4"
    assert found[None, 1][0] is None and found[1, None][0] is None
    assert [r.turn for r in out if r.conv_id == 1] == [None, 0, 2, 3, 1, 4, 5, 6]
    assert order_replies(spark.createDataFrame([], "conv_id long, turn long, text string")).collect() == []


def licences_by_hand(text, templates, similarity):
    """Every line, the whole text and every window of a template's length, one by one."""
    words = lambda t: re.findall(r"[^\W_]+", t.lower())
    pairs = lambda w: list(zip(w, w[1:]))
    own, at, spans = pairs(words(text or "")), 0, {(0, len(words(text or "")) - 1)}
    for line in (text or "").split("\n"):
        spans.add((at, at + len(words(line)) - 1))
        at += len(words(line))
    found, all_own = [], set(own)
    for name, body in templates:
        wanted = pairs(words(body))
        known = set(wanted)
        if len(all_own & known) < len(known) / 2:
            continue  # no part of the text can be similar enough
        for a, b in spans | {(i, i + len(wanted)) for i in range(len(own))}:
            here = set(own[a:b])
            score = 2 * len(here & known) / (len(here) + len(known))
            if b > a and score >= similarity:
                found.append((-score, a - b, name, a, b))
    best: dict = {}
    for f in sorted(found):
        for i in range(f[3], min(f[4], len(own))):
            best.setdefault(i, f)
    places = [f for f, n in Counter(best.values()).items() if 2 * n >= f[4] - f[3]]
    return {name: max(-f[0] for f in places if f[2] == name) for name in {f[2] for f in places}}


def test_licences_match_direct_comparison(spark):
    from custodia.llm.licences import SIMILARITY, TEMPLATES, find_licences

    texts = [None, "", "MIT", "plain words only\nwithout any", *(body for _, body in TEMPLATES)]
    texts += ["First.\nLicensed under the Apache License, Version 2.0!\nLast.", "licensed under  cc BY-NC 4.0", "Licensed under the apache licence 2.0"]
    texts += ["Released under the MIT License.\nReleased under the MIT license.", TEMPLATES[2][1].replace("Software", "Program")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found: dict = {}
    for row in find_licences(docs.union(docs.where("doc_id = 5"))).collect():
        found.setdefault(row.doc_id, {})[row.licence] = row.score
    assert found == {i: f for i, t in enumerate(texts) if (f := licences_by_hand(t, TEMPLATES, SIMILARITY))}
    assert find_licences(docs.limit(0)).collect() == []


def test_notices_among_other_words_and_wrapped_texts_are_found(spark):
    from custodia.llm.licences import TEMPLATES, find_licences

    mit = next(body for name, body in TEMPLATES if name == "MIT" and len(body) > 500)
    around = "\n".join(f"Line {i} of a made-up readme speaks of number {i * 7}." for i in range(60))
    texts = ["Copyright (c) 2020 Foo. Released under the MIT License.", f"{around}\n{mit}\n{around}",
             f"{around}\n# Licensed under the Apache\n# License, Version 2.0.\n{around}\nReleased under the MIT License. Thanks!\n{mit}", around]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.n_places) for r in rows} == {(0, "MIT", 1), (1, "MIT", 1), (2, "Apache-2.0", 1), (2, "MIT", 2)}
    assert all(r.score == 1 for r in rows)


def test_related_licences_are_told_apart(spark):
    from custodia.llm.licences import TEMPLATES, find_licences

    texts = [(licence, f"A made-up first line.\n{body}\nA made-up last line.") for licence, body in TEMPLATES]
    rows = find_licences(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")).collect()
    best = {i: max((r.score, r.licence) for r in rows if r.doc_id == i) for i in {r.doc_id for r in rows}}
    assert best == {i: (1.0, licence) for i, (licence, _) in enumerate(texts)}
    assert {"LGPL-3.0", "AGPL-3.0", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "Unlicense"} <= {licence for _, licence in best.values()}
