"""Personal values against plain expressions, and words that disclose them in a corpus made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_values(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c in "0123456789"]
            odd = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (kind == "email" or (kind == "ip" and all(int(x) <= 255 for x in match.group().split(".")))
                    or (kind == "card" and 16 <= len(digits) <= 19 and (odd + sum(digits[::-2])) % 10 == 0)
                    or (kind == "phone" and 8 <= len(digits) <= 15)):
                out.append((kind, *match.span()))
    return out


# Numbers and addresses here are made up for the test.
@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "+", " ", "-", "(", ")", "1", "25", "256", "0007", "4111 1111 1111 1111", "4111111111111111",
                                 "a", "é", "b.c", "a@b.cd", "+1 (555) 555-0100", "\n", "1.2.3.4", "%"]), max_size=25).map("".join))
def test_values_equal_plain_expressions(text):
    from custodia.llm.private import personal_values

    assert personal_values(text) == plain_values(text)


def test_long_runs_take_no_time():
    from custodia.llm.private import personal_values

    for run in ("a", "1", "1.", "+1", "@", "a@b", "1 "):
        assert len(personal_values(run * 300_000)) in (0, 75_000, 150_000)


@pytest.fixture(scope="module")
def corpus():
    """Made up: a firm's name stands by one telephone number in different texts, common words everywhere."""
    draw = random.Random(7)
    common = ["the", "line", "was", "open", "for", "people", "who", "asked", "about", "water", "garden", "letters", "often", "again", "there"]
    text = lambda: " ".join(draw.choices(common, k=60))
    rows = [(i, f"{text()} Brightwell +1 555 555 0100 {text()}") for i in range(6)] + [(i, f"{text()} Brigade {text()}") for i in range(6, 40)]
    # One text copied often, with few changes: its words have met its values in copies only.
    copied = [*draw.choices(common, k=200), "Quillon", "10.1.2.3", "Marrowby"]
    for i in range(40, 90):
        copied[draw.randrange(200)] = draw.choice(common)
        rows.append((i, " ".join(copied)))
    return rows + [(None, None), (90, ""), (91, "At Brightwell, é Brightwell"), (91, "At Brightwell, é Brightwell")]


def test_disclosing_words(spark, corpus):
    from custodia.llm.private import find_private, hide_private

    docs = spark.createDataFrame([(i, text, "kept", 5) for i, text in corpus], "doc_id long, text string, row string, spans int")
    found = {(row.doc_id, tuple(map(tuple, row.spans))) for row in find_private(docs, disclosure=0.8).collect()}
    texts = dict(corpus)
    assert {i for i, spans in found if any(kind == "phone" for kind, *_ in spans)} == set(range(6))
    words = {texts[i][a:b] for i, spans in found for kind, a, b in spans if kind in ("general", "removed")}
    assert words == {"Brightwell"}
    assert (91, (("general", 3, 13), ("general", 17, 27))) in found
    assert (None, ()) in found and (90, ()) in found
    hidden = hide_private(docs, disclosure=0.8)
    assert hidden.columns == docs.columns and hidden.count() == len(corpus)
    rows = {row.doc_id: row for row in hidden.collect()}
    assert rows[91].text == "At Bri…, é Bri…" and (rows[91].row, rows[91].spans) == ("kept", 5)
    assert "Bri… [phone]" in rows[0].text and rows[7].text == texts[7] and rows[None].text is None and rows[90].text == ""


def test_words_without_a_safe_general_form_go(spark, corpus):
    from custodia.llm.private import hide_private

    docs = spark.createDataFrame([row for row in corpus if row[0] not in range(6, 40)], "doc_id long, text string")
    assert hide_private(docs, disclosure=0.8).where("doc_id = 91").first().text == "At , é "


def test_empty_table(spark):
    from custodia.llm.private import find_private, hide_private

    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_private(docs).collect() == [] and hide_private(docs).collect() == []
