"""Licence notices and licence texts found by the Dice coefficient over word bigrams.

A whole text, each of its lines, and every window as long as a template are compared to licence templates, so
notices that are wrapped over lines or stand among other words are found too.  How many bigrams a window has, and
how many of them are the template's, changes only where a bigram enters or leaves it, so running sums give all
windows of a text in one pass.  A text without certain words can't be similar to any template and is left out first.
"""

from __future__ import annotations

from importlib.resources import files
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.sources.tables import read_table

SIMILARITY = 0.85

#: Usual notices and short licence texts, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
NOTICES += [(licence, f"{how} under the {name} License.") for how in ("Released", "Licensed") for licence, name in (
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("ISC", "ISC"), ("MPL-2.0", "Mozilla Public License 2.0"))]
NOTICES += [(f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))]
#: The headers that the GNU licences give for source files.
NOTICES += [(licence, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""")
            for licence, name, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                           ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))]


def _full_texts() -> list[tuple[str, str]]:
    """The licence texts kept beside this module, each under its identifier."""
    folder = files("custodia.llm") / "licence_texts"
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir())


TEMPLATES = NOTICES + _full_texts()


def _words(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _bigrams(words):
    """Neighbouring words in order; a single word has none."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))


def _telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every text that is similar to a template has one: so many of the template's bigrams hold
    one that those without are too few.  Long words come first, as they are rare elsewhere."""
    chosen: set[str] = set()
    for bigrams in templates:
        pairs = [set(bigram.split(" ")) for bigram in bigrams]
        without = [pair for pair in pairs if not pair & chosen]
        for word in sorted(set().union(*pairs) - chosen, key=lambda word: (-len(word), word)):
            if len(without) < ceil(ratio * len(pairs) - 1e-9):
                break
            chosen.add(word)
            without = [pair for pair in without if word not in pair]
    return sorted(chosen)


def _windows(texts: DataFrame, known: DataFrame, ratio: float, similarity: float) -> DataFrame:
    """The best windows of a template's length, one for each place."""
    document = ["_key", "_row"]
    grams = texts.select(*document, F.posexplode(_bigrams("_words")).alias("_at", "bigram"))
    near = (grams.join(F.broadcast(known), "bigram").groupBy(*document, "template", "licence", "wanted", "length")
            .agg(F.count_distinct("bigram").alias("shared")).where(F.col("shared") >= ratio * F.col("wanted") - 1e-9)
            .select(F.col("_key").alias("_near"), "_row", "template", "licence", "wanted", "length"))
    before = F.lag("_at", 1, -1).over(Window.partitionBy(*document, "bigram").orderBy("_at"))
    own = grams.withColumn("_before", before).alias("own").join(
        near.alias("near"), F.col("own._key").eqNullSafe(F.col("near._near")) & (F.col("own._row") == F.col("near._row"))).drop(F.col("near._row"))
    own = own.join(F.broadcast(known.select("template", "bigram", F.lit(1).alias("common"))), ["template", "bigram"], "left").fillna(0, ["common"])
    # A bigram counts in the windows that start after its last occurrence and reach it.
    enters = F.greatest(F.col("_before") + 1, F.col("_at") - F.col("length") + 1)
    change = F.explode(F.array(F.struct(enters.alias("lo"), F.lit(1).alias("by")), F.struct((F.col("_at") + 1).alias("lo"), F.lit(-1).alias("by"))))
    place = [*document, "template", "licence", "wanted", "length"]
    sums = own.select(*place, "common", change.alias("change")).groupBy(*place, F.col("change.lo").alias("_lo")).agg(
        F.sum("change.by").alias("size"), F.sum(F.col("change.by") * F.col("common")).alias("shared"))
    along = Window.partitionBy(*document, "template").orderBy("_lo")
    found = sums.withColumn("size", F.sum("size").over(along)).withColumn("shared", F.sum("shared").over(along))
    found = found.withColumn("score", 2 * F.col("shared") / (F.col("size") + F.col("wanted"))).where(F.col("score") >= similarity)
    # Windows that overlap by half are one place.
    apart = (F.col("_lo") - F.lag("_lo").over(along) > F.col("length") / 2).cast("int")
    found = found.withColumn("_apart", F.coalesce(apart, F.lit(0))).withColumn("_place", F.sum("_apart").over(along))
    best = found.groupBy(*document, "template", "licence", "length", "_place").agg(F.min(F.struct(-F.col("score"), "_lo")).alias("best"))
    return best.select(*document, F.col("best._lo").alias("_lo"), (F.col("best._lo") + F.col("length") - 1).alias("_hi"), "licence", (-F.col("best.col1")).alias("score"))


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``(key, licence, score, n_places)`` for each licence found in a text: the best Dice coefficient, and
    in how many places a line, the whole text or a window reaches ``similarity`` with it.

    Where matches overlap, every bigram goes to the best of them, of equals to the longest and then the first by
    name, and those that keep half of theirs are places.  Null and empty texts have none.  Rows with equal keys
    are one document; null keys are too.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *row) for i, row in enumerate(templates)], "template int, licence string, body string")
    known = known.withColumn("all", _bigrams(_words(F.col("body")))).withColumn("bigrams", F.array_distinct("all"))
    # Dice >= s needs the smaller set to have at least s / (2 - s) times the bigrams of the larger.
    ratio = similarity / (2 - similarity)
    bodies = [row.bigrams for row in known.select("bigrams").collect()]
    low, high = min(map(len, bodies)) * ratio, max(map(len, bodies)) / ratio
    telling = F.array(*map(F.lit, _telling_words(bodies, ratio)))
    known = known.select("template", "licence", F.size("bigrams").alias("wanted"), F.size("all").alias("length"), F.explode("bigrams").alias("bigram"))

    document = ["_key", "_row"]
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_row"), F.col(text).alias("_text"))
    texts = texts.where(F.arrays_overlap(_words(F.col("_text")), telling)).dropDuplicates(document).withColumn("_words", _words(F.col("_text")))
    lines = texts.select(*document, F.posexplode(F.split("_text", "\n")).alias("_line", "_unit")).withColumn("_unit", _words(F.col("_unit")))
    start = F.sum(F.size("_unit")).over(Window.partitionBy(*document).orderBy("_line")) - F.size("_unit")
    units = lines.select(*document, start.alias("_lo"), "_unit").union(texts.select(*document, F.lit(0).cast("long"), "_words"))
    units = units.withColumn("_hi", F.col("_lo") + F.size("_unit") - 2).withColumn("_bigrams", F.array_distinct(_bigrams("_unit")))
    units = units.where(F.size("_bigrams").between(low, high)).select(*document, "_lo", "_hi", F.size("_bigrams").alias("_size"), F.explode("_bigrams").alias("bigram")).distinct()
    # The templates are a fixed list.
    met = units.join(F.broadcast(known), "bigram").where(F.col("_size").between(F.col("wanted") * ratio, F.col("wanted") / ratio))
    scored = (met.groupBy(*document, "_lo", "_hi", "_size", "template", "licence", "wanted").agg(F.count("*").alias("shared"))
              .withColumn("score", 2 * F.col("shared") / (F.col("_size") + F.col("wanted"))).where(F.col("score") >= similarity))
    found = scored.select(*document, "_lo", "_hi", "licence", "score").union(_windows(texts, known, ratio, similarity))
    rank = F.struct((-F.col("score")).alias("score"), (F.col("_lo") - F.col("_hi")).alias("length"), "licence", "_lo", "_hi")
    best = found.select(*document, rank.alias("rank"), F.explode(F.sequence("_lo", "_hi")).alias("_at")).groupBy(*document, "_at").agg(F.min("rank").alias("rank"))
    places = best.groupBy(*document, "rank").count().where(2 * F.col("count") > -F.col("rank.length"))
    return places.groupBy(F.col("_key").alias(key), F.col("rank.licence").alias("licence")).agg(
        F.max(-F.col("rank.score")).alias("score"), F.count("*").alias("n_places"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents name or contain, with the similarity of the closest place."""
    return find_licences(read_table(spark, root, "documents").select("doc_id", "text"))
