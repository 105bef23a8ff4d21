"""Personal data and the words that give it away.

Mail addresses, internet addresses, card and telephone numbers are found by their form.  Each such value is a protected
entity.  How strongly a word reveals one is estimated from the corpus: the pointwise mutual information of word and entity,
as a share of the information of the entity itself.  It is 1 if the word never occurs without the entity, and 0 if the two
are independent.  A word that reveals an entity too strongly is generalised to its first letters if those reveal
less than the threshold, and removed otherwise, wherever it stands in the corpus.

Words count as met if they stand near a value.  A finding needs several texts that are no copies of each other, since all
words of a text that was copied often come with its values.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import mix, prefix_sums, span_hashes, text_slices, word_spans
from custodia.llm.copies import one_of_copies, sketches
from custodia.llm.overlap import FILTER_BITS, FOLDED, WORD, seed_filter
from custodia.session import scratch_dir
from custodia.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Bytes before and after a value in which words count as met with it.
REACH = 100
#: Different texts in which a word must meet an entity, and the share of the entity's information that it may not reach.
LEAST_TEXTS, DISCLOSURE = 3, 0.95
#: Letters that a generalised word keeps.
LETTERS = 3
SKETCHES = 4

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _luhn(digits: str) -> bool:
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def personal_values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the values in ``text``, in code points, by kind and then start."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            end = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NO_DIGIT.sub("", match.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", match.group())) <= 15:
            found.append(("phone", *match.span()))
    return found


def _words(data: np.ndarray, offsets: np.ndarray):
    """Words of a slice of texts: starts, stops, words before each text, hashes, and hashes of their general form (0 if
    a word is too short to have one)."""
    starts, stops, at = word_spans(data, offsets, WORD)
    sums = prefix_sums(FOLDED[data])
    heads = np.append(np.flatnonzero(data & 0xC0 != 0x80), np.full(LETTERS + 1, len(data)))
    cut = heads[np.searchsorted(heads, starts) + LETTERS]
    general = mix(span_hashes(sums, starts, np.minimum(cut, stops)) + np.uint64(LETTERS))
    return starts, stops, at, span_hashes(sums, starts, stops), np.where(cut < stops, general, 0).astype(np.uint64)


def _met(text: str, spans: list, places: np.ndarray, words: tuple) -> list[tuple[int, int, int]]:
    """Distinct ``(entity, form, general)`` of one text: each value with form 0, and with every word near it and that
    word's general form, which has none itself."""
    starts, stops, hashes, general = words
    edges = [(places[a], places[b]) for _, a, b in spans]
    free = np.ones(len(starts), bool)
    for low, high in edges:
        free[np.searchsorted(stops, low, "right"):np.searchsorted(starts, high)] = False
    met = set()
    for (kind, a, b), (low, high) in zip(spans, edges):
        value = text[a:b].lower() if kind == "email" else _NO_DIGIT.sub("." if kind == "ip" else "", text[a:b])
        entity = int.from_bytes(blake2b(f"{kind} {value}".encode(), digest_size=8).digest(), "little", signed=True)
        near = slice(np.searchsorted(starts, low - REACH), np.searchsorted(stops, high + REACH, "right"))
        forms, upper = hashes[near][free[near]].tolist(), general[near][free[near]].tolist()
        met.update([(entity, 0, 0), *((entity, x, y) for x, y in zip(forms, upper)), *((entity, y, 0) for y in upper if y)])
    return sorted(met)


def _texts(docs: DataFrame, kind: str) -> DataFrame:
    """Per row of ``docs`` (``row``, ``key``, ``text``): its personal values, and for texts that have some their sketch
    and what the values have met."""
    def task(batches):
        for batch in batches:
            spans, sketch, met = [], [], []
            for first, last, data, offsets in text_slices(batch.column(2)):
                texts = batch.column(2).slice(first, last - first).to_pylist()
                found = [personal_values(text) if text else [] for text in texts]
                spans += [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in found]
                if not any(found):
                    met += [None] * len(texts)
                    continue
                starts, stops, at, hashes, general = _words(data, offsets)
                hashes, general = hashes.view(np.int64), general.view(np.int64)
                for i, values in enumerate(found):
                    if not values:
                        met.append(None)
                        continue
                    here, base = slice(at[i], at[i + 1]), offsets[i]
                    places = np.append(np.flatnonzero(data[base:offsets[i + 1]] & 0xC0 != 0x80), offsets[i + 1] - base)
                    words = starts[here] - base, stops[here] - base, hashes[here], general[here]
                    met.append([{"entity": e, "form": x, "general": y} for e, x, y in _met(texts[i], values, places, words)])
            holding = pa.array([x is not None for x in met], pa.bool_())
            least = iter(sketches(batch.column(2).filter(holding), SKETCHES).view(np.int64).tolist())
            sketch = [None if x is None else next(least) for x in met]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(x, t) for x, t in zip((spans, sketch, met), types))],
                                             ["row", "key", "spans", "sketch", "met"])

    types = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.int64()),
             pa.list_(pa.struct([("entity", pa.int64()), ("form", pa.int64()), ("general", pa.int64())]))]
    return docs.mapInArrow(task, f"row long, key {kind}, spans {SPANS}, sketch array<long>, met array<struct<entity:long,form:long,general:long>>")


def _passing(maybe: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return maybe[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]


def _text_counts(docs: DataFrame, forms: DataFrame) -> DataFrame:
    """``(form, texts)``: how many texts have each of ``forms``, and some others."""
    maybe = seed_filter(forms.select(F.col("form").alias("seed")), FILTER_BITS)

    def task(batches):
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for _, _, data, offsets in text_slices(batch.column(0)):
                _, _, at, hashes, general = _words(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
                for values in (hashes, general):
                    here = _passing(maybe, values)
                    order = np.lexsort((doc[here], values[here]))
                    values, texts = values[here][order], doc[here][order]
                    parts.append(values[np.append(True, (np.diff(values) != 0) | (np.diff(texts) != 0))[:len(values)]])
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["form", "texts"])

    return docs.select("text").mapInArrow(task, "form long, texts long").groupBy("form").agg(F.sum("texts").alias("texts"))


def _revealing_words(docs: DataFrame, texts: DataFrame, least_texts: int, disclosure: float) -> DataFrame:
    """``(form, kind)`` of the words that disclose an entity: ``general`` if the general form doesn't, or ``removed``."""
    holding = texts.where("met is not null").select("sketch", "row", "met")
    pair = ["entity", "form"]
    met = holding.select(F.inline("met")).groupBy(*pair).agg(F.count("*").alias("both"), F.max("general").alias("general"))
    backed = (one_of_copies(holding, "sketch", SKETCHES).select(F.inline("met")).groupBy(*pair).agg(F.count("*").alias("backing"))
              .where(F.col("backing") >= least_texts).drop("backing"))
    folder = scratch_dir(docs.sparkSession, "met-words")
    met.join(backed, pair).write.parquet(folder)
    met = docs.sparkSession.read.parquet(folder)
    entities = met.where("form = 0").select("entity", F.col("both").alias("holding"))
    words = met.where("form <> 0")
    total = F.lit(float(texts.count()))
    # Mutual information over the entity's information, log(p(e|w) / p(e)) / -log p(e).
    share = 1 - F.log(F.col("both") / F.col("texts")) / F.log(F.col("holding") / total)
    strong = (words.join(_text_counts(docs, words), "form").join(entities, "entity").where(F.col("holding") < total)
              .groupBy("form").agg(F.max(share).alias("share"), F.max("general").alias("general")).where(F.col("share") >= disclosure))
    upper = strong.select(F.col("form").alias("general"), F.lit(True).alias("strong"))
    removed = F.col("strong").isNotNull() | (F.col("general") == 0)
    return strong.join(upper, "general", "left").select("form", F.when(removed, "removed").otherwise("general").alias("kind"))


def _places(docs: DataFrame, forms: DataFrame) -> DataFrame:
    """``(row, form, start, end)``: where ``forms``, and some others, stand outside personal values."""
    maybe = seed_filter(forms.select(F.col("form").alias("seed")), FILTER_BITS)

    def task(batches):
        for batch in batches:
            parts = []
            for first, _, data, offsets in text_slices(batch.column(1)) if maybe.any() else ():
                starts, stops, at, hashes, _ = _words(data, offsets)
                here = np.flatnonzero(_passing(maybe, hashes))
                doc = np.searchsorted(at, here, "right") - 1
                places = np.append(0, np.cumsum(data & 0xC0 != 0x80))
                low, high = (places[x[here]] - places[offsets[doc]] for x in (starts, stops))
                free = np.ones(len(here), bool)
                for text in np.unique(doc):
                    own = np.flatnonzero(doc == text)
                    for _, a, b in personal_values(batch.column(1)[first + int(text)].as_py()):
                        free[own[(low[own] < b) & (high[own] > a)]] = False
                parts.append((first + doc[free], hashes[here[free]], low[free], high[free]))
            if parts:
                doc, hashes, low, high = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(hashes.view(np.int64)), pa.array(low.astype(np.int32)),
                                                  pa.array(high.astype(np.int32))], ["row", "form", "start", "end"])

    return docs.select("row", "text").mapInArrow(task, "row long, form long, start int, end int")


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text", least_texts: int = LEAST_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(row, key, spans)`` for each row of ``docs``; ``row`` is a hash of key and text.

    ``spans`` has kind, start and end in code points: personal values (``email``, ``ip``, ``card``, ``phone``), then words that
    disclose one in ``least_texts`` different texts or more, ``general`` or ``removed``.  Each kind is in order.  Null and empty
    texts have none.  Repeated rows get equal results and count as often as they occur; without rows the result is empty.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    folder = scratch_dir(docs.sparkSession, "private")
    _texts(docs, kind).write.parquet(f"{folder}/texts")
    texts = docs.sparkSession.read.parquet(f"{folder}/texts")
    _revealing_words(docs, texts, least_texts, disclosure).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    more = _places(docs, words).join(words, "form").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("more"))
    found = texts.select("row", "key", "spans").join(more, "row", "left")
    return found.select("row", F.col("key").alias(key), F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans"))


def hide_private(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with what :func:`find_private` finds replaced in ``text``: values by their kind in brackets, words by their
    first letters and an ellipsis or by nothing.  Other columns stay, whatever their names."""
    def task(batches):
        for batch in batches:
            out = []
            for body, spans in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                pieces, end = [], 0
                for span in sorted(spans or [], key=lambda x: (x["start"], -x["end"])):
                    if span["start"] >= end:
                        word = body[span["start"]:span["end"]]
                        pieces += [body[end:span["start"]], {"general": word[:LETTERS] + "…", "removed": ""}.get(span["kind"], f"[{span['kind']}]")]
                    end = max(end, span["end"])
                out.append(body and "".join([*pieces, body[end:]]))
            columns = batch.columns[:-1]
            columns[at] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names, at = [f"_{i}" for i in range(len(docs.columns))], docs.columns.index(text)
    found = find_private(docs, key, text, **limits).where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    rows = docs.toDF(*names)
    row = F.xxhash64(names[docs.columns.index(key)], names[at])
    joined = rows.withColumn("row", row).join(found, "row", "left").select(*names, "spans")
    return joined.mapInArrow(task, rows.schema).toDF(*docs.columns)


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many personal values of each kind it has, a digest of their places, and all places found."""
    found = find_private(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda x: x.kind.isin(KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    counts = [F.size(F.expr(f"filter(spans, x -> x.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
