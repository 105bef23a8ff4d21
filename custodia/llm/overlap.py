"""Benchmark decontamination: which words of a corpus stand in passages of test items.

Winnowing picks, from every window of neighbouring word grams, the one with the least hash.  A shared
span of ``window`` words holds the same chosen gram on both sides, so joining these fingerprints finds
every such span.  Each joined fingerprint is then extended to all windows of words around it, and a
window counts only if an item holds exactly that window.  An item shorter than a window is compared
as a whole; texts are searched for it at each of the few lengths that short items have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import (BYTE_VALUES, LAST, byte_class, gram_hashes, prefix_sums, sliding, span_hashes,
                                 text_slices, winnowed, word_spans)
from custodia.llm.columns import numbered
from custodia.session import scratch_dir
from custodia.sources.tables import read_table

WINDOW_WORDS = 10
SEED_WORDS = 5
#: Bits of the filter that spares texts the join when no item can hold their fingerprints.  It has this
#: size for any number of items; once full it lets everything through to the join.
FILTER_BITS = 1 << 22

#: Digits, letters and everything beyond ASCII.
WORD = byte_class([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
#: Byte values with A-Z read as a-z.
FOLDED = BYTE_VALUES.copy()
FOLDED[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def _words(data, offsets):
    starts, stops, at = word_spans(data, offsets, WORD)
    sums = prefix_sums(span_hashes(prefix_sums(FOLDED[data]), starts, stops))
    return sums, np.repeat(np.arange(len(offsets) - 1), np.diff(at)), at


def _whole(doc, size):
    """Which runs of ``size`` words, from every word on, lie in one text."""
    n = max(0, len(doc) - size + 1)
    return doc[:n] == doc[size - 1:]


def _fingerprints(sums, doc, seed, window):
    """Word positions of the chosen grams, and all gram hashes."""
    grams = gram_hashes(sums, seed)
    grams[~_whole(doc, seed)] = LAST
    return np.flatnonzero(winnowed(grams, window - seed + 1) & (grams != LAST)), grams


def item_windows(items: DataFrame, item: str, text: str, window: int, seed: int) -> DataFrame:
    """``(item, size, seed, window)``: each window of an item's words with the hash of its least gram.
    A shorter item has one window, of its own size, which is its own seed."""
    def task(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, offsets in text_slices(batch.column(1)):
                sums, doc, at = _words(data, offsets)
                least = sliding(_fingerprints(sums, doc, seed, window)[1], window - seed + 1)
                here = np.flatnonzero(_whole(doc, window))
                parts = [(doc[here], np.full(len(here), window), least[here], gram_hashes(sums, window)[here])]
                counts = np.diff(at)
                for size in np.unique(counts[(counts > 0) & (counts < window)]):
                    short = np.flatnonzero(counts == size)
                    hashes = gram_hashes(sums, int(size))[at[short]]
                    parts.append((short, np.full(len(short), size), hashes, hashes))
                owner, size, seeds, windows = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + owner)), pa.array(size.astype(np.int32)),
                     pa.array(seeds.view(np.int64)), pa.array(windows.view(np.int64))], names)

    names = ["item", "size", "seed", "window"]
    kind = items.schema[item].dataType.simpleString()
    return items.select(item, text).mapInArrow(task, f"item {kind}, size int, seed long, window long")


def seed_filter(windows: DataFrame, bits: int) -> np.ndarray:
    """One bit per hash slot that an item's seed falls in: at most ``bits / 64`` rows reach the driver."""
    slot = F.pmod("seed", F.lit(bits))
    words = (windows.select((slot / 64).cast("int").alias("word"), F.pmod(slot, F.lit(64)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    table = np.zeros(bits // 64, np.int64)
    for word, found in words.toLocalIterator():
        table[word] = found
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _row(key: str, text: str) -> Column:
    """A row is known by its id and text, so that repeated rows and null ids are no special case."""
    return F.xxhash64(F.col(key), F.col(text))


def _shared_windows(docs: DataFrame, items: DataFrame, key: str, text: str, item: str, item_text: str, window: int,
                    seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts with their number of words, the windows of the items, and the windows that stand in both."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "overlap")
    item_windows(items, item, item_text, window, seed).write.parquet(f"{folder}/items")
    known = spark.read.parquet(f"{folder}/items")
    sizes = sorted(row[0] for row in known.select("size").distinct().collect())  # at most ``window`` values
    short = [size for size in sizes if size < window]
    maybe = seed_filter(known, FILTER_BITS)

    def may_match(hashes):
        return maybe[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]

    def task(batches):
        for batch in batches:
            rows = batch.column(0)
            for first, last, data, offsets in text_slices(batch.column(1)):
                sums, doc, at = _words(data, offsets)
                chosen, grams = _fingerprints(sums, doc, seed, window)
                chosen = chosen[may_match(grams[chosen])]
                # Extend to every window around a fingerprint; a long text's windows are few next to its words.
                around = np.unique((chosen[:, None] - np.arange(window - seed + 1)).ravel())
                around = around[(around >= 0) & (around <= len(doc) - window)]
                around = around[_whole(doc, window)[around]] if len(around) else around
                least = sliding(grams, window - seed + 1)
                parts = [(around, np.full(len(around), window), least[around], gram_hashes(sums, window)[around])]
                for size in short:
                    hashes = gram_hashes(sums, size)
                    here = np.flatnonzero(may_match(hashes) & _whole(doc, size))
                    parts.append((here, np.full(len(here), size), hashes[here], hashes[here]))
                start, size, seeds, windows = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(start, kind="stable")
                start, size, seeds, windows = start[order], size[order], seeds[order], windows[order]
                ends = np.searchsorted(start, at)
                structs = pa.StructArray.from_arrays(
                    [pa.array((start - at[doc[start]]).astype(np.int32)) if len(start) else pa.array([], pa.int32()),
                     pa.array(size.astype(np.int32)), pa.array(seeds.view(np.int64)), pa.array(windows.view(np.int64))],
                    ["start", "size", "seed", "window"])
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, last - first), pa.array(np.diff(at).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), structs)], ["row", "n_words", "seeds"])

    (docs.select(_row(key, text).alias("row"), text)
     .mapInArrow(task, "row long, n_words long, seeds array<struct<start:int,size:int,seed:long,window:long>>")
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    seeds = (texts.where(F.size("seeds") > 0).select("row", F.explode("seeds").alias("s")).select("row", "s.*").distinct())
    return texts, known, seeds.join(known.select("size", "seed", "window").distinct(), ["size", "seed", "window"])


def mark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window that an item also holds) and ``items``
    (the ids of those items, as sorted strings).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.  A null or empty
    text has no words and no hits; an item without words is in no document; an item without an id still
    makes words hits, but is not listed.  Repeated rows get equal results.  The added columns replace
    columns of these names.
    """
    added = ["n_words", "n_hit", "items"]
    own = [name for name in docs.columns if name not in added]
    docs, (key, text) = numbered(docs.drop(*added), key, text)
    texts, known, joined = _shared_windows(docs, items, key, text, item, item_text, window, seed)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("stop")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct((a.n + F.greatest(F.lit(0), x.stop - F.greatest(x.start, a.end))).alias("n"),
                              F.greatest(a.end, x.stop).alias("end")), lambda a: a.n.cast("long"))
    hits = joined.groupBy("row").agg(covered.alias("n_hit"))
    names = (joined.select("row", "size", "window").distinct()
             .join(known.where("item is not null").select("size", "window", "item").distinct(), ["size", "window"])
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    counts = texts.groupBy("row").agg(F.first("n_words").alias("n_words"))
    found = counts.join(hits, "row", "left").join(names, "row", "left").select(
        F.col("row"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return docs.withColumn("row", _row(key, text)).join(found, "row").drop("row").toDF(*own, *added)


def drop_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` without those in which :func:`mark_overlap` finds a hit.  Only the hits are joined to them, and as these are
    written first, Spark knows whether they are few enough to be sent to the documents."""
    plain, (key, text) = numbered(docs, key, text)
    path = scratch_dir(docs.sparkSession, "hits")
    _shared_windows(plain, items, key, text, item, item_text, window, seed)[2].select("row").distinct().write.parquet(path)
    hits = docs.sparkSession.read.parquet(path)
    return plain.withColumn("row", _row(key, text)).join(hits, "row", "left_anti").drop("row").toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words that stand in benchmark items, and which items those are."""
    docs, items = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    return mark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
