"""Similar documents: a set similarity join over word shingles by chosen paths.

Each text is the set of its five-word shingles, and each set is known by 64 minhash tokens.  A set follows a
few of its tokens, picked by a hash that all sets share, so similar sets tend to pick the same one and land
in one bucket.  Buckets that are still large are split again by further tokens; small ones are compared
directly.  Several independent runs bring the share of similar pairs that meet to ``RECALL`` or more.

What meets forms candidate groups.  Inside them every pair of different sets is compared exactly, in blocks,
and only counts and a spanning forest leave a block, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import (BASE, BYTE_VALUES, byte_class, gram_hashes, mix, prefix_sums, span_hashes, text_slices,
                                 unpack, word_spans)
from custodia.llm.columns import numbered
from custodia.llm.components import components
from custodia.session import scratch_dir
from custodia.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
TOKENS = 64
RECALL = 0.99
#: Expected tokens that a set follows are the inverse of this, a little under the similarity as minhash
#: tokens agree about as often as sets do.
FOLLOWED = 0.7
#: Buckets up to this size are compared directly; splitting ends after so many steps.
BUCKET, DEPTH = 64, 3
#: Minhash tokens that agree for a pair to be a candidate: three deviations under the similarity.
AGREE = int(TOKENS * (SIMILARITY - 3 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)))
BLOCK = 512
FILTER_BITS = 1 << 22

#: Letters, digits and everything beyond ASCII make words; A-Z reads as a-z.
WORD = byte_class([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
FOLDED = BYTE_VALUES.copy()
FOLDED[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def runs_needed(recall: float) -> int:
    """Runs after which a pair of the least similarity has met with probability ``recall``, had each run
    split all the way down: the chance of a shared path shrinks with every step."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - math.exp(-SIMILARITY / FOLLOWED * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, sorted by text; a text of fewer words is one shingle."""
    starts, stops, at = word_spans(data, offsets, WORD)
    sums = prefix_sums(span_hashes(prefix_sums(FOLDED[data]), starts, stops))
    counts = np.diff(at)
    doc = np.repeat(np.arange(len(counts)), counts)
    grams = gram_hashes(sums, SHINGLE_WORDS)
    here = doc[:len(grams)] == doc[len(doc) - len(grams):]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    doc = np.concatenate([doc[:len(grams)][here], short])
    grams = np.concatenate([grams[here], span_hashes(sums, at[short], at[short + 1])])
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])) if len(doc) else np.zeros(0, bool)
    return doc[new], grams[new]


def _sketches(docs: DataFrame) -> DataFrame:
    """``(row, set_id, tokens)`` of ``docs`` (``row``, ``text``) with a word: texts with equal shingles share ``set_id``."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)

    def task(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                doc, grams = _shingles(data, offsets)
                if not len(doc):
                    continue
                rows, starts = np.unique(doc, return_index=True)
                tokens = np.empty((len(rows), TOKENS), np.uint32)
                for i, factor in enumerate(factors):
                    tokens[:, i] = np.minimum.reduceat((grams * factor) >> np.uint64(32), starts)
                ids = mix(np.add.reduceat(mix(grams + BASE), starts) ^ np.diff(np.append(starts, len(doc))).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + rows)), pa.array(ids.view(np.int64)),
                                                  pa.array([row.tobytes() for row in tokens], pa.binary())], ["row", "set_id", "tokens"])

    return docs.mapInArrow(task, "row long, set_id long, tokens binary")


def _follow(rows: DataFrame, runs: int) -> DataFrame:
    """Each set with every path it goes on to: ``rows`` has ``set_id``, ``tokens`` and ``path`` (null at first)."""
    limit = np.uint64(int(2 ** 64 / (FOLLOWED * TOKENS)))

    def task(batches):
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                tokens = unpack(part.column(1), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
                tokens = mix(tokens << np.uint64(8) | np.arange(TOKENS, dtype=np.uint64))
                if part.column(2).null_count:
                    before = [np.full(len(tokens), run, np.uint64) for run in range(1, runs + 1)]
                else:
                    before = [part.column(2).to_numpy().view(np.uint64)]
                for path in before:
                    paths = mix(tokens ^ mix(path)[:, None])
                    row, at = np.nonzero(mix(paths + BASE) < limit)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(paths[row, at].view(np.int64))], ["set_id", "path"])

    return rows.select("set_id", "tokens", "path").mapInArrow(task, "set_id long, path long")


def joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least of ``n`` places that each can reach over the pairs ``(a, b)``."""
    label = np.arange(n)
    while True:
        least = label.copy()
        for one in (a, b):
            np.minimum.at(least, one, np.minimum(label[a], label[b]))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare_buckets(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join the sets of each small bucket whose tokens agree often enough."""
    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["path"].to_numpy(), kind="stable")
        path, ids = table["path"].to_numpy()[order], table["set_id"].to_numpy()[order]
        tokens = unpack(table["tokens"], np.uint32).reshape(-1, TOKENS)[order]
        start = np.maximum.accumulate(np.where(np.append(True, path[1:] != path[:-1]), np.arange(len(path)), 0))
        pairs = [np.zeros((2, 0), np.int64)]
        for step in range(1, BUCKET):  # each set with the one ``step`` places before it, if in its bucket
            later = np.flatnonzero(np.arange(len(path)) - start >= step)
            for part in np.array_split(later, len(later) // 50_000 + 1):
                near = part[(tokens[part] == tokens[part - step]).sum(axis=1) >= AGREE]
                pairs.append(np.stack([near, near - step]))
        label = joined(*np.concatenate(pairs, axis=1), len(ids))
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.withColumn("shard", F.pmod("path", F.lit(4 * shards))).groupBy("shard").applyInArrow(compare, "a long, b long"))


def _candidates(sets: DataFrame, folder: str, runs: int) -> DataFrame:
    """Links between sets that met, so that similar sets are connected."""
    spark, links = sets.sparkSession, []
    frontier = sets.select("set_id", "tokens", F.lit(None).cast("long").alias("path"))
    for depth in range(DEPTH):
        _follow(frontier, runs).write.parquet(f"{folder}/paths{depth}")
        paths = spark.read.parquet(f"{folder}/paths{depth}")
        sizes = paths.groupBy("path").agg(F.count("*").alias("size"), F.min("set_id").alias("least")).where("size > 1")
        sizes.write.parquet(f"{folder}/sizes{depth}")
        met = paths.join(spark.read.parquet(f"{folder}/sizes{depth}"), "path").join(sets, "set_id")
        links.append(_compare_buckets(met.where(F.col("size") <= BUCKET).select("path", "set_id", "tokens")))
        frontier = met.where(F.col("size") > BUCKET)
        if frontier.isEmpty():
            break
    else:  # sets that still share so many tokens form one group, to be compared exactly
        links.append(frontier.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    for i, part in enumerate(links):
        part.write.parquet(f"{folder}/links/{i}")
    return spark.read.parquet(*[f"{folder}/links/{i}" for i in range(len(links))])


def _member_filter(rows: DataFrame) -> np.ndarray:
    """One bit per hash slot of ``row``: bounded, and merely less selective when it fills up."""
    slot = F.pmod("row", F.lit(FILTER_BITS))
    words = (rows.select((slot / 64).cast("int").alias("word"), F.pmod(slot, F.lit(64)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.toLocalIterator():
        table[word] = bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _exact_links(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """For every set of ``members`` (``set_id``, ``row`` of one of its texts, ``root``): partial counts of
    similar sets ``links``, and ``least``, a set it is connected to.  Groups are compared block by block."""
    wanted = _member_filter(members)

    def shingle(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            kept = np.flatnonzero(wanted[np.mod(rows, FILTER_BITS)])
            for first, _, data, offsets in text_slices(batch.column(1).take(pa.array(kept))):
                doc, grams = _shingles(data, offsets)
                places, starts = np.unique(doc, return_index=True)
                packed = [part.tobytes() for part in np.split(grams, starts[1:])] if len(doc) else []
                yield pa.RecordBatch.from_arrays([pa.array(rows[kept[first + places]], pa.int64()), pa.array(packed, pa.binary())], ["row", "shingles"])

    def alike(rows: np.ndarray, columns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which sets are similar, from products of their membership matrix taken some columns at a time."""
        shared = np.zeros((len(sizes), len(sizes)), np.float32)
        for first in range(0, int(columns.max(initial=-1)) + 1, 8192):
            lo, hi = np.searchsorted(columns, [first, first + 8192])
            matrix = np.zeros((len(sizes), min(8192, int(columns[hi - 1]) - first + 1)), np.float32)
            matrix[rows[lo:hi], columns[lo:hi] - first] = 1
            shared += matrix @ matrix.T
        return shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3

    def compare(table: pa.Table) -> pa.Table:
        keys = np.stack([table[x].to_numpy() for x in ("root", "low", "high")])
        order = np.lexsort(keys)
        keys, ids, block = keys[:, order], table["set_id"].to_numpy()[order], table["block"].to_numpy()[order]
        packed = table["shingles"].take(pa.array(order)).to_pylist()
        edges = np.append(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))), len(ids))
        out = []
        for a, b in zip(edges, edges[1:]):
            sizes = np.array([len(x) // 8 for x in packed[a:b]])
            _, columns, times = np.unique(np.frombuffer(b"".join(packed[a:b]), np.uint64), return_inverse=True, return_counts=True)
            rows = np.repeat(np.arange(b - a), sizes)
            common = times > 1
            here = common[columns]
            rows, columns = rows[here], (np.cumsum(common) - 1)[columns[here]]
            by_column = np.argsort(columns, kind="stable")
            pairs = alike(rows[by_column], columns[by_column], sizes)
            np.fill_diagonal(pairs, False)
            low, high = keys[1, a], keys[2, a]
            if low != high:  # pairs inside one block are counted where it meets itself
                pairs &= block[a:b, None] != block[a:b]
            label = joined(*np.nonzero(pairs), b - a)
            out.append(np.stack([ids[a:b], pairs.sum(axis=1), ids[a:b][label]]))
        ids, links, least = np.concatenate(out, axis=1)
        return pa.table({"set_id": ids, "links": links, "least": least})

    size = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = members.join(size, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    blocked = blocked.join(docs.mapInArrow(shingle, "row long, shingles binary").dropDuplicates(["row"]), "row")
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", "set_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles")
    blocked = blocked.withColumn("shard", F.pmod(F.xxhash64("root", "low", "high"), F.lit(4 * shards)))
    return blocked.groupBy("shard").applyInArrow(compare, "set_id long, links long, least long")


ADDED = ["class_id", "n_links", "n_copies", "leads"]


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                 recall: float = RECALL) -> DataFrame:
    """``docs`` with ``class_id``, ``n_links``, ``n_copies`` and ``leads``, which replace columns of these names.

    Two texts are linked if the Jaccard similarity of their sets of lower-cased five-word shingles is at
    least ``similarity``; a text of fewer words is one shingle.  ``class_id`` is the least ``key`` that a text
    can reach by links; ``n_links`` counts the different shingle sets it is linked to, and ``n_copies`` the
    rows with its own set.  ``leads`` marks a row with the least key of its class (rows that are repeated
    exactly all lead).  A text without words, or null, is alone in its class.  A null key comes last.
    """
    names = [name for name in docs.columns if name not in ADDED]
    docs, (key, text) = numbered(docs.drop(*ADDED), key, text)
    return _linked(docs, key, text, similarity, recall).drop("row").toDF(*names, *ADDED)


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                 recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class of ``link_similar``: the one with the least key."""
    plain, (key, text) = numbered(docs, key, text)
    linked = _linked(plain, key, text, similarity, recall).where("leads")
    # Rows that are repeated exactly already share a partition, so this moves nothing.
    return linked.dropDuplicates(["row"]).select(plain.columns).toDF(*docs.columns)


def _linked(docs: DataFrame, key: str, text: str, similarity: float, recall: float) -> DataFrame:
    """``docs``, whose columns are numbered, with the hash ``row`` that repeated rows share and the columns ``ADDED``."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "similar")
    row = F.xxhash64(F.col(text), F.col(key))
    texts = docs.select(row.alias("row"), F.col(text).alias("text"))
    _sketches(texts).write.parquet(f"{folder}/texts")
    known = spark.read.parquet(f"{folder}/texts")
    (known.groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.min("row").alias("row"), F.count("*").alias("n_copies"))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    met = components(_candidates(sets.select("set_id", "tokens"), folder, runs_needed(recall)), f"{folder}/met")
    members = sets.select("set_id", "row").join(met.withColumnRenamed("node", "set_id"), "set_id")
    _exact_links(texts, members, similarity).write.parquet(f"{folder}/exact")
    exact = spark.read.parquet(f"{folder}/exact")
    joined = components(exact.select(F.col("set_id").alias("a"), F.col("least").alias("b")), f"{folder}/joined")
    groups = (sets.select("set_id", "n_copies").join(exact.groupBy("set_id").agg(F.sum("links").alias("n_links")), "set_id", "left")
              .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", F.coalesce("root", "set_id").alias("root"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "n_copies"))
    keyed = docs.select(F.col(key).alias("key"), row.alias("row")).distinct().join(known.select("row", "set_id").distinct(), "row").join(groups, "set_id")
    first = keyed.groupBy("root").agg(F.min("key").alias("class_id"), F.min_by("row", F.struct(F.col("key").isNull(), "key", "row")).alias("leader"))
    found = keyed.join(first, "root").select(
        "row", "class_id", "n_links", "n_copies", (F.col("row") == F.col("leader")).alias("leads"))
    return docs.withColumn("row", row).join(found, "row", "left").withColumns({
        "class_id": F.coalesce("class_id", key), "n_links": F.coalesce("n_links", F.lit(0).cast("long")),
        "n_copies": F.coalesce("n_copies", F.lit(1).cast("long")), "leads": F.coalesce("leads", F.lit(True))})


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of similar documents it is in, and how many different texts it is linked to."""
    return link_similar(read_table(spark, root, "documents").select("doc_id", "text")).drop("text", "leads")
