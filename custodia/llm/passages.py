"""Repeated passages: every run of words that already stood earlier in the corpus is cut out.

Seed and extend: passages are found from winnowed anchors (short word grams, see ``anchors``).  Where
an anchor repeats, it is extended both ways to every full window of words around it; the windows are
compared by hash, and overlapping repeats join to maximal ones.  Each anchor covers all windows that
chose it, so no repeat of the threshold length is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.anchors import distinct_texts, identified, member, only_chunk, repeated_anchors, tags
from custodia.llm.arrays import (BYTE_VALUES, LAST, SOLID, dealt, gram_hashes, prefix_sums, sliding, span_hashes,
                                 text_slices, unpack, winnowed, word_spans)
from custodia.sources.tables import read_table

WINDOW_WORDS = 20
SEED_WORDS = 8


def _word_sums(data, offsets):
    """Prefix sums over word hashes, and the text of each word."""
    starts, stops, at = word_spans(data, offsets, SOLID)
    words = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, stops)
    return prefix_sums(words), np.repeat(np.arange(len(offsets) - 1), np.diff(at)), at


def _seeds(sums, doc, seed):
    grams = gram_hashes(sums, seed)
    grams[doc[:len(grams)] != doc[seed - 1:]] = LAST
    return grams


def _settle(hashes, order, rid, start):
    """Sorts occurrences of windows; which have an earlier one (smaller id, or earlier in the same
    document), and which may still find one elsewhere."""
    at = np.lexsort((start, rid, order, hashes))
    hashes, order, rid = hashes[at], order[at], rid[at]
    same = np.zeros(len(at), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
    later = order > order[begin]
    later[1:] |= same[1:] & (rid[1:] == rid[:-1])
    return at, later


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                          seed: int = SEED_WORDS, shards: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed`` added.

    A word goes if one of the windows of ``window`` words over it also starts earlier: in a document
    with a smaller ``key``, or before in the same document.  Windows are judged on the input.  Words
    are runs without white space; what stood between kept words stays.  ``key`` is an integer; a null
    key comes last; documents with equal keys don't count as earlier than each other; repeated rows
    get equal results.  A null text has no words and stays null.  ``n_words`` and ``n_removed``
    replace columns of these names.  ``shards`` (the shuffle partitions by default) should leave each
    shard some ten megabytes of text.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed")
    rows = identified(docs, key, text, shards)
    reach = window - seed + 1

    def choose(data, offsets):
        sums, doc, _ = _word_sums(data, offsets)
        grams = _seeds(sums, doc, seed)
        chosen = np.flatnonzero(winnowed(grams, reach) & (grams != LAST))
        return grams[chosen], doc[chosen]

    def extend(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        wanted = np.sort(unpack(anchors["tag"], np.uint64))
        if not len(wanted) or not texts.num_rows:
            return sent.empty_table()
        shard = texts["_shard"][0].as_py()
        texts, _ = distinct_texts(texts)
        rids, orders = texts["_rid"].to_numpy(), texts["_order"].to_numpy()
        found = []
        for first, _, data, offsets in text_slices(only_chunk(texts["_text"])):
            sums, doc, at = _word_sums(data, offsets)
            least = sliding(_seeds(sums, doc, seed), reach)
            if not len(least):
                continue
            head = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (doc[1:len(least)] != doc[:len(least) - 1])))
            hit = np.repeat(member(tags(least[head], rids[first + doc[head]]), wanted), np.diff(np.append(head, len(least))))
            here = np.flatnonzero(hit & (doc[:len(least)] == doc[window - 1:]))
            found.append((gram_hashes(sums, window)[here], first + doc[here], here - at[doc[here]]))
        if not found:
            return sent.empty_table()
        hashes, doc, start = (np.concatenate(x) for x in zip(*found))
        at, later = _settle(hashes, orders[doc], rids[doc], start)
        doc, start, open_ = doc.astype(np.int32), start.astype(np.int32), np.sort(at[~later])
        later = np.sort(at[later])  # in the order of the documents, so that places compress
        rows = [{"shard": shard, **row} for row in dealt(
            (hashes[open_] % np.uint64(shards)).astype(np.int32), hash=hashes[open_], order=orders[doc[open_]],
            doc=doc[open_], start=start[open_])]
        if len(later):
            rows.append({"shard": shard, "bucket": shard, "hash": None, "order": None,
                         "doc": doc[later].tobytes(), "start": start[later].tobytes()})
        return pa.Table.from_pylist(rows, schema=sent)

    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(pa.compute.is_null(table["hash"])).select(["shard", "doc", "start"])
        table = table.filter(pa.compute.is_valid(table["hash"]))
        if not table.num_rows:
            return settled.rename_columns(back.names).cast(back)
        sizes = [len(x) // 4 for x in table["doc"].to_pylist()]
        shard = np.repeat(table["shard"].to_numpy(), sizes)
        doc, start = unpack(table["doc"], np.int32), unpack(table["start"], np.int32)
        rid = shard.astype(np.int64) << 32 | doc
        at, later = _settle(unpack(table["hash"], np.uint64), unpack(table["order"], np.int64), rid, start)
        at = at[later]
        rows = [{"shard": row["bucket"], "doc": row["doc"], "start": row["start"]}
                for row in dealt(shard[at], doc=doc[at], start=start[at])]
        return pa.concat_tables([pa.Table.from_pylist(rows, schema=back), settled.cast(back)])

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        texts, place = distinct_texts(table)
        doc, start = unpack(repeats["doc"], np.int32), unpack(repeats["start"], np.int32)
        by_doc = np.argsort(doc, kind="stable")
        doc, start = doc[by_doc], start[by_doc]
        kept, counts, removed = [], [], []
        for first, last, data, offsets in text_slices(only_chunk(texts["_text"])):
            starts, stops, at = word_spans(data, offsets, SOLID)
            lo, hi = np.searchsorted(doc, [first, last])
            begin = at[doc[lo:hi] - first] + start[lo:hi]
            opened = np.cumsum(np.bincount(begin, minlength=len(starts) + window))
            gone = (opened - np.append(np.zeros(window, np.int64), opened[:-window]))[:len(starts)] > 0
            total = np.append(0, np.cumsum(gone))
            counts.append(np.diff(at))
            removed.append(total[at[1:]] - total[at[:-1]])
            # A removed word goes with the white space after it, up to the next word or the end of its text.
            step = np.zeros(len(data) + 1, np.int64)
            after = np.minimum(np.append(starts[1:], len(data)), offsets[1:][np.repeat(np.arange(last - first), np.diff(at))])
            step[starts[gone]] += 1
            np.subtract.at(step, after[gone], 1)
            keep = np.cumsum(step[:-1]) == 0
            length = np.append(0, np.cumsum(keep))[offsets]
            kept.append((data[keep], np.diff(length)))
        lengths = np.concatenate([x for _, x in kept])
        joined = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int64).tobytes()),
            pa.py_buffer(np.concatenate([x for x, _ in kept]).tobytes())]).cast(pa.large_string()).cast(pa.string())
        at = pa.array(place)
        null = pa.compute.is_null(table["_text"])
        out = {name: None if name == text_column else table[name] for name in names}
        out[text_column] = pa.compute.if_else(null, pa.scalar(None, pa.string()), joined.take(at))
        out["n_words"] = pa.array(np.concatenate(counts).astype(np.int64)).take(at)
        out["n_removed"] = pa.array(np.concatenate(removed).astype(np.int64)).take(at)
        return pa.table(out)

    sent = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("hash", pa.binary()), ("order", pa.binary()),
                      ("doc", pa.binary()), ("start", pa.binary())])
    back = pa.schema([("shard", pa.int32()), ("doc", pa.binary()), ("start", pa.binary())])
    names = [f"_{i}" for i in range(len(docs.columns))]
    text_column = names[docs.columns.index(text)]
    by_shard = rows.groupBy("_shard")
    windows = by_shard.cogroup(repeated_anchors(rows, choose, shards, within=True).groupBy("bucket")).applyInArrow(
        extend, "shard int, bucket int, hash binary, order binary, doc binary, start binary")
    repeats = windows.groupBy("bucket").applyInArrow(compare, "shard int, doc binary, start binary")
    schema = ", ".join([f"{name} {kind}" for name, (_, kind) in zip(names, docs.dtypes)]) + ", n_words long, n_removed long"
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(cut, schema).toDF(*docs.columns, "n_words", "n_removed")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the kept words joined by one space."""
    cut = cut_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
