"""Repeated byte strings, removed by sorting suffixes over range partitions.

A suffix array of every position of a large corpus is many times the corpus itself, so the array is
sparse: it holds the suffixes that start at winnowed anchors (see ``anchors``), and of these only the
ones whose leading gram occurs in two documents.  Any two equal strings of the threshold length
contain the same anchors, so none is missed.  Sampled splitters deal the suffixes out by their leading
bytes; each range sorts its suffixes key by key and compares neighbours by their common prefix.  The
few bytes before each suffix travel with it, so strings that start before an anchor are judged too.
Suffixes with equal leading bytes always share a range, so no match crosses a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.anchors import distinct_texts, identified, member, only_chunk, repeated_anchors, tags
from custodia.llm.arrays import (BASE, BYTE_VALUES, LAST, dealt, gram_hashes, mix, prefix_sums, text_slices, unpack,
                                 winnowed)
from custodia.sources.tables import read_table

LENGTH = 50
SEED_BYTES = 24
#: One document in this many gives the leading bytes from which splitters are taken.  Splitters only
#: balance the ranges; the result does not depend on them.
SAMPLE_DOCS = 64


def _anchors(data, offsets, seed, reach):
    """Positions and hashes of the anchors of a slice of texts, the text of each, and how many positions from there on it
    stands for."""
    grams = gram_hashes(prefix_sums(BYTE_VALUES[data]), seed)
    for back in range(1, seed):
        cut = offsets[1:-1] - back
        grams[cut[(cut >= 0) & (cut < len(grams))]] = LAST
    at = np.flatnonzero(winnowed(grams, reach) & (grams != LAST))
    doc = np.searchsorted(offsets, at, "right") - 1
    # Inside a long run of one byte every position is an anchor with the same surroundings: one stands for all.
    changes = np.flatnonzero(data[1:] != data[:-1]) + 1
    low, high = at - reach, at + reach - 1 + seed
    inside = (low >= offsets[doc]) & (high <= offsets[doc + 1])
    inside[inside] = np.searchsorted(changes, low[inside], "right") == np.searchsorted(changes, high[inside] - 1, "right")
    inside[1:] &= at[1:] == at[:-1] + 1
    inside[:1] = False
    heads = np.flatnonzero(~inside)
    return at[heads], grams[at[heads]], doc[heads], np.diff(np.append(heads, len(at))).astype(np.int32)


def _leading(right: np.ndarray) -> np.ndarray:
    """The first eight bytes as a number that sorts like them."""
    return np.ascontiguousarray(right[:, :8]).view(">u8").ravel().astype(np.uint64)


def _splitters(rows: DataFrame, ranges: int, seed: int, reach: int) -> np.ndarray:
    """Leading bytes that cut the sampled suffixes into ranges of about equal size."""
    def lead(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("_text")):
                at, *_ = _anchors(data, offsets, seed, reach)
                padded = np.append(data, np.zeros(8, np.uint8))
                right = np.lib.stride_tricks.sliding_window_view(padded, 8)[at]
                yield pa.RecordBatch.from_arrays([pa.array((_leading(right) >> np.uint64(1)).astype(np.int64))], ["lead"])

    shares = [i / ranges for i in range(1, ranges)]
    sample = rows.where(F.pmod("_rid", F.lit(SAMPLE_DOCS)) == 0).select("_text").mapInArrow(lead, "lead long")
    found = sample.agg(F.percentile_approx("lead", shares, 10_000)).first()[0] if shares else None
    return np.unique(np.array(found or [], np.int64).astype(np.uint64) << np.uint64(1))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                            seed: int = SEED_BYTES, shards: int | None = None) -> DataFrame:
    """``docs`` without ``text``, with the columns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Texts are UTF-8 bytes.  Every byte goes that is covered by a string of ``length`` bytes which also
    starts in a document with a smaller ``key``; strings are judged on the input and never cross
    documents.  ``kept`` is binary, as a cut may fall inside a character; ``n_spans`` counts maximal
    removed runs.  A null text is empty.  ``key`` is an integer; a null key comes last; documents with
    equal keys keep what only they share; repeated rows get equal results.  The added columns replace
    columns of these names.  ``shards`` (the shuffle partitions by default) should leave each shard
    some ten megabytes of text.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*[name for name in added if name not in (key, text)])
    rows = identified(docs, key, text, shards)
    left = length - seed
    reach = left + 1
    splitters = _splitters(rows, shards, seed, reach)
    whole = (1 << reach) - 1

    def choose(data, offsets):
        _, grams, doc, _ = _anchors(data, offsets, seed, reach)
        return grams, doc

    def suffixes(table: pa.Table, anchors: pa.Table) -> pa.Table:
        wanted = np.sort(unpack(anchors["tag"], np.uint64))
        if not len(wanted) or not table.num_rows:
            return sent.empty_table()
        shard = table["_shard"][0].as_py()
        texts, _ = distinct_texts(table)
        rids, orders = texts["_rid"].to_numpy(), texts["_order"].to_numpy()
        found = []
        for first, _, data, offsets in text_slices(only_chunk(texts["_text"])):
            at, grams, doc, run = _anchors(data, offsets, seed, reach)
            hit = member(tags(grams, rids[first + doc]), wanted)
            at, doc, run = at[hit], doc[hit], run[hit]
            padded = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(length, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, left + length)[at]
            before = np.minimum(at - offsets[doc], left)
            after = np.minimum(offsets[doc + 1] - at, length)
            for short, cell in ((before < left, lambda n, w: w < left - before[n][:, None]),
                                (after < length, lambda n, w: w >= left + after[n][:, None])):
                n = np.flatnonzero(short)  # bytes of neighbouring texts
                around[n] = np.where(cell(n, np.arange(left + length)), 0, around[n])
            found.append((around, before.astype(np.uint8), after.astype(np.uint8), first + doc, at - offsets[doc], run))
        around, before, after, doc, start, run = (np.concatenate(x) for x in zip(*found))
        # Of equal surroundings in this shard, the smallest document stands for all others.
        hashes = np.zeros(len(doc), np.uint64)
        for column in (*around.T, before, after):
            hashes = hashes * BASE + BYTE_VALUES[column]
        by_hash = np.lexsort((orders[doc], hashes))
        begin = np.append(True, hashes[by_hash][1:] != hashes[by_hash][:-1]) if len(doc) else np.zeros(0, bool)
        least = np.maximum.accumulate(np.where(begin, np.arange(len(doc)), 0))
        later = orders[doc[by_hash]] > orders[doc[by_hash[least]]]
        # In the order of the documents, so that places compress.
        rows, open_, settled = [], np.sort(by_hash[~later]), np.sort(by_hash[later])
        if len(open_):
            bucket = np.searchsorted(splitters, _leading(around[open_, left:]), "right").astype(np.int32)
            rows += [{"shard": shard, **row, "around": pa.compress(row["around"], "zstd", asbytes=True)} for row in dealt(
                bucket, around=around[open_], before=before[open_], after=after[open_], order=orders[doc[open_]],
                doc=doc[open_].astype(np.int32), start=start[open_].astype(np.int32), run=run[open_])]
        if len(settled):
            full = offsets_of(before[settled].astype(int), after[settled].astype(int))
            rows.append({"shard": shard, "bucket": shard, "doc": doc[settled].astype(np.int32).tobytes(),
                         "start": start[settled].astype(np.int32).tobytes(), "run": run[settled].tobytes(), "order": full.tobytes()})
        return pa.Table.from_pylist(rows, schema=sent)

    def offsets_of(before, after):
        """Bits of the strings that lie inside the document: bit n is the string starting n bytes before."""
        low = np.maximum(length - after, 0)
        return np.where(before >= low, (1 << (before + 1)) - (1 << low), 0).astype(np.int64)

    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(pa.compute.is_null(table["around"])).select(["shard", "doc", "start", "run", "order"])
        settled = settled.rename_columns(back.names).cast(back)
        table = table.filter(pa.compute.is_valid(table["around"]))
        if not table.num_rows:
            return settled
        width = left + length
        around = np.concatenate([np.frombuffer(pa.decompress(packed, len(one) * width, "zstd"), np.uint8).reshape(-1, width)
                                 for packed, one in zip(table["around"].to_pylist(), table["before"].to_pylist())])
        before, after = (unpack(table[x], np.uint8).astype(int) for x in ("before", "after"))
        order = unpack(table["order"], np.int64)
        padded = np.zeros((len(around), -(-length // 8) * 8), np.uint8)
        padded[:, :length] = around[:, left:]
        sorted_ = np.lexsort(padded.view(">u8").T[::-1])  # key by key, the leading bytes first
        right = around[sorted_, left:]
        equal = right[1:] == right[:-1]
        common = np.where(equal.all(axis=1), length, equal.argmin(axis=1))
        around, before, after, order = around[sorted_], before[sorted_], after[sorted_], order[sorted_]
        bits = np.zeros(len(order), np.int64)
        reversed_left = np.zeros(len(order), np.uint64)
        for back_by in range(reach):
            if back_by:
                reversed_left = reversed_left * BASE + BYTE_VALUES[around[:, left - back_by]]
            group = np.append(0, np.cumsum(common < length - back_by)).astype(np.uint64)
            here = np.flatnonzero((before >= back_by) & (after >= length - back_by))
            if not len(here):
                continue
            strings = mix(group[here] * BASE ^ mix(reversed_left[here]))
            by_string = np.argsort(strings)
            starts = np.flatnonzero(np.append(True, strings[by_string][1:] != strings[by_string][:-1]))
            least = np.repeat(np.minimum.reduceat(order[here[by_string]], starts), np.diff(np.append(starts, len(here))))
            later = here[by_string[order[here[by_string]] > least]]
            bits[later] |= 1 << back_by
        hit = np.flatnonzero(bits)
        sizes = [len(x) // 4 for x in table["doc"].to_pylist()]
        shard = np.repeat(table["shard"].to_numpy(), sizes)[sorted_][hit]
        doc, start, run = (unpack(table[x], np.int32)[sorted_][hit] for x in ("doc", "start", "run"))
        found = [{"shard": row.pop("bucket"), **row} for row in dealt(shard, doc=doc, start=start, run=run, bits=bits[hit])]
        return pa.concat_tables([pa.Table.from_pylist(found, schema=back), settled])

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        texts, place = distinct_texts(table)
        doc, start, run = (unpack(repeats[x], np.int32) for x in ("doc", "start", "run"))
        by_doc, bits = np.argsort(doc, kind="stable"), unpack(repeats["bits"], np.int64)
        doc, start, run, bits = doc[by_doc], start[by_doc], run[by_doc], bits[by_doc]
        kept, counts = [], []
        for first, last, data, offsets in text_slices(only_chunk(texts["_text"])):
            lo, hi = np.searchsorted(doc, [first, last])
            at, some, runs = offsets[doc[lo:hi] - first] + start[lo:hi], bits[lo:hi], run[lo:hi]
            # A string that starts at each position of a run covers all bytes from the first to the end of the last.
            covers = np.zeros(len(data) + 1, np.int64)
            for back_by in range(reach):
                here = some >> back_by & 1 == 1
                begin = at[here] - back_by
                covers += np.bincount(begin, minlength=len(covers)) - np.bincount(begin + runs[here] - 1 + length, minlength=len(covers))
            gone = np.cumsum(covers)[:-1] > 0
            heads = gone.copy()
            heads[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            heads[edges] = gone[edges]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, heads))
            counts.append((np.diff(offsets), removed, spans))
            kept.append(data[~gone])
        n_bytes, removed, spans = (np.concatenate(x).astype(np.int64) for x in zip(*counts))
        at = pa.array(place)
        remains = pa.Array.from_buffers(pa.large_binary(), len(n_bytes), [
            None, pa.py_buffer(np.append(0, np.cumsum(n_bytes - removed)).tobytes()),
            pa.py_buffer(np.concatenate(kept).tobytes())]).cast(pa.binary())
        columns = [*(table[name] for name in passed), *(pa.array(x).take(at) for x in (n_bytes, removed, spans)), remains.take(at)]
        return pa.Table.from_arrays(columns, [*passed, *added])

    sent = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("around", pa.binary()), ("before", pa.binary()),
                      ("after", pa.binary()), ("order", pa.binary()), ("doc", pa.binary()), ("start", pa.binary()), ("run", pa.binary())])
    back = pa.schema([("shard", pa.int32()), ("doc", pa.binary()), ("start", pa.binary()), ("run", pa.binary()), ("bits", pa.binary())])
    others = [name for name in docs.columns if name != text]
    passed = [f"_{docs.columns.index(name)}" for name in others]
    by_shard = rows.groupBy("_shard")
    found = by_shard.cogroup(repeated_anchors(rows, choose, shards, within=False).groupBy("bucket")).applyInArrow(
        suffixes, "shard int, bucket int, around binary, before binary, after binary, order binary, doc binary, start binary, run binary")
    repeats = found.groupBy("bucket").applyInArrow(compare, "shard int, doc binary, start binary, run binary, bits binary")
    schema = ", ".join([f"{name} {docs.schema[other].dataType.simpleString()}" for name, other in zip(passed, others)]
                       + ["n_bytes long", "n_removed long", "n_spans long", "kept binary"])
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(remove, schema).toDF(*others, *added)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and a digest of the bytes that remain."""
    out = remove_repeated_strings(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
