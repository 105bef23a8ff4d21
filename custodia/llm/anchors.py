"""Which content-chosen anchors of a corpus occur more than once, found without sending texts.

An anchor is the least gram hash of some window of neighbouring grams (winnowing), so two equal
passages that are long enough choose the same anchors wherever they stand.  Tasks send only packed
anchor hashes.  Copies that one task sees itself are settled there and only one of them is compared
with other tasks, so an anchor that a third of all texts share is a few rows per task, not a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.arrays import dealt, mix, pack, text_slices, unpack

FLUSH = 1_000_000
LAST_ORDER = (1 << 63) - 1

#: What a task found out about an anchor before sending it.
ALONE, SEEN_TWICE, SETTLED, DROPPED = 0, 1, 2, 3


def identified(docs: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """``docs`` with internal columns: ``_rid`` (identity of the id and text, shared by repeated rows),
    ``_order`` (the id; null last), ``_text`` and ``_shard``.  Columns other than the text keep their place
    as ``_0, _1, ...`` so that no name can clash."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    key, text = F.col(f"_{docs.columns.index(key)}"), F.col(names.pop(at))
    rid = F.xxhash64(F.coalesce(text, F.lit("")), key)
    return docs.toDF(*[f"_{i}" for i in range(len(docs.columns))]).select(
        *names, rid.alias("_rid"), F.coalesce(key.cast("long"), F.lit(LAST_ORDER)).alias("_order"), text.alias("_text"),
        F.pmod(rid, F.lit(shards)).cast("int").alias("_shard"))


def shortened(keys: np.ndarray) -> np.ndarray:
    """Five bytes of an anchor hash.  With the bucket they tell the anchors of a bucket apart; a chance
    match only means that an anchor is looked at more closely."""
    return keys >> np.uint64(24)


def tags(keys: np.ndarray, rids: np.ndarray) -> np.ndarray:
    """One hash for an anchor in a document."""
    return mix(shortened(keys) ^ mix(rids.view(np.uint64)))


def repeated_anchors(docs: DataFrame, choose: Callable, shards: int, within: bool) -> DataFrame:
    """Packed ``tag`` hashes per ``bucket`` (the shard of the document) of every anchor that occurs in
    two documents, or, with ``within``, twice anywhere.  ``choose(data, offsets)`` gives the anchor
    hashes of a slice of texts and the text each belongs to."""

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        keys, rids = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)  # the same anchor in the same document
        again[1:] = (keys[order[1:]] == keys[order[:-1]]) & (rids[order[1:]] == rids[order[:-1]])
        twice = np.zeros(len(keys), bool)
        if within:
            twice[:-1] = again[1:]
        order, twice = order[~again], twice[~again]
        first = np.append(True, keys[order[1:]] != keys[order[:-1]])
        starts = np.flatnonzero(first)
        shared = np.diff(np.append(starts, len(order))) > 1
        state = np.full(len(keys), DROPPED, np.uint8)
        state[order] = SETTLED
        state[order[starts]] = np.where(shared | np.logical_or.reduceat(twice, starts), SEEN_TWICE, ALONE)
        # In the order of the documents, so that their ids compress.
        sent_on = state != DROPPED
        keys, rids, state = keys[sent_on], rids[sent_on], state[sent_on]
        target = np.where(state == SETTLED, mix(rids.view(np.uint64)), keys) % np.uint64(shards)
        short = shortened(keys).view(np.uint8).reshape(-1, 8)[:, :5]
        rows = list(dealt(target.astype(np.int32), key=short, rid=rids, state=state))
        yield pa.RecordBatch.from_pylist(rows, schema=sent)

    def send(batches):
        held, size = [], 0
        for batch in batches:
            rids = batch.column("_rid").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column("_text")):
                keys, owner = choose(data, offsets)
                if len(keys):
                    held.append((keys, rids[first:last][owner]))
                    size += len(keys)
                if size > FLUSH:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    def compare(table: pa.Table) -> pa.Table:
        rids = unpack(table["rid"], np.int64)
        keys = np.zeros((len(rids), 8), np.uint8)
        keys[:, :5] = unpack(table["key"], np.uint8).reshape(-1, 5)
        keys = keys.view(np.uint64).ravel()
        state = unpack(table["state"], np.uint8)
        order = np.argsort(keys, kind="stable")
        order = order[state[order] != SETTLED]
        first = np.ones(len(order), bool)
        first[1:] = keys[order][1:] != keys[order][:-1]
        starts = np.flatnonzero(first)
        found = np.zeros(0, np.int64)
        if len(order):
            sizes = np.diff(np.append(starts, len(order)))
            repeats = (sizes > 1) | np.logical_or.reduceat(state[order] == SEEN_TWICE, starts)
            found = order[np.repeat(repeats, sizes)]
        found = np.concatenate([found, np.flatnonzero(state == SETTLED)])
        shard = np.mod(rids[found], shards).astype(np.int32)
        return pa.Table.from_pylist(list(dealt(shard, tag=tags(keys[found] << np.uint64(24), rids[found]))), schema=kept)

    sent = pa.schema([("bucket", pa.int32()), ("key", pa.binary()), ("rid", pa.binary()), ("state", pa.binary())])
    kept = pa.schema([("bucket", pa.int32()), ("tag", pa.binary())])
    return (docs.select("_rid", "_text").mapInArrow(send, "bucket int, key binary, rid binary, state binary")
            .groupBy("bucket").applyInArrow(compare, "bucket int, tag binary"))


def distinct_texts(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The different documents of a shard in a fixed order, and for every row its place among them."""
    _, index, place = np.unique(table["_rid"].to_numpy(), return_index=True, return_inverse=True)
    return table.select(["_rid", "_order", "_text"]).take(pa.array(index)).combine_chunks(), place


def only_chunk(column) -> pa.Array:
    """A table column as one array."""
    column = column.combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) and column.num_chunks else (
        pa.array([], column.type) if isinstance(column, pa.ChunkedArray) else column)


def member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[at] == values
