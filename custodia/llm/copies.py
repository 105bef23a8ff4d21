"""Sketches that tell copies and near copies of a text, and one text for each set of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.arrays import BYTE_VALUES, SOLID, gram_hashes, mix, prefix_sums, span_hashes, text_slices, word_spans

SHINGLE_WORDS = 5


def sketches(column: pa.Array, count: int = 1) -> np.ndarray:
    """For each text, under ``count`` hash functions, the least hash of five neighbouring words.  Copies share all, near
    copies most, and other texts hardly ever one.  A shorter text has the hash of its bytes."""
    parts = [np.zeros((0, count), np.uint64)]
    for _, _, data, offsets in text_slices(column):
        starts, stops, at = word_spans(data, offsets, SOLID)
        sums = prefix_sums(BYTE_VALUES[data])
        grams = gram_hashes(prefix_sums(span_hashes(sums, starts, stops)), SHINGLE_WORDS)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        here = np.flatnonzero(doc[:len(grams)] == doc[len(doc) - len(grams):])
        least = np.repeat(span_hashes(sums, offsets[:-1], offsets[1:])[:, None], count, axis=1)
        if len(here):
            heads = np.flatnonzero(np.append(True, np.diff(doc[here]) > 0))
            for i in range(count):
                hashes = grams[here] if i == 0 else mix(grams[here] ^ np.uint64(i))
                least[doc[here][heads], i] = np.minimum.reduceat(hashes, heads)
        parts.append(least)
    return np.concatenate(parts)


def one_of_copies(rows: DataFrame, sketch: str, count: int) -> DataFrame:
    """One of the ``rows`` for each set of near copies, told by the array ``sketch`` of ``count`` hashes.  Every step keeps the
    least row of those that share one hash, so few are left of a set that is large and varied."""
    for i in range(count):
        least = F.min(F.struct(*rows.columns)).alias("least")
        rows = rows.groupBy(F.col(sketch)[i].alias("_shared")).agg(least).select("least.*")
    return rows
