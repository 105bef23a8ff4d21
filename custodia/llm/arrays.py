"""Array arithmetic on Arrow text columns: words, hashes of spans, sliding minima, packed rows.

Tasks see texts as one byte array per slice of a batch, so the cost per text is a few vectorised
passes instead of a Python loop over words.  Hashes are 64-bit polynomials over tokens, computed
from prefix sums, so the hash of any span is one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 19
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        size = max(n, 2 * SLICE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit token values, one longer than the input."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Mixed hashes of the token spans ``[start, stop)``; equal spans have equal hashes."""
    return mix((sums[stops] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` tokens from every position on."""
    n = max(0, len(sums) - size)
    return mix((sums[size:] - sums[:n]) * powers(INVERSE, n)) if n else np.zeros(0, np.uint64)


def sliding(values: np.ndarray, width: int, better=np.minimum) -> np.ndarray:
    """The best of every ``width`` neighbouring values (``len - width + 1`` of them)."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = better(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return better(values[:-rest], values[rest:]) if rest else values


def winnowed(grams: np.ndarray, width: int) -> np.ndarray:
    """Which grams are the least of some ``width`` neighbouring grams (ties all count)."""
    if len(grams) <= width:
        return grams == grams.min() if len(grams) else np.zeros(0, bool)
    least = sliding(grams, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return grams == sliding(padded, width, np.maximum)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: first row, last row + 1, their
    bytes, and each row's offset in them.  Nulls are empty.  A longer text is a slice of its own."""
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the maximal runs of bytes for which the table ``inside`` is true, and for
    each text the number of words before it (one longer than the texts).  Words end with their text."""
    wordy = np.zeros(len(data) + 2, bool)
    wordy[1:-1] = inside[data]
    before, after = wordy[:-2].copy(), wordy[2:].copy()
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    here = wordy[1:-1]
    starts, stops = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def byte_class(allowed) -> np.ndarray:
    """Lookup table over the 256 byte values."""
    table = np.zeros(256, bool)
    table[list(allowed)] = True
    return table


#: Runs of anything but blanks, tabs, line ends, vertical tabs and form feeds.
SOLID = byte_class(set(range(256)) - {0x20, *range(0x09, 0x0E)})


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpack(column, dtype) -> np.ndarray:
    """Concatenate the arrays packed in a binary column."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def dealt(bucket: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """One dictionary of packed columns for each bucket that has rows."""
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    columns = {name: column[order] for name, column in columns.items()}
    for value, start, stop in zip(values.tolist(), starts, [*starts[1:], len(order)]):
        yield {"bucket": value, **{name: pack(column[start:stop]) for name, column in columns.items()}}
