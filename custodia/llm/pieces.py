"""Subword pieces with seeded merge dropout, from an existing SentencePiece BPE vocabulary.

Words are cut into characters, and an agenda holds the neighbouring pairs that the vocabulary can
merge, best first.  Every candidate taken from the agenda passes a keyed hash: at rate ``dropout`` it is
skipped.  The key is made of the seed, the document and the word's place in it, so every occurrence of a word
draws its own merges, while the same seed gives the same pieces on every run and executor.  At rate 0 the pieces are those of the SentencePiece library.  Decoding
joins the pieces' bytes and always returns the text.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.arrays import mix
from custodia.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Segmentations that a Python worker keeps, under a hundred megabytes; others are worked out each time.
CACHED = 300_000
#: Characters up to which a word's segmentations are kept: its merges and skips are then fewer than 64.
SHORT = 16
SPACE = "▁"
#: Characters up to which words are worked out together.
FEW = 32
NONE, OUTSIDE = 1 << 40, 1 << 30


class Vocabulary:
    """Pieces, merges and byte pieces of a SentencePiece BPE model given as bytes.

    Symbols are numbered in the order in which the vocabulary merges them, so the symbol that two
    neighbours make is also their place in the agenda.  Characters outside the vocabulary follow.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model)
        scores, self.bytes, self.decoded = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.decoded.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.decoded.append(b"")
            else:
                scores[piece] = (-model.get_score(i), i)
                self.decoded.append(piece.replace(SPACE, " ").encode())
        ordered = sorted(scores, key=scores.get)
        symbols = {piece: place for place, piece in enumerate(ordered)}
        self.ids = np.array([scores[piece][1] for piece in ordered], np.int32)
        self.size = len(ordered)
        self.characters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece in ordered:
            if len(piece) == 1 and piece != SPACE:
                self.characters[ord(piece)] = symbols[piece]
        # The mark for a space has a meaning of its own in the vocabulary, so in a text it stands as bytes.
        self.characters[ord(" ")] = symbols[SPACE]
        pairs = sorted((symbols[piece[:i]] << 32 | symbols[piece[i:]], symbols[piece]) for piece in ordered
                       for i in range(1, len(piece)) if piece[:i] in symbols and piece[i:] in symbols)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # Characters outside the vocabulary never merge, so words end there and recur more often.
        apart = "".join(re.escape(c) for c in "\n\t\r" if c not in symbols)
        self.words = re.compile(f" *[^ {apart}]+| +" + (f"|[{apart}]" if apart else ""))

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair makes, or ``NONE``."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def cut(self, words: list[str], keys: np.ndarray, limit: int, log: list | None = None) -> list[bytes]:
        """Packed ids of each word; ``limit`` is the dropout rate times 2**32.  With a ``log``, for words of up to
        ``SHORT`` characters, bit ``i`` of a key says whether step ``i`` is skipped, and the log gets each step's
        words, number and value."""
        sizes = np.array([len(word) for word in words])
        out: list = [None] * len(words)
        for low, high in ((0, 8), (8, 16), (16, FEW)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for first in range(0, len(rows), 8192):
                here = rows[first:first + 8192]
                self._cut_together([words[i] for i in here], sizes[here], keys[here], limit, here, out, log)
        for i in np.flatnonzero(sizes > FEW):
            codes = np.frombuffer(words[i].encode("utf-32-le"), np.uint32)
            out[i] = self._packed(self.merge_long(self.characters[codes].tolist(), int(keys[i]), limit))
        return out

    def _packed(self, symbols) -> bytes:
        ids: list[int] = []
        for symbol in symbols:
            ids += [self.ids[symbol]] if symbol < self.size else [self.bytes[b] for b in chr(symbol - self.size).encode()]
        return np.array(ids, np.int32).tobytes()

    def _cut_together(self, words, sizes, keys, limit, rows, out, log) -> None:
        """One agenda per word, as the rows of a matrix; every step takes the best entry of each."""
        width = int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        symbols = np.full(inside.shape, OUTSIDE, np.int64)
        symbols[inside] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        places = np.broadcast_to(np.arange(width), inside.shape).copy()
        agenda = np.full(inside.shape, NONE, np.int64)
        agenda[:, :-1] = self.merge(symbols[:, :-1], symbols[:, 1:])
        done, columns, step = [], np.arange(width - 1), 0
        while len(rows):
            line = np.arange(len(rows))
            at = agenda.argmin(axis=1)
            best = agenda[line, at]
            ended = best == NONE
            if ended.any():
                done.append((rows[ended], symbols[ended]))
                going = ~ended
                rows, symbols, places, agenda, keys = rows[going], symbols[going], places[going], agenda[going], keys[going]
                at, best, line = at[going], best[going], line[:going.sum()]
                if not len(rows):
                    break
            if log is None:
                drop = skipped(keys, best, places[line, at], limit)
            else:
                log.append((rows, np.full(len(rows), step), step_values(best, places[line, at])))
                drop = keys >> np.uint64(step) & np.uint64(1) > 0
                step += 1
            agenda[line[drop], at[drop]] = NONE
            n, at, best = line[~drop], at[~drop], best[~drop]
            symbols[n, at] = best
            # Close the gap that the right part leaves.
            source = columns + (columns > at[:, None])
            for matrix, empty in ((symbols, OUTSIDE), (places, 0)):
                matrix[n, :-1] = np.take_along_axis(matrix[n], source, 1)
                matrix[n, -1] = empty
            agenda[n, :-1] = np.take_along_axis(agenda[n], columns + (columns >= at[:, None]), 1)
            agenda[n, -1] = NONE
            more = at + 1 < width
            agenda[n[more], at[more]] = self.merge(best[more], symbols[n[more], at[more] + 1])
            more = at > 0
            agenda[n[more], at[more] - 1] = self.merge(symbols[n[more], at[more] - 1], best[more])
        for rows, symbols in done:
            inside = symbols != OUTSIDE
            ends = np.cumsum(inside.sum(axis=1)) * 4
            packed = self.ids[np.minimum(symbols[inside], self.size - 1)].tobytes()
            strange = ((symbols >= self.size) & inside).any(axis=1)
            for i, start, stop in zip(rows.tolist(), [0, *ends.tolist()], ends.tolist()):
                out[i] = packed[start:stop]
            for n in np.flatnonzero(strange):
                out[rows[n]] = self._packed(symbols[n][inside[n]].tolist())

    def merge_long(self, symbols: list[int], key: int, limit: int) -> list[int]:
        """The same for one word of any length, with a heap and linked neighbours."""
        n = len(symbols)
        after, before, dead = list(range(1, n + 1)), list(range(-1, n - 1)), -1
        first = self.merge(np.array(symbols[:-1], np.int64), np.array(symbols[1:], np.int64)).tolist()
        agenda = [(best, i, i + 1, symbols[i], symbols[i + 1]) for i, best in enumerate(first) if best < NONE]
        heapq.heapify(agenda)
        while agenda:
            best, left, right, was_left, was_right = heapq.heappop(agenda)
            if (symbols[left], symbols[right]) != (was_left, was_right) or after[left] != right:
                continue
            if skipped(np.array([key], np.uint64), np.array([best]), np.array([left]), limit)[0]:
                continue
            symbols[left], symbols[right] = best, dead
            after[left] = beyond = after[right]
            if beyond < n:
                before[beyond] = left
            for a, b in ((left, beyond), (before[left], left)):
                if a >= 0 and b < n:
                    made = int(self.merge(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if made < NONE:
                        heapq.heappush(agenda, (made, a, b, symbols[a], symbols[b]))
        return [symbol for symbol in symbols if symbol != dead]


class Segmentations:
    """Segmentations of short words that a Python worker has met, and what leads from one to another.

    Each is reached by skipping certain steps.  It knows the steps after the last skip: an occurrence that
    skips none of them has these pieces, and one that does goes on to the segmentation behind that step.
    The draws are those of ``Vocabulary.cut``, so the pieces don't depend on what is kept.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.first = vocabulary, {}
        self.words, self.packed = [], []
        self.starts, self.counts, self.skips = np.zeros(CACHED, np.int64), np.zeros(CACHED, np.int64), np.zeros(CACHED, np.uint64)
        self.used, room = 0, 8 * CACHED
        self.values, self.numbers, self.behind, self.owner = (np.zeros(room, kind) for kind in (np.uint64, np.uint8, np.int32, np.int32))

    def _add(self, words: list[str], skips: np.ndarray) -> np.ndarray:
        """Numbers of new segmentations, for as many of the words as there is room."""
        n = min(len(words), CACHED - len(self.words), (len(self.values) - self.used) // (4 * SHORT))
        if n <= 0:
            return np.zeros(0, np.int64)
        words, skips, log = words[:n], skips[:n], []
        packed = self.vocabulary.cut(words, skips, 0, log)
        row, number, value = (np.concatenate(x) for x in zip(*log)) if log else (np.zeros(0, np.int64),) * 3
        later = skips[row] >> number.astype(np.uint64) == 0
        row, number, value = row[later], number[later], value[later]
        order = np.lexsort((number, row))
        here, new = slice(self.used, self.used + len(row)), np.arange(len(self.words), len(self.words) + n)
        self.values[here], self.numbers[here], self.behind[here], self.owner[here] = value[order], number[order], -1, new[row[order]]
        self.counts[new] = np.bincount(row, minlength=n)
        self.starts[new] = self.used + np.cumsum(self.counts[new]) - self.counts[new]
        self.skips[new] = skips
        self.used += len(row)
        self.words += words
        self.packed += packed
        return new

    def draw(self, words: list[str], keys: np.ndarray, limit: int) -> list[bytes]:
        """What ``Vocabulary.cut`` gives for these words and keys."""
        new = [word for word in dict.fromkeys(words) if word not in self.first and len(word) <= SHORT] if len(self.words) < CACHED else []
        self.first.update(zip(new, self._add(new, np.zeros(len(new), np.uint64)).tolist()))
        known = self.first
        at = np.array([known.get(word, -1) for word in words], np.int64)
        going = np.flatnonzero(at >= 0)
        while limit and len(going):
            counts = self.counts[at[going]]
            ends = np.cumsum(counts)
            steps = np.arange(counts.sum()) + np.repeat(self.starts[at[going]] - ends + counts, counts)
            hits = np.flatnonzero(falls(np.repeat(keys[going], counts), self.values[steps], limit))
            which = np.searchsorted(ends, hits, "right")
            firsts = np.append(True, np.diff(which) > 0)[:len(which)]
            going, steps = going[which[firsts]], steps[hits[firsts]]
            wanted = np.unique(steps[self.behind[steps] < 0])
            if len(wanted) and len(self.words) < CACHED:
                owner = self.owner[wanted]
                new = self._add([self.words[i] for i in owner.tolist()], self.skips[owner] | np.uint64(1) << self.numbers[wanted].astype(np.uint64))
                self.behind[wanted[:len(new)]] = new
            at[going] = self.behind[steps]
            going = going[at[going] >= 0]
        packed = self.packed
        out = [packed[i] if i >= 0 else b"" for i in at.tolist()]
        rest = np.flatnonzero(at < 0)
        for i, ids in zip(rest.tolist(), self.vocabulary.cut([words[i] for i in rest.tolist()], keys[rest], limit)):
            out[i] = ids
        return out


def step_values(merged: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for the merge into symbol ``merged`` whose left part starts at ``places``."""
    return mix(merged.astype(np.uint64) << np.uint64(20) | places.astype(np.uint64))


def falls(keys: np.ndarray, values: np.ndarray, limit: int) -> np.ndarray:
    return mix(keys ^ values) >> np.uint64(32) < np.uint64(limit)


def skipped(keys: np.ndarray, merged: np.ndarray, places: np.ndarray, limit: int) -> np.ndarray:
    """Whether the keyed hash drops the merge into symbol ``merged`` whose left part starts at ``places``."""
    if not limit:
        return np.zeros(len(keys), bool)
    return falls(keys, step_values(merged, places), limit)


_loaded: dict = {}
_known: dict = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per Python worker."""
    if model not in _loaded:
        _loaded[model] = Vocabulary(model)
    return _loaded[model]


def _segmentations(model: bytes) -> Segmentations:
    if model not in _known:
        _known[model] = Segmentations(_vocabulary(model))
    return _known[model]


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", seed: int = 0,
           dropout: float = DROPOUT, output: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in the array column ``output``, which replaces one of that
    name.  ``model`` holds the bytes of the SentencePiece file, a few hundred kilobytes.  A null text has null pieces, an
    empty one none; only rows that are equal in ``key`` and ``text`` are sure to be cut alike."""
    docs = docs.drop(output) if output not in (key, text) else docs
    names = [f"_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    limit = int(dropout * (1 << 32))

    def task(batches):
        vocabulary = _vocabulary(model)
        known = _segmentations(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [vocabulary.words.findall(" " + text) if text else [] for text in part.column(at).to_pylist()]
                sizes = np.array([len(words) for words in texts])
                places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                drawn = part.column(len(names)).to_numpy().view(np.uint64)
                pieces = known.draw([word for words in texts for word in words], word_keys(np.repeat(drawn, sizes), places), limit)
                stops = np.cumsum(sizes).tolist()
                packed = [b"".join(pieces[a:b]) for a, b in zip([0, *stops], stops)]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                lists = pa.compute.if_else(part.column(at).is_null(), pa.scalar(None, lists.type), lists)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*names, "_pieces"])

    rows = docs.toDF(*names).withColumn("_drawn", F.xxhash64(F.lit(seed), names[docs.columns.index(key)], names[at]))
    schema = ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in zip(names, docs.schema.fields))
    return rows.mapInArrow(task, f"{schema}, _pieces array<int>").toDF(*docs.columns, output)


def word_keys(drawn: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key for the skips in each word, from its document's hash and its place there."""
    return mix(drawn ^ mix(places.astype(np.uint64) + np.uint64(1)))


def decode(encoded: DataFrame, model: bytes, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its pieces in ``output``; null pieces decode to null."""
    encoded = encoded.drop(output) if output != pieces else encoded
    names = [f"_{i}" for i in range(len(encoded.columns))]
    at = encoded.columns.index(pieces)

    def task(batches):
        table = _vocabulary(model).decoded
        for batch in batches:
            for part in (batch.slice(first, 512) for first in range(0, batch.num_rows, 512)):
                lists = part.column(at)
                ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                # The first blank is the mark that the first word got when it was encoded.
                texts = [b"".join([table[i] for i in ids[a:b].tolist()])[1:].decode("utf-8", "replace") if known else None
                         for a, b, known in zip(ends, ends[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "_text"])

    schema = ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in zip(names, encoded.schema.fields))
    return encoded.toDF(*names).mapInArrow(task, f"{schema}, _text string").toDF(*encoded.columns, output)


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its pieces under merge dropout, their number, and whether they decode to the text."""
    model = read_model()
    out = decode(encode(read_table(spark, root, "documents").select("doc_id", "text"), model), model)
    return out.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                      F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
