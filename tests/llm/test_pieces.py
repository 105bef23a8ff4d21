"""Pieces against the SentencePiece library and as exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest

TEXTS = ["The quick brown fox", " a  b", "a ", "", "\n\n x\ty\r\n", "été 和和 ﬁ", "▁ mark ▁x", "\0", "<s> </s> <0x41>",
         "  " * 20 + "deep", "aaaa" * 50, "unbelievable antidisestablishmentarianism", "x=1;y=2"]


@pytest.fixture(scope="module")
def model():
    from custodia.llm.pieces import read_model

    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_without_dropout_pieces_are_the_librarys(model, data_dir):
    import pyarrow.parquet as pq
    from sentencepiece import SentencePieceProcessor

    from custodia.llm.pieces import Vocabulary

    own, library = Vocabulary(model), SentencePieceProcessor(model_proto=model)
    texts = pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist()
    for text in [t for t in TEXTS if t and "▁" not in t] + texts:
        words = own.words.findall(" " + text)
        ids = b"".join(own.cut(words, np.zeros(len(words), np.uint64), 0))
        assert memoryview(ids).cast("i").tolist() == library.encode(text), text[:50]


def test_dropout_varies_and_decodes(spark, model):
    from custodia.llm.pieces import decode, encode

    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None])] + [(None, "no id", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    outs = [decode(encode(docs, model, seed=seed, dropout=0.3), model).collect() for seed in (1, 1, 2)]
    assert all(row.decoded == row.text for out in outs for row in out)
    assert all((row.pieces is None) == (row.text is None) for row in outs[0])
    assert outs[0] == outs[1] != outs[2]
    assert encode(docs.limit(0), model).collect() == []


def test_short_and_long_words_follow_one_rule(model):
    import random

    from custodia.llm.pieces import Vocabulary

    own, pick = Vocabulary(model), random.Random(1)
    words = ["".join(pick.choice(" theandoingséx▁") for _ in range(pick.randint(1, 32))) for _ in range(500)]
    keys = np.arange(len(words), dtype=np.uint64)
    for limit in (0, 1 << 30):
        together = own.cut(words, keys, limit)
        for word, key, ids in zip(words, keys, together):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            assert own._packed(own.merge_long(own.characters[codes].tolist(), int(key), limit)) == ids


def test_every_occurrence_draws_its_own_merges(spark, model):
    from custodia.llm.pieces import decode, encode

    # Made up for the test: one word, many times in each of a few documents.
    docs = spark.createDataFrame([(i, " ".join(["internationalize"] * 400)) for i in range(3)], "doc_id long, text string")
    rows = decode(encode(docs, model), model).collect()
    assert all(row.decoded == row.text for row in rows) and len({tuple(row.pieces) for row in rows}) == 3
    one = decode(encode(docs.limit(1), model), model).first().pieces
    assert one in [row.pieces for row in rows]
    ends = spark.createDataFrame([(i, "understanding " * 400) for i in range(3)], "doc_id long, text string")
    for row in encode(ends, model).collect():
        starts = [i for i, piece in enumerate(row.pieces) if _begins(model, piece)]
        assert len({tuple(row.pieces[a:b]) for a, b in zip(starts, starts[1:])}) > 5


def _begins(model, piece):
    from custodia.llm.pieces import _vocabulary

    return _vocabulary(model).decoded[piece].startswith(b" ")


def test_kept_segmentations_are_those_of_a_direct_cut(model, monkeypatch):
    import random

    from custodia.llm import pieces

    pick = random.Random(2)
    words = ["".join(pick.choice(" theandoingséx▁") for _ in range(pick.randint(1, 40))) for _ in range(300)] * 20 + [" understanding"] * 3000
    keys = pieces.mix(np.arange(len(words), dtype=np.uint64))
    own = pieces.Vocabulary(model)
    for room in (pieces.CACHED, 500):
        monkeypatch.setattr(pieces, "CACHED", room)
        for limit in (0, 1 << 29, 1 << 31):
            kept = pieces.Segmentations(own)
            for _ in range(2):
                assert kept.draw(words, keys, limit) == own.cut(words, keys, limit)
            assert kept.draw([], keys[:0], limit) == []
