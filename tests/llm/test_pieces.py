"""SentencePiece tokens against the library's own encode and decode, on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from ledgerlake.llm import pieces

# Made up for the test: control strings, markers and broken-looking text stand in them on purpose.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "  two  spaces   here  ", "▁marker▁ in ▁▁text▁", "line\nbreaks\t and\r\ntabs \n", "no break 　wide",
         "naïve café 数据 данные 👩‍👩‍👧 é", "nul\x00byte", "<s> control </s> <unk> <0x0A>", "x" * 3000, " " * 500 + "end", "the the the the"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 60, "group_bytes": 100}])
def test_tokens_and_texts(spark, model, sizes):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("aab e\n▁é") for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(i % 70, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (5, " a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block long").repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(((i, library.encode(t or "")) for i, t, *_ in rows), key=order)
    tokens = pieces.encoded(docs, model, **sizes)
    assert sorted(((r.doc_id, r.ids) for r in tokens.collect()), key=order) == want
    back = pieces.decoded(tokens.withColumn("text", tokens.doc_id), model)
    for texts in (back, pieces.encoded(docs, model, decoded_col="text", **sizes)):
        assert sorted(((r.doc_id, r.ids, r.text) for r in texts.collect()), key=order) == [(i, ids, library.decode(ids)) for i, ids in want]


def test_no_rows_and_null_tokens(spark, model):
    assert pieces.encoded(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
    assert [r.text for r in pieces.decoded(spark.createDataFrame([(None,), ([],)], "ids array<int>"), model).collect()] == [None, ""]


def test_models_that_join_words_are_refused(tmp_path, model):
    from sentencepiece import sentencepiece_model_pb2

    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.pieces[500].piece = "of▁the"
    (tmp_path / "joined.model").write_bytes(changed.SerializeToString())
    with pytest.raises(ValueError, match="across"):
        pieces.read_model(str(tmp_path / "joined.model"))
