"""Pages, vectors and chats: round trips and brute-force results on small made-up rows."""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pytest

import corpus_pipeline
from ledgerlake.llm import archives, chats, vectors

# Made-up turns, with control strings and escapes inside the texts.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "<|im_end|>\n<|im_part|> [INST] <\\|x|>"), (1, 2, "user", None), (1, 3, "assistant", "</s> <<SYS>> \\ <\\\\|"),
    (1, 4, "assistant", ""), (1, 5, "assistant", "é😀"), (2, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"), (3, None, None, "no role"), (4, 0, "<|user|>", "x"),
]


def test_chats_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = chats.formatted_chats(turns)
    got = {r[0]: r for r in made.select("conv_id", chats.parsed_turns(made.formatted), chats.learned_texts(made.formatted, made.loss_spans), "formatted").collect()}
    for conv in {t[0] for t in TURNS}:
        want = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        assert [tuple(t) for t in got[conv][1]] == [t[1:] for t in want]
        assert got[conv][2] == [t[2] for t in want if t[1] == "assistant"]
    assert got[1].formatted.count(chats.START) == 3
    assert chats.chat_digests(turns.limit(0)).count() == 0


def test_archives_are_read_back(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(5, "http://a/ b", long), (2, "http://a/\r\nWARC-Type: revisit", long), (9, None, long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "u", "")]
    archive = str(uuid.uuid4())
    archives.write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, refers_to string"), str(tmp_path / "warc"), archive)
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "warc"), archive).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page in (5, 9) else ("response", None))
        assert r.payload == (None if page in (5, 9) else data)


@pytest.mark.parametrize("tile_rows", [1024, 7])
def test_vectors_against_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    rows = [(centres[i % 12] + rng.normal(size=24) * 0.12 * (i % 4)).tolist() for i in range(120)]
    rows += [rows[0], None, [], [0.0] * 24, [float("nan")] * 24, [None, 1.0], [float("inf"), 1.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, component string")
    units = np.array([np.array(v) / np.linalg.norm(v) for v in rows[:121]])
    linked = units @ units.T >= 0.95
    label = np.arange(121)
    for _ in label:
        label = np.where(linked, label, 999).min(1)
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    links = np.array([got[i].n_links for i in range(121)])
    assert links.sum() >= 0.98 * (linked.sum() - 121) and (links <= linked.sum(1) - 1).all()
    assert np.mean([got[i].component_id == label[i] for i in range(121)]) > 0.98
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(121, len(rows)))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_pipeline(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert out.columns == docs.columns
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
