"""Importance resampling and phrase mining against plain Python versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from urllib.parse import urlparse
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import collocations, resampling
from ledgerlake.sources.sinks import written

WORDS = ["a", "bo", "Cy", "naïve", "7", "x-y", "the", "of", "de", "en"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    phrase = ["new", "york", "city", "hall"]
    make = lambda n: "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "_"]) for _ in range(n) for w in (phrase[: rng.randrange(1, 5)] if rng.random() < 0.2 else [rng.choice(WORDS)]))
    texts = [None, "", " . ", "one", "New York", make(30), make(30), *(make(rng.randrange(60)) for _ in range(40)), make(900)]
    return [(i if i != 9 else None, t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(texts)] + [(5, texts[5], "en"), (6, "another text", "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like those that operators add must do no harm.
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "doc_id long, text string, lang string, n long, rank long, words string").repartition(3)


@pytest.mark.parametrize("sizes", [(1,), (1, 2, 3)])
def test_importance(spark, docs, rows, sizes):
    target = ["a naïve bo the 7", "new york city", None]

    def grams(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [crc32(" ".join(w[k : k + n]).encode()) % 50 for n in sizes for k in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in grams(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = []
    for i, text, _ in rows:
        n, found = grams(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((n < 20, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))), -1 if i is None else i, len(found), weight))
    want.sort()
    drawn = sum(not w[0] for w in want) * 30 // 100
    got = resampling.ranked(docs, spark.createDataFrame([(x,) for x in target], "text string"), sizes=sizes, buckets=50, percent=30).collect()
    key = lambda r: (r[0], r[3] or 0, r[1], r[2])
    assert sorted([(-1 if r.doc_id is None else r.doc_id, r.n_features, r.weight, r.rank, r.score) for r in got], key=key) == sorted(
        [(i, n, weight, k + 1 if k < drawn else None, -score) for k, (_, score, i, n, weight) in enumerate(want)], key=key)


def test_drawn_documents(spark, docs, rows):
    drawn = resampling.resampled(docs, docs.limit(3), percent=50)
    assert drawn.columns == docs.columns
    long_enough = [r for r in rows if len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r[1] or "")) >= 20]
    assert len(long_enough) // 2 <= drawn.count() <= len(long_enough) // 2 + 1
    assert resampling.resampled(docs.limit(0), docs).count() == 0
    assert resampling.resampled(docs, docs.limit(0)).count() > 0


def mined(rows, least, percent):
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[k : k + size]) for size in range(1, 6) for k in range(len(w) - size + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = lambda p, q: len(q) > len(p) and q[0] == p[0] and any(q[k : k + len(p) - 1] == p[1:] for k in range(1, len(q) - len(p) + 2))
    out = []
    for p, a in candidates.items():
        if not any(inside(p, q) and 100 * b >= percent * a for q, b in candidates.items()):
            cuts = [(1000 * a * n[p[0]] // (f[p[:k]] * f[(p[0], *p[k:])]), k, f[p[:k]], f[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, left, right = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, n[p[0]]))
    return sorted(out)


@pytest.mark.parametrize("least, percent, block_bytes", [(3, 100, 8 << 20), (2, 60, 300)])
def test_phrases(docs, rows, least, percent, block_bytes):
    want, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in mined(rows, least, percent):
        rank[lang] += 1
        if rank[lang] <= 25:
            want.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    assert len(want) > 30
    got = collocations.collocations(docs, least=least, absorbed_percent=percent, phrases=25, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got)) == want


def test_phrases_of_no_text(spark, docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string"), least=1).count() == 0


def test_stored_blocks_of_text_are_read_one_at_a_time(spark):
    blocks = spark.range(0, 12, 1, 1).select(F.array(F.repeat(F.lit("word "), 100)).alias("texts"))
    stored = written(blocks, "test_blocks", group_rows=2)
    sizes = [file.metadata.row_group(g).num_rows for path in stored.inputFiles() for file in [pq.ParquetFile(urlparse(path).path)]
             for g in range(file.num_row_groups)]
    assert sum(sizes) == 12 and max(sizes) == 2
