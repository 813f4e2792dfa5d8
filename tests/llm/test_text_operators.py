"""Text operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerlake.llm import decontaminate, licenses, mixing, quality, repeats, shingle_join
from ledgerlake.llm.tables import written

WORDS = [a + b for a in "ka mo ti re su la".split() for b in "ba no li ter sha dum".split()]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)) + " é."
    base, passage = make(300), make(90)
    texts = [None, "", " \n\t", "one", "two words", base, base, base + " and more", make(200) + passage, passage + make(40), make(10),
             base.upper().replace("É", "é"), "ab" * 900, make(3000), " ".join(base.split()[:280])]
    return [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like those that operators add must do no harm.
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, source string, of long, kept string, mix_size string").repartition(3)


@pytest.mark.parametrize("tile_rows", [2000, 2])
def test_near_duplicates(docs, rows, monkeypatch, tile_rows):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", tile_rows)
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, _ in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_corpus_keeps_one_of_rows_that_arrive_again(spark):
    rng = random.Random(11)
    a, b, c, d, e = (" ".join(rng.choice(WORDS) for _ in range(150)) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (3, c), (2, c + " more"), (4, d), (4, e), (5, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in rows], "doc_id long, text string, n_chars long, row string").repartition(3)
    kept = corpus_pipeline.without_repeated_passages(spark, corpus_pipeline.one_of_each(spark, docs, ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (0, b), (2, c + " more"), (4, d), (4, e), (5, "")])


@pytest.mark.parametrize("tile_bytes, length", [(1 << 20, 400), (900, 400), (1 << 20, 250), (900, 250)])
def test_repeats(docs, rows, monkeypatch, tile_bytes, length):
    monkeypatch.setattr(repeats, "TILE_BYTES", tile_bytes)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    n = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    want = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if n[t[k : k + length]] > 1:
                gone[k : k + length] = True
        want[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    got = repeats.without_repeats(docs, length=length).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert all(sum(s.end - s.first for s in r.removed_spans) == len(texts[r.doc_id]) - len(want[r.doc_id]) for r in got)


def test_copies_with_equal_surroundings_are_not_compared(spark, monkeypatch):
    """What stands in the same text every time repeats as a whole, so only the edges of a common passage are looked into."""
    rng = random.Random(4)
    make = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(1000)) for _ in range(n))
    passage, seen = make(600), {}
    keep = lambda df, job, *rest: seen.setdefault(job, written(df, job, *rest))
    monkeypatch.setattr(repeats, "written", keep)
    texts = [f"{make(9)}{c}|{passage}|{c}{make(9)}" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    got = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=250).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == {i: t.replace(f"|{passage}|", "") for i, t in enumerate(texts)}
    compared = seen["repeat_candidates"].join(seen["repeat_kind_runs"], ["anchor", "digest"]).count()
    assert 0 < compared <= 4 * len(texts) < seen["repeat_candidates"].count()


def test_corpus_loses_passages_of_few_words(spark):
    rng = random.Random(12)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, rest = make(55), [make(80) for _ in range(3)]
    assert len(passage) < 400
    # What stands before the passage differs, else it would repeat as well.
    docs = spark.createDataFrame([(i, f"{r}{i} {passage}", 0) for i, r in enumerate(rest)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [(i, f"{r}{i}", len(r) + 1) for i, r in enumerate(rest)]


def test_corpus_loses_benchmark_items_in_documents_without_id(spark, tmp_path):
    item = "In the morning train number 7 carries 250 kg of coal from Leeds towards the harbour where Mary counts 7 sacks"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before it {item} after", 1), (None, "nothing of the kind", 2), (3, None, 3), (4, item, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    kept = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == rows[1:3]


def test_repeated_starts():
    rng = np.random.default_rng(5)
    for length in (16, 21, 48):
        for size in (1, 15, 60, 500):
            data = rng.integers(97, 99, size).astype(np.uint8)
            data[size // 2 :] = data[: size - size // 2]
            text = data.tobytes()
            n = Counter(text[k : k + length] for k in range(size - length + 1))
            assert repeats.repeated_starts(data, length).tolist() == [k <= size - length and n[text[k : k + length]] > 1 for k in range(size)]


def test_benchmark_items_with_other_slots(spark):
    item = "In the morning train number 7 carries 250 kg of coal from Leeds towards the harbour where Mary counts 7 sacks"
    changed = item.replace("7", "9").replace("250", "310").replace("Leeds", "Derby").replace("Mary", "Ann")
    texts = [(1, f"before it {item} after"), (2, f"some words. {changed}"), (3, item.replace("7 sacks", "8 sacks")), (4, "In the morning train number 7"), (5, None), (6, "")]
    docs = spark.createDataFrame(texts + texts[:1], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert got == {(1, 10): False, (2, 10): True, (3, 10): True}  # in 3, only one of two equal numbers was changed
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def found_in(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontaminate.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_benchmark_items_with_words_added_lost_or_replaced(spark):
    long = ("a farmer keeps 40 sheep on the upper field and sells some of them to Miller before the winter comes so that only "
            "half of the flock still needs hay while the others graze near the old stone bridge")
    assert found_in(spark, long, [long.replace("sells some", "sells only some"), long.replace("before the winter", "before winter"),
                                  long.replace("Miller", "Anna Maria Smith"), "a farmer keeps 40 sheep on the upper field and then goes home"]) == {0, 1, 2}
    short = "the red boat leaves the small harbour at noon and returns with fresh fish before sunset"
    assert found_in(spark, short, [short.replace("noon", "midday"), "the red boat leaves the small harbour for good"]) == {0}


def test_benchmark_items_with_names_first_or_in_other_case(spark):
    item = "Betty saves coins for a bike. Betty buys 3 old books. Betty sells them again at school. Betty counts what is left."
    assert found_in(spark, item, [item.replace("Betty", "Carla"), item.lower(), item.upper(), "Betty likes school. Betty buys 3 old pens."]) == {0, 1, 2}
    item = "on Monday Peter meets Laura in Paris and then Laura shows Peter the way from Lyon to the coast"
    assert found_in(spark, item, [item.lower()]) == {0}


def test_mixture(spark, docs, rows):
    got = mixing.with_copies(docs).collect()
    assert {r.doc_id: r.mix["size"] for r in got} == {i: len(words(t)) for i, t, _ in rows}
    assert all(0 <= r.mix.copies <= 2 for r in got)
    targets = {r.source: (r.mix.source_size, r.mix.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s for s, t in targets.values())
    assert sorted(mixing.mixed(docs).collect()) == sorted(mixing.mixed(docs.repartition(5)).collect())


def test_mixture_comes_near_its_targets(spark):
    many = spark.createDataFrame([(i, "w " * (1 + i * i % 97), f"s{i % 4}") for i in range(4000)], "doc_id long, text string, source string")
    for r in mixing.with_copies(many).selectExpr("source", "mix.*").groupBy("source").agg({"target": "max", "copies": "max"}).collect():
        assert r["max(copies)"] <= 2
    taken = mixing.with_copies(many).selectExpr("source", "mix.target t", "mix.copies * mix.size n").groupBy("source").agg({"t": "max", "n": "sum"}).collect()
    assert all(r["sum(n)"] == pytest.approx(r["max(t)"], rel=0.02) for r in taken)


def test_quality_on_held_out_rows(spark, data_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()}
    held = [r for r in quality.document_quality(spark, f"{data_dir}/sf0.01").collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held) > 50 and all(0 <= r.score <= 1 for r in held)
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.9


def test_quality_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.scored(docs, quality.train(docs, none)).collect()} == {0.5}


def test_licences(spark):
    mit, gpl = "# Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", gpl), ("a/b/x.py", "print(1)"), ("a/b/y.py", f"{mit}\ncode"), ("a/b/c/COPYING", mit), ("a/b/c/z.py", None), ("top.py", ""), (None, gpl), ("a/b/x.py", "print(1)")]
    got = licenses.licensed_files(spark.createDataFrame([(*f, "old") for f in files], "path string, text string, license string")).collect()
    assert sorted((r.path or "", r.license, r.declared_in) for r in got if r.license or r.path is None) == [
        ("", None, None), ("a/LICENSE", "GPL-3.0", "a/LICENSE"), ("a/b/c/COPYING", "MIT", "a/b/c/COPYING"), ("a/b/c/z.py", "MIT", "a/b/c/COPYING"),
        ("a/b/x.py", "GPL-3.0", "a/LICENSE"), ("a/b/x.py", "GPL-3.0", "a/LICENSE"), ("a/b/y.py", "MIT", "a/b/y.py")]
    assert len(got) == len(files)


HEADERS = {
    "GPL-3.0": """# Copyright (C) 2020 Jane Doe
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-3-Clause": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright""",
    "MIT": "// Licensed under the MIT License.",
}


def test_short_licence_notices(spark):
    files = [(f"{key}/{k}.c", f"/* {form.format(key)} */\nint licensed_seats = 3;", key) for key in licenses.NAMES
             for k, form in enumerate(["SPDX-License-Identifier: {}", "License: {}", "Distributed under the terms of the {} license."])]
    files += [("x/a.py", "# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("x/b.py", "# SPDX-License-Identifier: Homemade-1.0", None),
              ("x/c.py", "License: see below", None), ("x/d.py", "Our drivers need a license.", None),
              ("y/UNLICENSE", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", "Unlicense")]
    got = licenses.licensed_files(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in files}


def test_standard_licence_headers_and_files(spark):
    files = [(f"headers/{name}.c", f"{text}\n\nint main() {{ return 0; }}", name) for name, text in HEADERS.items()]
    for name, (text,) in licenses.license_texts().items():
        files += [(f"{name}/LICENSE", f"Copyright (c) 2020 Jane Doe\n\n{text}", name), (f"{name}/src/main.c", "int main() { return 0; }", name)]
    files.append(("prose/LICENSE", "The owner of the house gave the key to the neighbour and went to the sea for the rest of the year. " * 20, None))
    got = licenses.licensed_files(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in files}


@pytest.mark.parametrize("operator", [
    shingle_join.near_duplicates, repeats.without_repeats, mixing.with_copies, mixing.mixed,
    lambda d: quality.accepted(d, quality.AdditiveModel()), lambda d: licenses.licensed_files(d.withColumnRenamed("source", "path")),
    lambda d: decontaminate.contaminated(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


