"""Removing passages that occur more than once, byte for byte, anywhere in the texts.

Every string of the minimum length has an *anchor*: the 50-byte span in it that hashes
lowest. Equal strings have equal anchors, so only stretches of text around
anchors that occur again can hold repeats. Those stretches meet in tiles of
bounded size. A tile sorts its suffixes and extends rows of the Burrows-Wheeler
transform backwards, breadth first: each step derives the boundaries of the
next longer common prefixes from those already known, and stops at the minimum
length. Rows without a boundary between them share at least that much.

Equal stretches are shipped once. A stretch around a very frequent anchor can
have more variants than a tile holds; such groups are split by the content that
half of their strings share, and again by halves, until each part fits or
consists of equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.tables import read, written
from ledgerlake.llm.words import Block, blocks, mix, prefix_hashes, span_hashes

MIN_BYTES = 400
ANCHOR_BYTES = 50
TILE_BYTES = 1 << 20
#: Bytes by which one step extends rows backwards.
STEP = 16
_LOW = np.uint64((1 << 32) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(block: Block, length: int = MIN_BYTES) -> dict[str, np.ndarray]:
    """Runs of ``length``-byte strings with one anchor: its hash, a digest of all the run's text, first string, count, place of the anchor."""
    data, n = block.data, len(block.data) - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "anchor", "digest", "start", "strings", "place")}
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(prefix, at, at + ANCHOR_BYTES)
    lowest = (_sliding_min((hashes & ~_LOW) | at.astype(np.uint64), length - ANCHOR_BYTES + 1) & _LOW).astype(np.int64)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + length <= ends)
    if not len(inside):
        return {k: np.zeros(0, np.int64) for k in ("text", "anchor", "digest", "start", "strings", "place")}
    new = np.r_[True, (np.diff(inside) != 1) | (np.diff(lowest[inside]) != 0)]
    first, last = inside[new], inside[np.r_[new[1:], True]]
    place = lowest[first] - first
    text = np.searchsorted(block.offsets, first, "right") - 1
    digest = mix(span_hashes(prefix, first, last + length) + place.astype(np.uint64) * np.uint64(1 << 40) + (last - first).astype(np.uint64))
    return {"text": text, "anchor": hashes[lowest[first]].view(np.int64), "digest": digest.view(np.int64),
            "start": first - block.offsets[text], "strings": last - first + 1, "place": place}


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            found = stretches(block, length)
            rows = pa.array(found.pop("text") + block.first)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, found.values())], ["id", "version", *found])


def repeated_starts(data: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """Which positions of ``data`` start a string of ``length`` bytes that also starts at another position."""
    n = len(data)
    if n <= length:
        return np.zeros(n, bool)
    # Suffix order by the first bytes, doubled until it reaches the length asked for.
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : n + k]
    depth = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        group = np.r_[0, np.cumsum(ranked[1:] != ranked[:-1])]
        rank = np.empty(n, np.int64)
        rank[order] = group
        if depth >= length + STEP or group[-1] == n - 1:
            break
        key = (rank.astype(np.uint64) + np.uint64(1)) << np.uint64(32)
        key[: max(n - depth, 0)] |= (rank[depth:] + 1).astype(np.uint64)
        depth *= 2
    row = np.empty(n + 1, np.int64)
    row[order] = np.arange(n)
    row[n] = -1

    def behind(step: int) -> tuple[np.ndarray, np.ndarray]:
        """For neighbouring rows: do their first ``step`` bytes differ, and between which rows do they continue?"""
        a, b = order[:-1], order[1:]
        short = np.maximum(a, b) + step > n
        differ = short.copy()
        a, b = np.minimum(a, n - step), np.minimum(b, n - step)
        for k in range(step):
            differ |= data[a + k] != data[b + k]
        return differ, np.stack([row[a + step], row[b + step]])

    # bounds[j]: rows j and j + 1 are known to share fewer than ``known`` bytes.
    known = length % STEP
    bounds = behind(known)[0] if known else np.zeros(n - 1, bool)
    differ, (left, right) = behind(STEP)
    waiting = np.flatnonzero(~differ)
    while known < length:
        passed = np.zeros(n + 1, np.int32)  # one more for the empty suffix, row -1
        np.cumsum(bounds, out=passed[1:n])
        passed[n] = -1 if known else 0
        bounds = np.ones(n - 1, bool)
        waiting = waiting[passed[left[waiting]] == passed[right[waiting]]]
        bounds[waiting] = False
        known += STEP
    alike = np.flatnonzero(~bounds)
    out = np.zeros(n, bool)
    out[order[alike]] = out[order[alike + 1]] = True
    return out


def _tile(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated strings in each stretch of a tile."""
    texts = rows["text"].tolist()
    # 0xFF is in no UTF-8 text: strings across it match none within a text, and don't count themselves.
    flags = repeated_starts(np.frombuffer(b"\xff".join(texts), np.uint8), length)
    at = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    across = np.zeros(len(flags) + 1, np.int64)
    np.add.at(across, np.maximum(at[1:] - length, at[:-1]), 1)
    np.add.at(across, np.minimum(at[1:], len(flags)), -1)
    flags &= np.cumsum(across)[:-1] == 0
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    which = np.searchsorted(at, first, "right") - 1
    shift = rows["first"].to_numpy()[which] - at[which]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[which], "digest": rows["digest"].to_numpy()[which], "first": first + shift, "last": last + shift})


_RUNS = "anchor long, digest long, first long, last long"


def _split(large: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Strings of large groups: (runs found to repeat, smaller stretches that still need a tile).

    Rows hold strings ``first`` to ``last`` of a stretch. They are cut at fixed
    distances from the anchor, so equal strings land in equal parts. All strings
    of a part contain the same middle: parts with other middles are apart.
    """
    found, small, size = [], [], 1 << (length.bit_length() - 1)
    while not large.isEmpty():
        from_anchor = lambda c: F.floor((F.col(c) - F.col("place")) / size)
        parts = (large.withColumn("part", F.explode(F.sequence(from_anchor("first"), from_anchor("last"))))
                 .withColumn("first", F.greatest("first", F.col("part") * size + F.col("place")))
                 .withColumn("last", F.least("last", (F.col("part") + 1) * size - 1 + F.col("place"))))
        middle = F.expr(f"substring(text, int((part + 1) * {size} + place - base), {length + 1 - size})")
        parts = (parts.withColumn("group", F.xxhash64("anchor", "part", middle))
                 .withColumn("text", F.expr(f"substring(text, int(first - base + 1), int(last - first + {length}))")).withColumn("base", F.col("first")))
        parts = written(parts.withColumn("whole", F.xxhash64(F.col("first") - F.col("place"), F.col("last") - F.col("place"), "text")).drop("part"), "repeat_parts")
        groups = written(parts.groupBy("group").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"), F.sum(F.length("text")).alias("bytes"))
                         .where("n > 1"), "repeat_part_groups")
        parts = parts.join(groups, "group")
        found.append(parts.where("a = b").select("anchor", "digest", "first", "last"))
        fits = F.col("bytes") <= TILE_BYTES
        small.append(parts.where("a <> b").where(fits).select("group", "anchor", "digest", "first", "text"))
        large = parts.where("a <> b").where(~fits).select("anchor", "digest", "place", "first", "last", "base", "text")
        size //= 2
    return reduce(DataFrame.union, found), reduce(DataFrame.union, small)


def repeated_runs(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """For rows (id, version, text): ``runs``, an array of (first, last) starts of strings that also start elsewhere."""
    found = written(docs.mapInArrow(lambda batches: _stretches(batches, length), "id long, version long, anchor long, digest long, start long, strings long, place long"), "repeat_stretches")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b")).where("n > 1")
    again = written(found.join(written(anchors.select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "repeat_anchors"), "anchor"), "repeat_candidates")
    # Where an anchor has the same text around it every time, its stretches repeat as a whole. Only the others are compared.
    mixed = again.where("mixed")
    kinds = written(mixed.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "version", "start", "strings", "place")).alias("one"))
        .select("anchor", "digest", "copies", "one.*"), "repeat_kinds")
    cut = F.expr(f"substring(cast(d.text as binary), int(start + 1), int(strings + {length - 1}))")
    texts = written(docs.alias("d").join(kinds.alias("k"), ["id", "version"])
                    .select("anchor", "digest", "copies", "place", "strings", cut.alias("text")), "repeat_texts")
    sizes = written(texts.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes")), "repeat_sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    texts = texts.withColumn("first", F.lit(0).cast("long")).join(sizes, "anchor")
    small = texts.where(F.col("bytes") <= TILE_BYTES).select(F.col("anchor").alias("group"), "anchor", "digest", "first", "text")
    split, rest = _split(texts.where(F.col("bytes") > TILE_BYTES)
                         .select("anchor", "digest", "place", "first", (F.col("strings") - 1).alias("last"), F.lit(0).cast("long").alias("base"), "text"), length) if not sizes.where(F.col("bytes") > TILE_BYTES).isEmpty() else (None, None)
    tiles = (small if rest is None else small.union(rest)).withColumn("tile", F.pmod(F.xxhash64("group"), F.lit(int(2 * total // TILE_BYTES) + 1)))
    runs = tiles.groupBy("tile").applyInPandas(lambda rows: _tile(rows, length), _RUNS)
    runs = written((runs if split is None else runs.union(split)).groupBy("anchor", "digest").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "repeat_runs")
    # A stretch with several equal copies repeats as a whole.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("strings") - 1).alias("last")))
    kinds = written(kinds.select("anchor", "digest", "copies").join(runs, ["anchor", "digest"], "left").where("copies > 1 or runs is not null")
                    .select("anchor", "digest", F.when(F.col("copies") == 1, F.col("runs")).alias("runs")), "repeat_kind_runs")
    parts = (mixed.join(kinds, ["anchor", "digest"]).select("id", "version", "start", F.coalesce("runs", whole).alias("runs"))
             .union(again.where(~F.col("mixed")).select("id", "version", "start", whole.alias("runs"))))
    shifted = F.transform("runs", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    return parts.groupBy("id", "version").agg(F.flatten(F.collect_set(shifted)).alias("runs"))


def _cut(batches: Iterator[pa.RecordBatch], text: int, length: int) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, the runs, by the kept bytes and the removed spans."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        bounds = column.offsets.to_numpy()
        runs, given = column.values, column.is_valid().to_numpy(False)
        first, last = (runs.field(k).to_numpy(False) for k in range(2)) if len(runs) else (np.zeros(0, np.int64),) * 2
        for block in blocks(batch.column(text), 8 << 20):
            kept, spans = [], []
            for i in range(len(block)):
                data, row = block.data[block.offsets[i] : block.offsets[i + 1]], block.first + i
                edges = np.zeros(0, np.int64)
                if given[row]:
                    here = slice(bounds[row], bounds[row + 1])
                    change = np.bincount(first[here], minlength=len(data) + 1) - np.bincount(last[here] + length, minlength=len(data) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    data = data[~gone]
                kept.append(data.tobytes())
                spans.append([{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            rest = [c.slice(block.first, len(block)) for c in batch.columns[:-1]]
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*rest, pa.array(kept, pa.binary()), pa.array(spans, kind)], [*batch.schema.names[:-1], "kept", "removed_spans"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """``docs`` with ``kept``: the text's bytes without any that a repeated string of ``length`` bytes covers, and ``removed_spans``.

    ``length`` has to be well above 50; shorter ones make more work. Every copy goes, the first one too.

    A string repeats if it also starts anywhere else, in the same text or in
    another; overlaps count. All are judged on the texts as given. Spans are
    (first, end) byte places. Short texts stay as they are, null counts as the
    empty text. Rows that are equal in id and text repeat each other, so both
    lose what they share. Columns of ``docs`` with the two new names are replaced.
    """
    docs = docs.drop("kept", "removed_spans")
    keyed = docs.withColumns({"repeat_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)), "repeat_version": F.xxhash64(text_col)})
    runs = written(repeated_runs(keyed.select(F.col("repeat_id").alias("id"), F.col("repeat_version").alias("version"), F.col(text_col).alias("text")), length)
                   .withColumnsRenamed({"id": "repeat_id", "version": "repeat_version", "runs": "repeat_runs"}), "repeat_documents")
    rows = keyed.join(runs, ["repeat_id", "repeat_version"], "left").select(*docs.columns, "repeat_runs")
    added = StructType.fromDDL("kept binary, removed_spans array<struct<first:bigint,end:bigint>>")
    text = docs.columns.index(text_col)
    return rows.mapInArrow(lambda batches: _cut(batches, text, length), StructType([*docs.schema.fields, *added.fields]))


def kept_text(kept: str = "kept") -> Column:
    """The kept bytes as text. Halves of characters at the edges of a cut go."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\uFFFD"), F.lit(""))


def repeated_passages(spark, root: str) -> DataFrame:
    """What every document loses when repeated passages are removed, and what it keeps."""
    cut = without_repeats(read(spark, root, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), kept_text().alias("text"))
