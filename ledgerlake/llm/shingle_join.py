"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class, and only one text of a class is
compared. Classes that share a group of minimum hashes are *candidates*; with
the default bands a pair at the threshold is missed with probability 2e-6, a
closer pair practically never. Candidate classes are gathered in tiles of
bounded size, in which

1. sizes must agree to within the threshold,
2. parity bitmaps of 1,024 bits bound the overlap from above by a bit count,
3. what is left is decided by intersecting the sorted shingle arrays.

A tile skips pairs that are already connected, so a group of many near copies
costs one comparison each, not one for every pair. Groups too large for a tile
are split: first into parts that share a few pivots. What is still apart then
is compared only with texts that have a group of minimum hashes in common, in
tiles by size band. So pages of one template, which are connected through
chance meetings, are not all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written
from ledgerlake.llm.words import blocks, mix, shingle_sets
from ledgerlake.operators.components import connected_components

WORDS = 5
#: Similarity as a fraction: 75 / 100.
THRESHOLD = (75, 100)
BANDS, BAND_HASHES = 49, 5
TILE_ROWS, TILE_SHINGLES = 2000, 2_000_000
PIVOTS = 16
BITS = 1024

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = list(shingle_sets(block, WORDS))
            sizes = np.array([len(s) for s in sets])
            digests = np.array([[int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))] for s in sets], np.uint64)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(sets), BANDS), np.int64)
            if len(full):
                items = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
                starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
                for band in range(BANDS):
                    key = np.full(len(full), band + 1, np.uint64)
                    for k in range(band * BAND_HASHES, (band + 1) * BAND_HASHES):
                        key = mix(key + np.minimum.reduceat((items ^ _MASKS[k]) * _FACTORS[k], starts))
                    bands[full, band] = key.view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(sizes), pa.array(digests[:, 0].view(np.int64)),
                 pa.array(digests[:, 1].view(np.int64)), lists], ["id", "n_shingles", "set_a", "set_b", "bands"])


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return THRESHOLD[1] * both >= THRESHOLD[0] * (len(a) + len(b) - both)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bit k: whether an odd number of shingles hash to k. Two bitmaps differ in at most as many bits as the sets in items."""
    return np.packbits((np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).astype(np.uint8)).view(np.uint64)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what the threshold connects; rows with equal labels count as connected already.

    With ``side`` (booleans), only pairs with a true and a false side, or two true ones, need to be compared.
    """
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.array([_bitmap(s) for s in sets]).reshape(len(sets), -1)
    waiting, links = np.ones(len(ids), bool), []
    for seed in range(len(ids)):
        if not waiting[seed]:
            continue
        reached = np.flatnonzero(waiting & (labels == labels[seed])).tolist()
        waiting[reached] = False
        while reached:
            x = reached.pop()
            rest = np.flatnonzero(waiting if side is None or side[x] else waiting & side)
            if not len(rest):
                continue
            total, (least, most) = sizes[rest] + sizes[x], THRESHOLD
            apart = np.bitwise_count(bitmaps[rest] ^ bitmaps[x]).sum(1, dtype=np.int64)
            # overlap <= (total - apart) / 2, and most * overlap >= least * (total - overlap) is asked for
            could = (most + least) * (total - np.maximum(apart, np.abs(sizes[rest] - sizes[x]))) >= 2 * least * total
            for y in rest[could].tolist():
                if waiting[y] and _alike(sets[x], sets[y]):
                    links.append((int(ids[x]), int(ids[y])))
                    joined = np.flatnonzero(waiting & (labels == labels[y]))
                    waiting[joined] = False
                    reached += joined.tolist()
    return links


def _tile(rows: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, part in rows.groupby("part"):
        sets = [s for block in blocks(pa.array(part["text"], pa.large_string())) for s in shingle_sets(block, WORDS)]
        links += link_sets(part["id"].to_numpy(), sets, part["label"].to_numpy(), part["side"].to_numpy())
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two texts link when their sets of distinct five-word shingles have a
    Jaccard similarity of at least 0.75; ``component_id`` is the smallest id
    reachable by links. A text of fewer words has its whole word sequence as
    its one shingle. Null, empty and blank texts have no shingles and link with
    nothing. Rows with a null id get a null component. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.mapInArrow(_signatures, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "shingles")
    same = ["set_a", "set_b", "n_shingles"]
    classes = written(signed.where("n_shingles > 0 and id is not null").groupBy(*same)
                      .agg(F.min(F.struct("id", "bands")).alias("one")).select(*same, "one.id", "one.bands"), "shingle_classes")
    keys = classes.select("id", F.explode("bands").alias("band"))
    first = keys.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = written(connected_components(keys.join(first, "band").where("id <> least").select("id", "least"), "id", "least")
                     .withColumnsRenamed({"node": "id", "component": "part"})
                     .join(classes.select("id", "n_shingles"), "id"), "shingle_candidates")
    sizes = written(groups.groupBy("part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
                    .withColumn("tiles", F.ceil(F.greatest(F.col("n") / TILE_ROWS, F.col("weight") / TILE_SHINGLES)).cast("int")), "shingle_groups")
    candidates = written(texts.join(groups.join(sizes, "part"), "id"), "shingle_texts")

    # Whole groups, and parts of large ones that share pivots.
    total = sizes.agg(F.sum(F.greatest(F.col("n") / TILE_ROWS, F.col("weight") / TILE_SHINGLES))).first()[0] or 0
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), "n") < PIVOTS
    spot = F.pmod(F.xxhash64("id"), "tiles").cast("int")
    tiled = (candidates.withColumn("tile", F.explode(F.when((F.col("tiles") > 1) & pivot, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(spot))))
             .withColumn("bin", F.when(F.col("tiles") > 1, F.xxhash64("part", "tile")).otherwise(F.pmod(F.xxhash64("part"), F.lit(int(4 * total) + 1))))
             .select("bin", "id", "part", F.col("id").alias("label"), F.lit(True).alias("side"), "text"))
    links = written(tiled.groupBy("bin").applyInPandas(_tile, "a long, b long"), "shingle_links")

    if not sizes.where("tiles > 1").isEmpty():
        links = links.unionByName(_across(candidates.where("tiles > 1"), links, keys))
    joined = connected_components(links, "a", "b").withColumnsRenamed({"node": "id", "component": "component_id"})
    members = written(classes.drop("bands").join(joined, "id", "left")
                      .select(*same, F.coalesce("component_id", "id").alias("component_id")), "shingle_members")
    return (signed.drop("bands").join(members, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _across(large: DataFrame, links: DataFrame, keys: DataFrame) -> DataFrame:
    """Links between texts of large candidate groups that the first pass left apart.

    Only texts with a key of ``keys`` (id, band) in common meet. The most numerous
    connected set of each key needs no look at itself: only the others are
    compared, with everything in their own and the next size bands.
    """
    joined = connected_components(links, "a", "b").withColumnsRenamed({"node": "id", "component": "label"})
    rows = large.select("id", "n_shingles").join(joined, "id", "left").withColumn("label", F.coalesce("label", "id"))
    rows = written(keys.withColumnRenamed("band", "key").join(rows, "id"), "shingle_keys")
    sets = rows.groupBy("key", "label").agg(F.count("*").alias("n_label"))
    main = (sets.groupBy("key").agg(F.max(F.struct("n_label", "label")).alias("main"), F.sum("n_label").alias("n_all"))
            .where("main.n_label < n_all").select("key", F.col("main.label").alias("main")))
    rows = written(rows.join(main, "key").withColumn("side", F.col("label") != F.col("main"))
                   .withColumn("size", F.floor(F.log("n_shingles") / F.log(F.lit(THRESHOLD[1] / THRESHOLD[0]))).cast("int"))
                   .drop("main"), "shingle_rest")
    near = F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1))
    parts = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    others = rows.where("side").groupBy("key", "size").agg(parts.alias("across"))
    every = rows.withColumn("size", near).groupBy("key", "size").agg(parts.alias("down"), F.count("*").alias("n_every"))
    # A text with nothing near its size but itself has nothing to meet.
    grid = written(others.join(every, ["key", "size"]).where("n_every > 1").drop("n_every"), "shingle_grid")
    first = (rows.where("side").join(grid, ["key", "size"])
             .withColumn("i", F.pmod(F.xxhash64("id"), "across").cast("int"))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("down") - 1))))
    second = (rows.withColumn("size", near).join(grid, ["key", "size"])
              .withColumn("j", F.pmod(F.xxhash64("id"), "down").cast("int"))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("across") - 1))).withColumn("side", F.lit(False)))
    tiles = written(first.unionByName(second).groupBy("id", F.xxhash64("key", "size", "i", "j").alias("part"))
                    .agg(F.min("label").alias("label"), F.max("side").alias("side"), F.max("n_shingles").alias("n_shingles")), "shingle_tiles")
    # Many tiles are small, so several share a task's turn.
    bins = tiles.agg(F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES)).first()[0] or 0
    texts = large.select("id", "text").join(tiles, "id").withColumn("bin", F.pmod(F.xxhash64("part"), F.lit(int(2 * bins) + 1)))
    return written(texts.select("bin", "id", "part", "label", "side", "text").groupBy("bin").applyInPandas(_tile, "a long, b long"), "shingle_links")


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    from ledgerlake.llm.tables import read

    return near_duplicates(read(spark, root, "documents"))
