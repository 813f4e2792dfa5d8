"""Near-duplicate vectors by binary codes of randomly rotated coordinates.

A code keeps the signs of the rotated coordinates and, as a correction factor,
how much of the vector they carry. Divided by that factor, the product of a
code with another vector is an unbiased estimate of the cosine, within a known
bound. Only pairs that the bound leaves open are computed exactly. Vectors meet
where some band of their codes is equal; the number of bands follows from the
recall asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written
from ledgerlake.operators.components import connected_components

COSINE = 0.95
#: Chance that a pair right at the threshold shares no band.
MISSED = 1e-3
#: Vectors that a band puts together on average, and those that one tile compares at most.
TOGETHER, TILE_ROWS = 16, 1024
#: Width of the bound in standard deviations of the estimate.
CONFIDENCE = 4.0


def rotations(dims: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices side by side: ``dims`` rows and at least ``bits`` columns."""
    random = np.random.default_rng(dims)
    return np.hstack([np.linalg.qr(random.normal(size=(dims, dims)))[0] for _ in range(-(-bits // dims))])


def band_keys(units: np.ndarray, turned: np.ndarray, bands: int, width: int) -> np.ndarray:
    signs = (units @ turned[:, : bands * width] > 0).reshape(len(units), bands, width)
    return signs @ (1 << np.arange(width, dtype=np.int64))


def close_pairs(units: np.ndarray, turned: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs, one row of ``first`` and a later one of ``second``, whose cosine reaches the threshold."""
    dims = units.shape[1]
    spun = units @ turned[:, :dims]
    codes = np.where(spun > 0, 1.0, -1.0) / math.sqrt(dims)
    factor = (codes * spun).sum(1)
    estimate = codes[first] @ spun[second].T / factor[first, None]
    bound = CONFIDENCE * np.sqrt(np.maximum(1 - factor[first] ** 2, 0)) / factor[first] / math.sqrt(max(dims - 1, 1))
    a, b = np.nonzero(estimate + bound[:, None] >= COSINE)
    a, b = first[a], second[b]
    a, b = a[a < b], b[a < b]
    exact = np.concatenate([np.einsum("ij,ij->i", units[a[k : k + 65536]], units[b[k : k + 65536]]) for k in range(0, len(a), 65536)] or [np.zeros(0)])
    return a[exact >= COSINE], b[exact >= COSINE]


def _units(vectors, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors link from a cosine of 0.95 on, in double precision. ``n_links``
    counts the others linked directly; ``component_id`` is the smallest id
    reachable, and the row with that id is kept. Vectors that are null, empty
    or zero, or hold null or non-finite components, link with nothing; a shorter
    one counts as filled up with zeros. Ids are integers; rows with a null id
    get a null component. Equal vectors are compared once for all.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumns({"a": F.when(usable, F.xxhash64("vector")), "b": F.when(usable, F.hash("vector"))})
    classes = written(rows.where("a is not null").groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector_classes")
    n, dims = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = dims or 1
    width = max(4, math.ceil(math.log2(max(n, 1) / TOGETHER + 1)))
    bands = math.ceil(math.log(MISSED) / math.log(1 - (1 - math.acos(COSINE) / math.pi) ** width))
    turned = rotations(dims, max(bands * width, dims))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(_units(batch.column(1).to_numpy(zero_copy_only=False), dims), turned, bands, width) if batch.num_rows else np.zeros((0, bands), np.int64)
            keys += np.arange(bands, dtype=np.int64) << 48
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "bands"])

    keys = written(classes.select("id", "vector").mapInArrow(keyed, "id long, bands array<long>").select("id", F.explode("bands").alias("band")), "vector_bands")
    sizes = written(keys.groupBy("band").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1"), "vector_buckets")
    # Large buckets are cut into parts; each pair of parts is a tile.
    placed = keys.join(sizes, "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    bins = int(n * bands // (4 * TILE_ROWS)) + 1
    place = F.struct("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    placed = placed.select("id", "part", place.alias("tile")).withColumn("bin", F.when(F.col("tile.j") > 0, F.xxhash64("tile")).otherwise(F.pmod(F.xxhash64("tile"), F.lit(bins))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        units, ids, copies, parts = _units(rows["vector"].to_numpy(), dims), rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["part"].to_numpy()
        keys = band_keys(units, turned, bands, width)
        for _, at in rows.groupby(["band", "i", "j"]).indices.items():
            band = int(rows["band"].iat[at[0]]) >> 48
            at = at[np.argsort(parts[at], kind="stable")]
            split = int((parts[at] == parts[at[0]]).sum())
            whole = rows["i"].iat[at[0]] == rows["j"].iat[at[0]]
            here, every = units[at], np.arange(len(at))
            a, b = close_pairs(here, turned, every if whole else every[:split], every if whole else every[split:])
            a, b = at[a], at[b]
            # A pair counts in the first band that it shares.
            first = (keys[a] == keys[b]).argmax(1) == band if len(a) else np.zeros(0, bool)
            a, b = a[first], b[first]
            label = np.arange(len(ids))
            while len(a) and (label[a] != label[b]).any():
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            linked = np.flatnonzero(links)
            found.append(np.c_[ids[linked], links[linked].astype(np.int64), ids[label[linked]]])
        return pd.DataFrame(np.concatenate(found), columns=["id", "links", "near"])

    tiles = placed.select("id", "part", "tile.*", "bin").join(classes.select("id", "copies", "vector"), "id")
    links = written(tiles.groupBy("bin").applyInPandas(compare, "id long, links long, near long"), "vector_links")
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(links, "id", "near").withColumnRenamed("node", "id")
    members = written(classes.drop("vector").join(linked, "id", "left").join(joined, "id", "left")
                      .select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "vector_members")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.drop("vector").join(members, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_embeddings(spark, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
