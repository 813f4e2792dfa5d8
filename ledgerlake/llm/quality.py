"""A quality classifier that adds up look-up tables: one per text feature and one per pair of features.

Cyclic boosting fits the tables: turn by turn, a shallow tree over the bins of
one feature (or of a pair) reduces what the others leave unexplained. A score
is a sum of table entries, so a whole Arrow batch is scored by indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read
from ledgerlake.llm.words import BYTE_VALUES, Block, Words, blocks, prefix_hashes, span_hashes

#: Labelled rows that the model is fitted on at most; the choice is by hash.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
TURNS, PAIR_TURNS, RATE = 150, 80, 0.15
ACCEPTED = 0.7

#: Bytes counted per text, as shares of its length.
BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "sentence_marks": b".,;:?", "exclamations": b"!",
    "bars": b"|", "signs": b"#$%&*+=<>@^_~`\\/{}[]", "quotes": b"'\"()-", "line_ends": b"\n", "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = [*BYTE_GROUPS, "log_words", "word_length", "longest_word", "distinct_words", "capital_words", "distinct_lines", "words_per_line"]


def block_features(block: Block) -> np.ndarray:
    """A row of ``FEATURES`` per text of the block; an empty text has zeros."""
    words, n, ends = Words(block), len(block), block.offsets
    length = np.maximum(np.diff(ends), 1)
    out = np.zeros((n, len(FEATURES)))
    for k, group in enumerate(BYTE_GROUPS.values()):
        member = np.zeros(256, np.int64)
        member[list(group)] = 1
        out[:, k] = np.diff(np.r_[0, np.cumsum(member[block.data])][ends]) / length
    k = len(BYTE_GROUPS)
    a, b = words.bounds[:-1], words.bounds[1:]
    count = np.maximum(b - a, 1)
    sizes = words.end - words.start
    lines = np.flatnonzero(block.data == 10)
    # A line starts at each text's start and after each line end; texts that are empty have none.
    starts = np.unique(np.r_[ends[:-1][np.diff(ends) > 0], lines + 1])
    starts = starts[starts < len(block.data)]
    line_of = np.searchsorted(starts, ends)
    line_hashes = span_hashes(prefix_hashes(block.data, BYTE_VALUES), starts, np.r_[starts[1:], len(block.data)][: len(starts)]) if len(starts) else np.zeros(0, np.uint64)
    first = block.data[words.start]
    out[:, k] = np.log1p(b - a)
    out[:, k + 1] = np.diff(np.r_[0, np.cumsum(sizes)][words.bounds]) / count
    out[:, k + 4] = np.diff(np.r_[0, np.cumsum((first >= 65) & (first <= 90))][words.bounds]) / count
    for i in range(n):
        if b[i] > a[i]:
            out[i, k + 2] = sizes[a[i] : b[i]].max()
            out[i, k + 3] = len(np.unique(words.hash[a[i] : b[i]])) / count[i]
            of_lines = line_hashes[line_of[i] : line_of[i + 1]]
            out[i, k + 5] = len(np.unique(of_lines)) / max(len(of_lines), 1)
            out[i, k + 6] = count[i] / max(len(of_lines), 1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``pairs`` holds (feature, feature, table)."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, f], "right") for f, e in enumerate(self.edges)], 1) if self.edges else np.zeros((len(features), 0), int)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins, total = self.bins(features), np.full(len(features), self.start)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for f, g, table in self.pairs:
            total += table[_coarse(bins[:, f]), _coarse(bins[:, g])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _newton(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return residual / (weight + 1.0)


def _gain(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return residual**2 / (weight + 1.0)


def _tree(residual: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, by bin, of a tree that splits a range of bins where it gains most."""
    left_r, left_w = np.cumsum(residual)[:-1], np.cumsum(weight)[:-1]
    total_r, total_w = residual.sum(), weight.sum()
    if not depth or not len(left_r) or not total_w:
        return np.full(len(residual), _newton(total_r, total_w))
    cut = int(np.argmax(_gain(left_r, left_w) + _gain(total_r - left_r, total_w - left_w))) + 1
    return np.r_[_tree(residual[:cut], weight[:cut], depth - 1), _tree(residual[cut:], weight[cut:], depth - 1)]


def _pair_tree(residual: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best four leaves: one split on either axis."""
    r, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (residual, weight))
    corner = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    quarters = list(zip(corner(r), corner(w)))
    gains = sum(_gain(*q) for q in quarters)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.empty_like(residual)
    for (qr, qw), rows, cols in zip(quarters, (slice(0, i + 1), slice(0, i + 1), slice(i + 1, None), slice(i + 1, None)),
                                    (slice(0, j + 1), slice(j + 1, None), slice(0, j + 1), slice(j + 1, None))):
        out[rows, cols] = _newton(qr[i, j], qw[i, j])
    return float(gains[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit on a bounded sample. Without rows of both labels the score is the same for every text."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(features), np.full(len(labels), model.start)
    for _ in range(TURNS):
        for f, table in enumerate(model.tables):
            p = 1 / (1 + np.exp(-total))
            step = RATE * _tree(np.bincount(bins[:, f], labels - p, BINS), np.bincount(bins[:, f], p * (1 - p), BINS))
            table += step
            total += step[bins[:, f]]
    coarse = _coarse(bins)

    def grid(f: int, g: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(coarse[:, f] * PAIR_BINS + coarse[:, g], values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    p = 1 / (1 + np.exp(-total))
    gains = {(f, g): _pair_tree(grid(f, g, labels - p), grid(f, g, p * (1 - p)))[0] for f, g in combinations(range(len(model.edges)), 2)}
    model.pairs = [(f, g, np.zeros((PAIR_BINS, PAIR_BINS))) for f, g in sorted(gains, key=gains.get, reverse=True)[:PAIRS]]
    for _ in range(PAIR_TURNS):
        for f, g, table in model.pairs:
            p = 1 / (1 + np.exp(-total))
            step = RATE * _pair_tree(grid(f, g, labels - p), grid(f, g, p * (1 - p)))[1]
            table += step
            total += step[coarse[:, f], coarse[:, g]]
    return model


def held_out(id_col) -> F.Column:
    """Whether a row is kept from training: a quarter of the ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> AdditiveModel:
    """A model of ``label_col`` (0 or 1) from at most ``SAMPLE_ROWS`` labelled documents outside the held-out part."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values = block_features(block)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), rows], ["label", "features"])

    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
              .select(id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col, "label").limit(SAMPLE_ROWS))
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("label", text_col)
    sample = rows.mapInArrow(features, "label int, features array<double>").toPandas()
    # Rows arrive in any order; sums over them should not depend on it.
    matrix = np.stack(sample["features"].to_numpy()) if len(sample) else np.zeros((0, len(FEATURES)))
    matrix = np.c_[matrix, sample["label"].to_numpy(float)]
    matrix = matrix[np.lexsort(matrix.T)]
    return fit(matrix[:, :-1], matrix[:, -1])


def scored(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.7 on) for each row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values = model.score(block_features(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(values), pa.array((values >= ACCEPTED).astype(np.int32))],
                                                 [id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")


def accepted(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores 0.7 or more."""
    text = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text)):
                yield batch.slice(block.first, len(block)).filter(pa.array(model.score(block_features(block)) >= ACCEPTED))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark, root: str) -> DataFrame:
    """The quality score of every document, by a model of the labelled ones."""
    docs = read(spark, root, "documents")
    return scored(docs, train(docs, read(spark, root, "labels"))).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
