"""Token ids of texts under a SentencePiece model, and texts of token ids.

The model writes a space as the marker ``▁`` and puts one before each text. If
no piece continues across a marker, every marked word is segmented on its own,
whatever stands around it. So each distinct word is segmented once:

1. texts are taken together in blocks, and each block lists its distinct words;
2. the words are dealt out by hash to a table that segments each of them once;
3. their ids return to the blocks and replace the words by position.

A frequent word travels once per block, and a task holds the distinct words of
one group only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from ledgerlake.llm.tables import read
from ledgerlake.llm.words import Block, blocks, prefix_hashes, span_hashes

MARKER = "▁"
#: Bytes of text in a block, and those for which one group of distinct words is made.
BLOCK_BYTES, GROUP_BYTES = 4 << 20, 16 << 20


def read_model(path: str) -> bytes:
    """The model file at ``path``, if its words can be segmented one by one; else a ValueError says why not."""
    data = Path(path).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(data)
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != model.trainer_spec.BPE:
        raise ValueError(f"{path} is no BPE model")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError(f"{path} changes texts before it segments them")
    if model.trainer_spec.treat_whitespace_as_suffix or any(MARKER in p.piece.lstrip(MARKER) for p in model.pieces):
        raise ValueError(f"{path} has pieces that continue across a whitespace marker")
    return data


def packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed: all first bytes, then all second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(values, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


class MarkedWords:
    """Marked words of a block, in which markers are spaces.

    ``distinct`` holds them without their first marker, ``numbers`` says which
    one stands where, ``bounds`` where each text starts and the last one ends.
    """

    def __init__(self, block: Block):
        data, texts = block.data, block.offsets[:-1][np.diff(block.offsets) > 0]
        starts = data == 32
        starts[1:] &= ~(data[:-1] == 32)
        starts[texts] = True
        at = np.flatnonzero(starts)
        # The marker before a text is not in it, so the first word keeps all its bytes.
        marked = np.ones(len(at), bool)
        marked[np.searchsorted(at, texts)] = False
        kept = np.ones(len(data), bool)
        kept[at[marked]] = False
        ends = np.r_[at - np.cumsum(marked) + marked, len(data) - marked.sum()].astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])]).dictionary_encode()
        self.distinct, self.numbers = words.dictionary, words.indices.to_numpy()
        self.bounds = np.searchsorted(at, block.offsets)
        _, ends, data = self.distinct.buffers()
        self.ends = np.frombuffer(ends, np.int64)[: len(self.distinct) + 1] if len(self.distinct) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[: self.ends[-1]] if data is not None else np.zeros(0, np.uint8)
        self.hashes = span_hashes(prefix_hashes(self.data), self.ends[:-1], self.ends[1:])

    @property
    def digest(self) -> int:
        """Tells blocks with other words, or the same ones in another order, apart."""
        return int((self.hashes * (2 * np.arange(len(self.hashes), dtype=np.uint64) + np.uint64(1))).sum(dtype=np.uint64).view(np.int64))

    def dealt(self, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words' numbers in the order of their groups, and where each group starts."""
        group = (self.hashes % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        return order, np.searchsorted(group[order], np.arange(groups + 1))


def _numbered(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[int, pa.RecordBatch, MarkedWords]]:
    """Blocks of rows (id, text): number, rows and words."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in blocks(batch.column(1), block_bytes):
            yield number, batch.slice(block.first, len(block)), MarkedWords(block)
            number += 1


def _column(values, kind: pa.DataType) -> pa.Array:
    return pa.array(values, kind)


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
            decoded_col: str | None = None, block_bytes: int = BLOCK_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``id_col`` and ``ids`` for each row of ``docs``: its text's tokens as the library's ``encode`` gives them.

    ``model`` comes from :func:`read_model`. There are no begin or end ids and no
    sampling. Null and empty texts have no tokens. ``docs`` is read twice and
    must give its rows in the same order each time, as a stored table does;
    where it does not, the job fails rather than mix up words. With
    ``decoded_col``, that column has the text which the ids stand for, as
    :func:`decoded` gives it, without another pass over the tokens.
    """
    # A marker in the text itself means a space to the model.
    texts = docs.select(F.col(id_col), F.replace(F.col(text_col), F.lit(MARKER), F.lit(" ")).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // group_bytes + 1

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, found in _numbered(batches, block_bytes):
            order, starts = found.dealt(groups)
            full = np.flatnonzero(np.diff(starts))
            parts = [order[starts[g] : starts[g + 1]] for g in full]
            texts = [b"".join(found.distinct.take(pa.array(p)).to_pylist()) for p in parts]
            yield pa.RecordBatch.from_arrays([
                _column(full, pa.int64()), _column([number] * len(full), pa.int64()), _column([found.digest] * len(full), pa.int64()),
                _column([packed(np.diff(found.ends)[p]) for p in parts], pa.binary()), _column([zlib.compress(t, 1) for t in texts], pa.binary())],
                ["group", "block", "digest", "sizes", "words"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, known, at = sentencepiece.SentencePieceProcessor(model_proto=model), {}, None
        # The last word of a text that ends with a space is a marker alone.
        alone = library.encode("a ")[len(library.encode("a")) :]
        for batch in batches:
            for row in range(len(batch)):
                group, block, digest, sizes, data = (c[row].as_py() for c in batch.columns)
                if group != at:
                    known, at = {b"": alone}, group
                data, ends = zlib.decompress(data), np.r_[0, np.cumsum(unpacked(sizes))].tolist()
                asked = [data[a:b] for a, b in zip(ends, ends[1:])]
                new = [w for w in asked if w not in known]
                known.update(zip(new, library.encode(new, num_threads=1)))
                ids = [known[w] for w in asked]
                yield pa.RecordBatch.from_arrays([
                    _column([block], pa.int64()), _column([digest], pa.int64()), _column([group], pa.int64()),
                    _column([packed(np.fromiter(map(len, ids), np.uint32, len(ids)))], pa.binary()),
                    _column([packed(np.fromiter(chain.from_iterable(ids), np.uint32))], pa.binary())], ["block", "digest", "group", "sizes", "ids"])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, found in _numbered(batches, block_bytes):
            # Frequent words get small numbers, which compress better.
            order = np.argsort(-np.bincount(found.numbers, minlength=len(found.distinct)), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            dealt, _ = found.dealt(groups)
            yield pa.RecordBatch.from_arrays([
                _column([number], pa.int64()), _column([found.digest], pa.int64()), pa.ListArray.from_arrays(_column([0, len(rows)], pa.int32()), rows.column(0)),
                _column([packed(np.diff(found.bounds))], pa.binary()), _column([packed(rank[found.numbers])], pa.binary()), _column([packed(rank[dealt])], pa.binary())],
                ["block", "digest", "rows", "words", "numbers", "dealt"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sizes, numbers, dealt = (unpacked(batch.column(k)[row].as_py()) for k in (1, 2, 3))
                known = batch.column(4)[row].as_py() or []
                counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(k["sizes"]) for k in known)])
                if len(counts) != len(dealt):
                    raise RuntimeError("the texts came in another order when they were read again; write them to a table first")
                ids = np.concatenate([np.zeros(0, np.int64), *(unpacked(k["ids"]) for k in known)]).astype(np.int32)
                # Word ``dealt[k]`` has the ids from ``first`` of it on.
                first, count = np.empty(len(counts), np.int64), np.empty(len(counts), np.int64)
                first[dealt], count[dealt] = np.cumsum(counts) - counts, counts
                yield from _tokens(batch.column(0)[row].values, np.r_[0, np.cumsum(sizes)], numbers, first, count, ids, id_col, block_bytes // 16)

    kind = docs.schema[id_col].dataType.simpleString()
    known = (texts.mapInArrow(words, "group long, block long, digest long, sizes binary, words binary")
             .repartition("group").sortWithinPartitions("group")
             .mapInArrow(segment, "block long, digest long, group long, sizes binary, ids binary")
             .groupBy("block", "digest").agg(F.sort_array(F.collect_list(F.struct("group", "sizes", "ids"))).alias("known")))
    finish = joined if decoded_col is None else lambda batches: _texts(joined(batches), model, 1, decoded_col)
    return (texts.mapInArrow(sequences, f"block long, digest long, rows array<{kind}>, words binary, numbers binary, dealt binary")
            .join(known, ["block", "digest"], "left").select("rows", "words", "numbers", "dealt", "known")
            .mapInArrow(finish, f"`{id_col}` {kind}, ids array<int>" + (f", `{decoded_col}` string" if decoded_col else "")))


def _tokens(rows: pa.Array, bounds: np.ndarray, numbers: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray,
            id_col: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows with their tokens, about ``limit`` of these at once; ``bounds`` says where each row's words start."""
    total = np.r_[0, np.cumsum(count[numbers])]
    a = 0
    while a < len(rows):
        b = max(a + 1, int(np.searchsorted(total[bounds], total[bounds[a]] + limit, "right")) - 1)
        words = numbers[bounds[a] : bounds[b]]
        ends = total[bounds[a] : bounds[b] + 1] - total[bounds[a]]
        at = np.repeat(first[words] - ends[:-1], count[words]) + np.arange(ends[-1])
        lists = pa.ListArray.from_arrays(_column(total[bounds[a : b + 1]] - total[bounds[a]], pa.int32()), pa.array(ids[at]))
        yield pa.RecordBatch.from_arrays([rows.slice(a, b - a), lists], [id_col, "ids"])
        a = b


def _texts(batches: Iterator[pa.RecordBatch], model: bytes, place: int, text_col: str) -> Iterator[pa.RecordBatch]:
    """Adds the text that the ids in column number ``place`` stand for."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    # A part at a time: a batch can hold thousands of long texts.
    for batch in (b.slice(a, 200) for b in batches for a in range(0, len(b), 200)):
        column = batch.column(place)
        ends, ids = column.offsets.to_pylist(), column.values.to_numpy(False)
        texts = [library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string(), mask=column.is_null().to_numpy(False))], [*batch.schema.names, text_col])


def decoded(tokens: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with ``text_col``: the text that the library's ``decode`` makes of ``ids_col``; none for null.

    A column named ``text_col`` is replaced.
    """
    tokens = tokens.drop(text_col)
    place = tokens.columns.index(ids_col)
    return tokens.mapInArrow(lambda batches: _texts(batches, model, place, text_col), StructType([*tokens.schema.fields, *StructType.fromDDL(f"`{text_col}` string").fields]))


def document_tokens(spark, root: str, model: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of them and of the text they stand for.

    ``model`` is the path of the model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    data = read_model(model or f"{environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    tokens = encoded(read(spark, root, "documents"), data, decoded_col="text")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))
