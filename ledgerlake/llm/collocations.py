"""Phrases whose words occur together far more often than by chance.

Phrases are paths in a graph of words that follow one another. Its nodes are
phrases of up to three words. They are counted as hashes in blocks of text: each
block sends its distinct ones to where they are added up, and learns which are
frequent. So a frequent word travels once per block.

Its edges are the longest grams. A piece of text, up to a punctuation mark, is
cut further wherever three neighbouring words are no frequent node: no frequent
phrase crosses such a place. At each word that remains, one gram starts: an edge
of five words, or a shorter one at the end of its piece. A phrase of four words
occurs as often as the edges and ends that begin with it. A phrase that nearly
always continues the same way is a part of the longer one, and gives way to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written
from ledgerlake.llm.words import Words, blocks, mix, prefix_hashes, sequence_hashes, span_hashes

LONGEST = 5
LEAST_COUNT = 100
#: A phrase gives way to a longer one that is this percentage as frequent.
ABSORBED_PERCENT = 100
PHRASES = 2000
BLOCK_BYTES = 8 << 20
#: Words, pairs and triples that are added up in one group.
GROUP_KEYS = 3_000_000

BETWEEN_PIECES = np.zeros(256, bool)
BETWEEN_PIECES[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN_WORDS = BETWEEN_PIECES.copy()
BETWEEN_WORDS[[32, 9]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def marked(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes whose lowest two bits tell of how many words they are."""
    return hashes & ~np.uint64(3) | np.uint64(n)


class Pieces:
    """Words of texts with their languages.

    ``hashes[k]`` has the grams of k + 1 words, up to three, that start at each word; 0 where the piece ends before.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array):
        names = next(blocks(langs, 1 << 62))
        # Mixed once more: the word "en" in a text in "de" is not the word "de" in one in "en".
        lang = mix(span_hashes(prefix_hashes(names.data), names.offsets[:-1], names.offsets[1:]) + np.uint64(1))
        words, piece, text, data, sizes, pieces = [], [], [], [], [], 0
        for block in blocks(texts, 1 << 19):
            found = Words(block, ~BETWEEN_WORDS[block.data])
            of = np.repeat(np.arange(len(block)), np.diff(found.bounds)) + block.first
            # Each text adds one, so that no piece goes on in the next text.
            ends = np.r_[0, np.cumsum(BETWEEN_PIECES[block.data])]
            piece.append(ends[found.start] + of + pieces)
            pieces += ends[-1]
            words.append(mix(found.hash + lang[of]))
            text.append(of)
            sizes.append(found.end - found.start)
            data.append(LOWER[block.data[~BETWEEN_WORDS[block.data]]])
        words, piece, self.text, sizes, data = map(np.concatenate, (words, piece, text, sizes, data))
        self.strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), pa.py_buffer(data)])
        self.hashes = [marked(words, 1)]
        for n in (2, 3):
            grams = np.zeros(len(words), np.uint64)
            inside = np.flatnonzero(piece[n - 1 :] == piece[: max(len(piece) - n + 1, 0)])
            grams[inside] = marked(mix(sequence_hashes(words, n)[inside]), n)
            self.hashes.append(grams)

    def phrases(self, first: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each of ``first`` on, with spaces between them."""
        return pc.binary_join_element_wise(*[self.strings.take(pa.array(first + k)) for k in range(n)], pa.scalar(b" ", pa.large_binary())).cast(pa.binary())


def packed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: all first bytes, then all second ones. High bytes of small values compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _blocked(block_bytes: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(1), block_bytes):
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), c) for c in rows.columns]], ["block", "langs", "texts"])
                number += 1

    return gather


def _sent(groups: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, langs, texts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found = Pieces(langs.values, texts.values)
                keys, n = np.unique(np.concatenate([h[h != 0] for h in found.hashes]), return_counts=True)
                # Upper bits choose the group, so that a group's keys lie close together.
                cuts = np.searchsorted(keys, np.array([g * (1 << 64) // groups for g in range(groups)], np.uint64))
                parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
                full = [g for g, p in enumerate(parts) if p.stop > p.start]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int64()), pa.array([number] * len(full), pa.int64()), pa.array([packed(np.diff(keys[parts[g]], prepend=np.uint64(0))) for g in full], pa.binary()),
                    pa.array([packed(n[parts[g]]) for g in full], pa.binary())], ["group", "block", "keys", "counts"])

    return send


def _frequent(least: int):
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        """For each block that sent keys to this group: the frequent ones that it needs.

        The first block to send a key gets its count. All get the frequent triples, the others with 0 as the count.
        """
        keys = [np.cumsum(unpacked(x)) for x in rows["keys"]]
        sent = np.concatenate(keys)
        _, first, which = np.unique(sent, return_index=True, return_inverse=True)
        total = np.bincount(which, np.concatenate([unpacked(x) for x in rows["counts"]])).astype(np.int64)[which]
        owned = np.zeros(len(sent), bool)
        owned[first] = True
        needed = (total >= least) & (owned | (sent & np.uint64(3) == 3))
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        parts = [(k[n], t[n]) for k, n, t in zip(keys, np.split(needed, cuts), np.split(np.where(owned, total, 0), cuts))]
        return pd.DataFrame({"block": rows["block"], "keys": [packed(np.diff(k, prepend=np.uint64(0))) for k, _ in parts], "counts": [packed(t) for _, t in parts]})

    return add


def _grams(longest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block and language: edges and ends with their counts in the block; nodes that this block names, with
        their count in all blocks; the number of words, as the phrase without any."""
        for batch in batches:
            for langs, texts, known in zip(*batch.columns):
                found, known = Pieces(langs.values, texts.values), known.as_py() or []
                keys = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(unpacked(k["keys"])) for k in known)])
                totals = np.concatenate([np.zeros(0, np.uint64), *(unpacked(k["counts"]) for k in known)]).astype(np.int64)
                order = np.argsort(keys)
                keys, totals = np.r_[keys[order], np.uint64(0)], totals[order]

                def rows(first: np.ndarray, n: int, count: np.ndarray) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([langs.values.take(pa.array(found.text[first])), found.phrases(first, n).cast(pa.string()), pa.array(count)], ["lang", "phrase", "n"])

                for n, hashes in enumerate(found.hashes, 1):
                    place = np.searchsorted(keys[:-1], hashes)
                    frequent = np.flatnonzero((keys[place] == hashes) & (hashes != 0))
                    named, first = np.unique(place[frequent], return_index=True)
                    named, first = named[totals[named] > 0], frequent[first[totals[named] > 0]]
                    if len(named):
                        yield rows(first, n, totals[named])
                # An edge goes on for as long as frequent triples follow one another; the last loop leaves these.
                triples, at = np.zeros(len(hashes), bool), np.arange(len(hashes))
                triples[frequent] = True
                ends = np.r_[np.flatnonzero(~triples), len(triples)]
                size = np.minimum(ends[np.searchsorted(ends, at)] - at + 2, longest)
                for n in range(4, longest + 1):
                    at = np.flatnonzero(size == n)
                    if len(at):
                        _, first, count = np.unique(sequence_hashes(found.hashes[0], n)[at], return_index=True, return_counts=True)
                        yield rows(at[first], n, count)
                count = np.bincount(found.text, minlength=len(langs.values))
                yield pa.RecordBatch.from_arrays([langs.values, pa.array([""] * len(count), pa.string()), pa.array(count)], ["lang", "phrase", "n"])

    return cut


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lang``, ``words`` and ``n``: how often each phrase of 2 to ``longest`` words occurs, if at least ``least`` times.

    Also the counts of these phrases' words, and as the phrase without words
    the number of all words of the language. Overlapping occurrences count.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stored = written(texts.mapInArrow(_blocked(block_bytes), "block long, langs array<string>, texts array<string>"), "phrase_blocks", group_rows=1)
    size = stored.select(F.explode("texts").alias("text")).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Of usual text, a block sends about one for three bytes.
    groups = size // (3 * GROUP_KEYS) + 1
    known = (stored.select("block", "langs", "texts").mapInArrow(_sent(groups), "group long, block long, keys binary, counts binary")
             .groupBy("group").applyInPandas(_frequent(least), "block long, keys binary, counts binary")
             .groupBy("block").agg(F.collect_list(F.struct("keys", "counts")).alias("known")))
    grams = stored.join(known, "block", "left").select("langs", "texts", "known").mapInArrow(_grams(longest), "lang string, phrase string, n long")
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    grams = written(grams.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", words.alias("words"), "n"), "phrase_grams")
    begun = F.explode(F.transform(F.sequence(F.lit(4), F.size("words")), lambda k: F.slice("words", F.lit(1), k)))
    edges = grams.where(F.size("words") >= 4).select("lang", begun.alias("words"), "n").groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return written(edges.unionByName(grams.where(F.size("words") <= min(longest, 3))), "phrase_counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, phrases: int | None = PHRASES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The best ``phrases`` of each language: ``lang``, ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n``, and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest place,
    ``n`` all words of the language; the score is 1000 a n / (l r), floored. Ties
    go to the more frequent phrase, then by code points. Null texts are empty, and
    a null language is ``und``. Letters A to Z count as small ones.
    """
    counts = phrase_counts(docs, text_col, lang_col, longest, least, block_bytes)
    found = counts.where(F.size("words") >= 2)
    # What lies in a much longer phrase also lies in one of a single word more, which is at least as frequent.
    parts = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = found.where(F.size("words") >= 3).select("lang", parts.alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = found.join(longer, ["lang", "words"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("n") * absorbed_percent, F.lit(True)))

    cuts = (kept.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words"))))
    side = lambda words, n: counts.where(F.size("words") >= 1).select("lang", F.col("words").alias(words), F.col("n").alias(n))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("n"))
    exact = lambda c: F.col(c).cast("decimal(17,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact("a") * exact("n")), exact("l") * exact("r"))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
              .select("lang", F.array_join("words", " ").alias("phrase"), "cut.*"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    ranked = scored.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score")
    return ranked if phrases is None else ranked.where(F.col("rank") <= phrases)


def document_collocations(spark, root: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read(spark, root, "documents"))
