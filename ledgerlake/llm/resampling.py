"""Drawing the documents that look most like a target text collection.

Each n-gram of words falls into one of a fixed number of buckets. A bucket gains
by being more frequent in the target than in the corpus; a document weighs as
much as its n-grams gain on average. Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to their importance,
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written

BUCKETS = 10_000
SEED = 2024
#: Shortest document that can be drawn, in words, and percentage of these that is drawn.
LEAST_WORDS, DRAWN_PERCENT = 20, 10
#: Everything in ASCII but digits and small letters stands between words.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def gram_patterns(sizes: Sequence[int]) -> list[regex.Pattern]:
    """For each size, a pattern of so many words from one word boundary to another, one space between them."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1)) for n in sizes]


def gram_buckets(text: bytes | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Words of a text, and the bucket of each of its n-grams. The patterns scan it with overlaps."""
    words = SEPARATORS.sub(b" ", (text or b"").lower()).strip(b" ")
    found = np.fromiter((crc32(m[0]) for p in patterns for m in p.finditer(words, overlapped=True)), np.uint32)
    return words.count(b" ") + 1 if words else 0, found.astype(np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", sizes: Sequence[int] = (1,), buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``, the n-grams of all texts that fall into it; empty buckets are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, total = gram_patterns(sizes), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(gram_buckets(text.as_py(), patterns, buckets)[1], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    return texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Of two results of :func:`bucket_counts`: 1000 times the log of each bucket's share in the target over that in the corpus, floored.

    One is added to every count. The result has ``buckets`` values, whatever the size of the tables.
    """
    spark = corpus.sparkSession
    counts = (spark.range(buckets).withColumnRenamed("id", "bucket").join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
              .join(target.withColumnRenamed("n", "t"), "bucket", "left").select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t")))
    total = Window.partitionBy()
    ratio = ((F.col("t") + 1) * (F.sum("s").over(total) + buckets)).cast("double") / ((F.col("s") + 1) * (F.sum("t").over(total) + buckets)).cast("double")
    rows = counts.select("bucket", F.floor(F.log(ratio) * 1000).alias("gain")).collect()
    gains = np.zeros(buckets, np.int64)
    gains[[r.bucket for r in rows]] = [r.gain for r in rows]
    return gains


def ranked(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text", sizes: Sequence[int] = (1,),
           buckets: int = BUCKETS, seed: int = SEED, least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank`` and ``text_hash`` for each row of ``docs``.

    ``rank`` counts the drawn documents from 1, and is null for all others.
    Ties go to the smaller id. Noise depends on the seed and the id only, so
    reruns agree; rows without an id share one value. Null texts have no words
    and weigh 0. Rows that are equal in id and score are ranked in any order.
    """
    corpus = written(bucket_counts(docs, text_col, sizes, buckets), "bucket_counts")
    gains = bucket_gains(corpus, written(bucket_counts(target, target_text_col, sizes, buckets), "bucket_counts"), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = gram_patterns(sizes)
        for batch in batches:
            rows = np.zeros((len(batch), 3), np.int64)
            for k, text in enumerate(batch.column(2)):
                words, found = gram_buckets(text.as_py(), patterns, buckets)
                rows[k] = words, len(found), gains[found].sum() // max(len(found), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, rows.T.copy())], ["id", "text_hash", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))) * -1000)
    scored = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
                     .mapInArrow(weigh, f"id {kind}, text_hash long, n_words long, n_features long, weight long")
                     .withColumn("score", F.col("weight") + noise).withColumn("short", F.col("n_words") < least_words), "importance_scores")
    # Sorted over all tasks, long documents first. A row's rank is its place in its part, after all parts before.
    order = [F.col("short"), F.col("score").desc(), F.col("id")]
    ordered = written(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "importance_order")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long_enough"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                          F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(before), "part")
            .select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"), "text_hash"))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn rows of ``docs``. Rows equal in id and text come together."""
    drawn = ranked(docs, target, id_col, text_col, **options).where("rank is not null").select(F.col(id_col).alias("drawn_id"), "text_hash")
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["drawn_id"]) & (F.xxhash64(docs[text_col]) == drawn["text_hash"]), "left_semi")


def documents_like_benchmark(spark, root: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark texts as the target."""
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    return ranked(read(spark, root, "documents"), read(spark, root, "benchmark")).select(*[F.col(c).cast("long") for c in columns], "n_words")
