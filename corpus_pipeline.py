"""From raw documents to a training corpus, in five stages.

Low quality goes, one document of each near-duplicate group stays, passages
that still repeat are cut out, documents that hold benchmark items go, and the
sources are mixed to their target weights. Each stage is a function of
``(spark, docs, root)``; its result is written and read again by the next one,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, mixing, quality, repeats, shingle_join
from ledgerlake.llm.tables import read, unused, written

#: Shortest repeated passage that is cut out: about 40 words. Every copy of it goes, so that boilerplate leaves the corpus.
PASSAGE_BYTES = 250


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return quality.accepted(docs, quality.train(docs, read(spark, root, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id; just one row, too, where ids are equal or null."""
    row = unused(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = shingle_join.near_duplicates(rows, row)
    # Texts without words are near-duplicates of nothing. Of these, rows with equal ids are copies.
    blank = F.col("n_shingles") == 0
    first = (rows.select(row, "doc_id").join(groups, row).groupBy(F.when(~blank, F.col("component_id")), F.when(blank, F.col("doc_id")))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("first")).select(f"first.{row}"))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of ``PASSAGE_BYTES`` that occur more than once; those of which nothing is left go."""
    cut = repeats.without_repeats(docs, length=PASSAGE_BYTES)
    text = repeats.kept_text()
    changed = F.size("removed_spans") > 0
    return (cut.withColumn("text", F.when(changed, text).otherwise(F.col("text"))).where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    # Documents without an id are searched too, so a text is known by its hash.
    text, key = F.xxhash64("text"), unused(docs, "text_hash")
    found = decontaminate.contaminated(docs.select(text.alias(key), "text"), read(spark, root, "benchmark"), key).select(key).distinct()
    return docs.withColumn(key, text).join(found, key, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of every source, repeated or thinned out to its target."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
