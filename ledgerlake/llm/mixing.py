"""Mixing sources to target weights by repeating and thinning out their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, unused, written

WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words; no source is repeated more than ``MOST`` times.
SHARE, MOST = 1.5, 2.0
#: Documents among which one series of draws runs.
DRAWN_TOGETHER = 1000


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to rows of (``source``, ``source_size``): the words that the mix should take of each.

    Weights go to the sources in code-point order, null last, and repeat. A
    target stops at ``most`` times the source; what is left over is shared
    among the others by weight until none is above. One row per source, so the
    running sums over all of them stay small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Each source is full once a unit of weight brings ``fills_at`` words; those that are full first come first.
    rows = (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(most)).withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("all", F.sum("source_size").over(everything) * F.lit(share))
            .withColumn("level", (F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("full", F.col("fills_at") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything)))
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Every row of ``docs`` with ``mix``: its size in words, its source's size and target, and how often the mix repeats it.

    A source's rate is its target over its size. A document is taken
    floor(rate) times, and once more with a probability of what remains. That
    draw is seeded by hashes, so reruns agree. Documents of one source draw in
    groups of about a thousand, ordered by size, from one series of numbers:
    each keeps its probability, but long and short documents balance, and the
    words taken stay near the target. Null texts have size 0. Rows that are
    equal in id and size are interchangeable; an empty table gives an empty mix.
    A column named ``mix`` is replaced.
    """
    mix_size, mix_group, mix_rate, of = (unused(docs, name) for name in ("mix_size", "mix_group", "mix_rate", "mix_source"))
    sized = docs.withColumn(mix_size, F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    sources = written(sized.groupBy(F.col(source_col).alias("source")).agg(F.sum(mix_size).alias("source_size"), F.count("*").alias("n")), "mix_sources")
    targets = written(source_targets(sources.drop("n"), weights, share, most).alias("t").join(sources.alias("s"), F.expr("t.source <=> s.source"))
                      .select(F.struct("t.source", "t.source_size", "t.target", "s.n").alias(of)), "mix_targets")
    group = F.pmod(F.xxhash64(id_col), F.ceil(F.col(f"{of}.n") / DRAWN_TOGETHER))
    rate = F.coalesce(F.col(f"{of}.target") / F.nullif(F.col(f"{of}.source_size"), F.lit(0)), F.lit(0.0))
    series = Window.partitionBy(source_col, mix_group).orderBy(F.desc(mix_size), F.xxhash64(id_col, F.lit(1)), id_col)
    start = F.pmod(F.xxhash64(source_col, mix_group, F.lit(2)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.row_number().over(series)
    part = F.col(mix_rate) - F.floor(mix_rate)
    drawn = F.floor(start + place * part) - F.floor(start + (place - 1) * part)
    return (sized.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, F.col(source_col).eqNullSafe(F.col(f"{of}.source")))
            .withColumn(mix_group, group).withColumn(mix_rate, rate)
            .withColumn("mix", F.struct(F.col(mix_size).alias("size"), F.col(f"{of}.source_size").alias("source_size"), F.col(f"{of}.target").alias("target"),
                                        (F.floor(mix_rate) + drawn).alias("copies")))
            .drop(mix_size, mix_group, mix_rate, of))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    return (with_copies(docs, **options).where("mix.copies > 0")
            .withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).drop("mix"))


def mixed_documents(spark, root: str) -> DataFrame:
    """What the mix of all documents takes of each."""
    return (with_copies(read(spark, root, "documents"))
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "mix.copies"))
