"""Spellings of one payer or payee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.ledger import latest_txns
from ledgerlake.sources.sinks import written

LEGAL_FORMS = ["ltd", "limited", "llp"]
#: Shorter names are too easily one letter apart.
LEAST_LENGTH = 8


def plain_name(name: Column) -> Column:
    """Lower-case words with single blanks, without a legal form at the end."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.regexp_replace(words, f" ({'|'.join(LEGAL_FORMS)})$", "")


def counterparty_names(raw: DataFrame) -> DataFrame:
    """Each creditor and debtor name with its group's name and the number of ledger rows that have it.

    Names group if their plain forms are equal or one letter apart (added, lost
    or replaced; not the first one, and no digit), also through others.

    Two names are one letter apart if they are equal once a letter is taken out
    of one or of both at the same place. Each name is therefore joined by its
    shortened forms, and no name is compared with all others.
    """
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "creditor_name", "debtor_name"))
    names = written(rows.select(F.explode(F.array_distinct(F.array("creditor_name", "debtor_name"))).alias("name")).where("name is not null")
                    .groupBy("name").agg(F.count("*").alias("n_rows")).withColumn("plain", plain_name(F.col("name"))), "counterparties")
    long = names.select("plain").where(F.length("plain") >= LEAST_LENGTH).distinct()
    rest = lambda k: F.md5(F.concat(F.substring("plain", F.lit(1), k - 1), F.substring("plain", k + 1, F.length("plain"))))
    places = F.filter(F.sequence(F.lit(2), F.length("plain")), lambda k: ~F.substring("plain", k, F.lit(1)).rlike(r"\p{Nd}"))
    shorter = written(long.select("plain", F.explode(F.transform(places, lambda k: F.struct(k.alias("place"), rest(k).alias("rest")))).alias("cut"))
                      .select("plain", "cut.place", "cut.rest"), "shortened_names")
    replaced = shorter.groupBy("place", "rest").agg(F.min("plain").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = (shorter.join(replaced, ["place", "rest"]).select("plain", "first")
             .unionByName(shorter.join(long.select(F.col("plain").alias("first"), F.md5("plain").alias("rest")), "rest").select("plain", "first")))
    groups = connected_components(links, "plain", "first").withColumnsRenamed({"node": "plain", "component": "group_name"})
    return names.join(groups, "plain", "left").select("name", F.coalesce("group_name", "plain").alias("group_name"), "n_rows")
