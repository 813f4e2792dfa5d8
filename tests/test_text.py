"""Keyword predicates agree with plain Python definitions on generated texts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.text import contains_sql, ref_prefix, word_sql

TERM = "Ab C"
texts = st.text(alphabet=st.sampled_from(["a", "b", "A", "B", " ", "c", "C", "r", "e", "f", "\t", "_"]),
                max_size=12)


def python_word(text: str, term: str) -> bool:
    t, d = term.lower(), text.lower()
    return f" {t} " in d or d.startswith(f"{t} ") or d.endswith(f" {t}")


def python_prefix(text: str) -> str:
    at = text.find("ref")
    return "" if at < 0 else text[:at]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_predicates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string").withColumn("l", F.lower("d"))
    got = df.select("d", F.expr(word_sql("l", TERM)).alias("w"), F.expr(contains_sql("l", TERM)).alias("c"),
                    ref_prefix(F.col("d")).alias("p")).collect()
    for row in got:
        assert row.w == python_word(row.d, TERM)
        assert row.c == (TERM.lower() in row.d.lower())
        assert row.p == python_prefix(row.d)
