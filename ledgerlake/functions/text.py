"""Case-insensitive text predicates used by the keyword rules.

The rule helpers produce SQL text over a column that is *already
lower-cased*, so a row's description is lower-cased once and every one of the
few hundred keyword tests is a plain substring search inside whole-stage
codegen; a whole rule becomes one expression built on the JVM in one call.

* ``contains`` x: x occurs anywhere.
* ``word`` x: the text contains `` x ``, starts with ``x `` or ends with `` x``.
  Only spaces delimit, and text equal to x does not match.

A NULL text gives NULL, which a ``when(...).otherwise(0)`` turns into 0.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: list[Column]) -> Column:
    """OR of a non-empty list of conditions."""
    return reduce(or_, conditions)


def sql_literal(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_sql(lowered: str, term: str) -> str:
    """SQL text: ``term`` occurs in the lower-cased column ``lowered``."""
    return f"contains({lowered}, {sql_literal(term.lower())})"


def word_sql(lowered: str, term: str) -> str:
    """SQL text: ``term`` occurs as a space-delimited word of the lower-cased column."""
    t = term.lower()
    return (f"(contains({lowered}, {sql_literal(' ' + t + ' ')}) OR startswith({lowered}, {sql_literal(t + ' ')}) "
            f"OR endswith({lowered}, {sql_literal(' ' + t)}))")


def any_sql(parts: list[str]) -> str:
    """SQL text: OR of the parts (false when there are none)."""
    return "(" + " OR ".join(parts) + ")" if parts else "false"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (tabs, line breaks and Unicode spaces included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def capitalised(c: Column) -> Column:
    """Lower case, with a capital at the start and after each blank or ASCII punctuation mark but the apostrophe: ``Uk.Obie.Fps``."""
    words = F.split(F.lower(c), r"(?<=[\s\p{Punct}&&[^']])")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substr(w, F.lit(2)))), "")


def flag(condition: Column) -> Column:
    """1 when the condition is true, else 0 (false and NULL both give 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ref_prefix(text: Column) -> Column:
    """Text before the first case-sensitive ``ref``; empty when there is none.

    ``left(s, instr(s, 'ref') - 1)``: with no ``ref`` the length is -1 and the
    prefix is empty, so ``Preferred`` gives ``P``.
    """
    return F.left(text, F.instr(text, "ref") - F.lit(1))
