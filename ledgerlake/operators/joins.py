"""Skew-safe left lookup joins.

The ledger's lookup keys are badly distributed: the foreign-exchange id is
NULL on almost every row, card ids are NULL on every non-card row, and one
account (with its company) carries about a tenth of all rows. A plain
shuffled join sends every NULL-key row to one reducer and every row of the hot
account to another.

:func:`lookup_join` adds a salt to the join key:

* rows with a NULL key can never match, so they get a salt drawn from a wide
  range and spread evenly over all reducers;
* rows of a *hot* key get one of ``salts`` salts, and the lookup rows of that
  key are replicated once per salt (a hot key has few lookup rows, so the
  replication is small and bounded by ``len(hot) * salts * rows_per_key``);
* all other rows keep salt 0 and join as usual.

The salt is a hash of stable row columns, never ``rand()``, so a recomputed
task after an executor loss sends every row to the same place again.

Hot keys are found with :func:`find_hot_keys` on a pruned scan of the key
column; the result is bounded by ``1 / min_share`` keys, so it is safe to
collect and embed as a literal set.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 1 << 16


def find_hot_keys(df: DataFrame, keys: list[str], min_share: float = 0.01) -> list[tuple]:
    """Key values that hold at least ``min_share`` of the non-NULL rows.

    At most ``ceil(1 / min_share)`` keys can qualify, so the top-k collected to
    the driver has a proven size bound.
    """
    present = df.select(*keys).where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    counts = present.groupBy(*keys).count()
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
    if total == 0:
        return []
    limit = math.ceil(1 / min_share)
    top = counts.orderBy(F.col("count").desc()).limit(limit).collect()
    return [tuple(r[k] for k in keys) for r in top if r["count"] >= min_share * total]


def _in_hot(cols: list[Column], hot: list[tuple]) -> Column:
    if not hot:
        return F.lit(False)
    if len(cols) == 1:
        return cols[0].isin([h[0] for h in hot])
    # One set-membership test on the key tuple (an InSet once optimised).
    names = [f"k{i}" for i in range(len(cols))]
    key = F.struct(*[c.alias(n) for c, n in zip(cols, names)])
    return key.isin([F.struct(*[F.lit(v).alias(n) for v, n in zip(h, names)]) for h in hot])


SALT = "_join_salt"


def _pairs(keys) -> list[tuple[str, str]]:
    return list(keys.items()) if isinstance(keys, dict) else [(k, k) for k in keys]


def salt_facts(facts: DataFrame, keys: list[str], hot: list[tuple] = (), salts: int = 64,
               spread: list[str] = ("txn_key",)) -> DataFrame:
    """Add the join salt for ``keys``: wide for NULL keys, ``salts`` ways for hot keys, else 0."""
    fact_keys = [F.col(k) for k in keys]
    row_hash = F.xxhash64(*[F.col(c) for c in spread], *fact_keys)
    any_null = reduce(or_, [k.isNull() for k in fact_keys])
    salt = (F.when(any_null, F.pmod(row_hash, F.lit(NULL_SPREAD)))
            .when(_in_hot(fact_keys, list(hot)), F.pmod(row_hash, F.lit(salts)))
            .otherwise(F.lit(0).cast("bigint")))
    return facts.select("*", salt.alias(SALT))


def join_salted(salted_facts: DataFrame, dim: DataFrame, keys: list[str] | dict[str, str], *,
                condition=None, hot: list[tuple] = (), salts: int = 64) -> DataFrame:
    """Left-join ``dim`` to facts already salted on the same keys; the salt column is kept.

    Consecutive joins on the same keys and salt reuse the facts' partitioning,
    so the wide fact rows are shuffled once for all of them.
    """
    pairs = _pairs(keys)
    dim_key_names = {d for _, d in pairs}
    dim_values = [c for c in dim.columns if c not in dim_key_names]
    dim_keys = [F.col(d) for _, d in pairs]
    dim_salts = F.explode(F.when(_in_hot(dim_keys, list(hot)), F.sequence(F.lit(0).cast("bigint"),
                                                                           F.lit(salts - 1).cast("bigint")))
                          .otherwise(F.array(F.lit(0).cast("bigint"))))
    salted_dim = dim.where(reduce(and_, [k.isNotNull() for k in dim_keys])).select(
        *[F.col(d).alias(f"_dim_{d}") for _, d in pairs], *dim_values, dim_salts.alias("_dim_salt"))
    on = [salted_facts[f] == salted_dim[f"_dim_{d}"] for f, d in pairs]
    on.append(salted_facts[SALT] == salted_dim["_dim_salt"])
    if condition is not None:
        on.append(condition(lambda c: salted_facts[c], lambda c: salted_dim[c]))
    joined = salted_facts.join(salted_dim, reduce(and_, on), "left")
    return joined.select(*salted_facts.columns, *dim_values)


def lookup_join(facts: DataFrame, dim: DataFrame, keys: list[str] | dict[str, str], *,
                condition=None, hot: list[tuple] = (), salts: int = 64,
                spread: list[str] = ("txn_key",)) -> DataFrame:
    """``facts LEFT JOIN dim`` on equal keys (and an optional extra condition).

    ``keys`` maps fact columns to dim columns (a list when the names agree).
    Dim key columns are dropped from the output, so the result has the fact
    columns followed by the dim's other columns. ``condition`` is a function of
    (facts-side column getter, dim-side column getter) giving an extra join
    condition, such as a validity interval. NULL keys never match.
    """
    pairs = _pairs(keys)
    salted = salt_facts(facts, [f for f, _ in pairs], hot, salts, spread)
    return join_salted(salted, dim, keys, condition=condition, hot=hot, salts=salts).drop(SALT)
