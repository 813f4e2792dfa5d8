"""Cleared balance from the balance JSON of a ledger row.

``balance`` holds ``{"balances": [{type, creditDebitIndicator, amount: {amount, currency}}]}``
with amounts in minor units, as a string or a JSON number. The parsed array is
filtered to ``InterimCleared`` elements and exploded in place, so the join of
extracted balances back to their rows costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BALANCE_TYPE = "InterimCleared"

BALANCE_SCHEMA = T.StructType([
    T.StructField("balances", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("creditDebitIndicator", T.StringType()),
        T.StructField("amount", T.StructType([T.StructField("amount", T.StringType()),
                                              T.StructField("currency", T.StringType())])),
    ]))),
])

BALANCE_DECIMAL = T.DecimalType(38, 9)


def cleared_elements(balance: Column) -> Column:
    """Array of the ``InterimCleared`` elements; NULL for malformed text."""
    parsed = F.from_json(balance, BALANCE_SCHEMA, {"mode": "PERMISSIVE"})
    return F.filter(parsed["balances"], lambda e: e["type"] == F.lit(BALANCE_TYPE))


def reported_amount(element: Column) -> Column:
    """Signed major-unit amount of one element; NULL when missing or non-numeric."""
    minor = element["amount"]["amount"].try_cast(BALANCE_DECIMAL)
    major = (minor / F.lit(100)).cast(BALANCE_DECIMAL)
    return F.when(element["creditDebitIndicator"] == F.lit("DEBIT"), -major).otherwise(major)


def element_amount(element: Column) -> Column:
    """Signed major-unit amount of one element; 0 when missing or non-numeric."""
    return F.coalesce(reported_amount(element), F.lit(0).cast(BALANCE_DECIMAL)).cast(BALANCE_DECIMAL)


def with_cleared_balance(df: DataFrame, balance_col: str = "balance", out: str = "new_balance_amount") -> DataFrame:
    """One row per cleared element with its amount, or one row with 0.

    Rows whose balance is NULL, malformed, lacks the list, has an empty list or
    no cleared element keep exactly one row with 0.
    """
    exploded = df.withColumn("_balance_elem", F.explode_outer(cleared_elements(F.col(balance_col))))
    return exploded.withColumn(out, element_amount(F.col("_balance_elem"))).drop("_balance_elem")
