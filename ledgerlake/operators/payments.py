"""What companies pay: again and again, after refunds, and to whom and how much as a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.ledger import latest_txns
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings
from ledgerlake.sources.sinks import written


def payee() -> Column:
    """Who is paid, in lower case and with single blanks: the merchant of a card payment, else the creditor."""
    name = F.when(F.col("type") == "CARD_TRANSACTION", F.col("merchant_name")).otherwise(F.col("creditor_name"))
    return F.regexp_replace(strip_ws(F.lower(name)), r"(?U)\s+", " ")


def lower_median(values: str) -> Column:
    """Median of an array column; of two middle values, the lower one."""
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def recurring_payments(raw: DataFrame, least_dates: int = 3, tolerance: float = 0.1, regular_share: float = 0.75,
                       settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Payees that a company pays at regular intervals: how often, since when, how much, and when next.

    A series is company, payee and currency. What is paid on one day counts as
    one payment, so a series has at most one entry per day, however many rows it
    has. A gap between two days is regular if it is within ``tolerance`` of the
    series' median gap, rounded up to whole days. A series recurs if it has
    ``least_dates`` days and ``regular_share`` of its gaps are regular.
    """
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "status", "issuer", "credit_debit_indicator", "type", "company_id",
                                  "merchant_name", "creditor_name", "amount_currency", "amount_amount", "booking_date_time"))
    paid = rows.where((F.col("status") == "CLEARED") & (F.col("issuer") == settings.issuer) & (F.col("credit_debit_indicator") == "DEBIT")
                      & F.col("company_id").isNotNull() & F.col("booking_date_time").isNotNull() & F.col("amount_amount").isNotNull())
    series = ["company_id", "payee", "amount_currency"]
    days = (paid.withColumn("payee", payee()).where(F.col("payee") != "")
            .groupBy(*series, F.to_date("booking_date_time").alias("day")).agg(F.sum("amount_amount").cast("decimal(38,2)").alias("amount"))
            .groupBy(*series).agg(F.sort_array(F.collect_list("day")).alias("days"), F.collect_list("amount").alias("amounts"))
            .where(F.size("days") >= max(least_dates, 2)))
    gaps = days.withColumn("gaps", F.transform(F.sequence(F.lit(1), F.size("days") - 1), lambda k: F.date_diff(F.get("days", k), F.get("days", k - 1))))
    periods = gaps.withColumn("period_days", lower_median("gaps"))
    off = F.ceil(F.col("period_days") * F.lit(str(tolerance)).cast("decimal(10,6)"))
    regular = F.size(F.filter("gaps", lambda g: F.abs(g - F.col("period_days")) <= off))
    return periods.where(regular >= F.size("gaps") * regular_share).select(
        *series, F.size("days").cast("long").alias("n_dates"), F.get("days", F.lit(0)).alias("first_date"), F.element_at("days", -1).alias("last_date"),
        "period_days", lower_median("amounts").alias("typical_amount"), F.date_add(F.element_at("days", -1), F.col("period_days")).alias("next_date"))


def payment_chains(raw: DataFrame) -> DataFrame:
    """Payments with the refunds and reversals that refer to them, directly or through others: what was paid in the end.

    A chain holds all rows whose references are tied together, whatever their
    status; only cleared amounts count. One row per chain and currency.
    ``missing_originals`` are references of the chain that no row has as its own.
    An empty reference is none. Rows are added up per reference first, so one
    that very many rows share costs one row in every join.
    """
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "status", "credit_debit_indicator", "amount_amount", "amount_currency",
                                  "transaction_reference", "original_transaction_reference"))
    own, original = (F.nullif(c, F.lit("")) for c in ("transaction_reference", "original_transaction_reference"))
    side = F.when(F.col("status") == "CLEARED", F.col("credit_debit_indicator"))
    by_reference = written(
        rows.select("txn_key", "amount_currency", "amount_amount", side.alias("side"), own.alias("own"), original.alias("original")).where("own is not null or original is not null")
        .groupBy("own", "original", "amount_currency").agg(
            F.min("txn_key").alias("chain_id"), F.count("*").alias("n_rows"),
            *[F.sum(F.when(F.col("side") == s, F.col("amount_amount"))).alias(name) for s, name in (("DEBIT", "debited"), ("CREDIT", "credited"))]), "references")
    tied = connected_components(by_reference.where("original is not null"), "own", "original")
    originals = by_reference.select(F.col("original").alias("node")).where("node is not null").distinct()
    # References that are tied to no other one are chains of their own.
    chains = written(originals.join(tied, "node", "full").select("node", F.coalesce("component", "node").alias("chain")), "reference_chains")
    missing = (originals.join(by_reference.select(F.col("own").alias("node")), "node", "left_anti").join(chains, "node")
               .groupBy("chain").agg(F.count("*").alias("missing_originals")))
    totals = written(by_reference.withColumn("node", F.coalesce("own", "original")).join(chains, "node").groupBy("chain", "amount_currency").agg(
        F.min("chain_id").alias("chain_id"), F.sum("n_rows").alias("n_rows"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(37,2)").alias(c) for c in ("debited", "credited")]), "chain_totals")
    whole = totals.groupBy("chain").agg(F.min("chain_id").alias("chain_id"))
    return totals.drop("chain_id").join(whole, "chain").join(missing, "chain", "left").select(
        "chain_id", "amount_currency", "n_rows", *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("debited", "credited")],
        (F.col("credited") - F.col("debited")).alias("net_amount"), F.coalesce("missing_originals", F.lit(0)).alias("missing_originals"))


#: Sizes of the sketches: distinct payees within about 1 %, ranks of amounts within about 0.3 %.
PAYEE_SKETCH, AMOUNT_SKETCH = 14, 1000


def daily_profiles(raw: DataFrame, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per type and day: the number of cleared payments, and sketches of their payees and amounts.

    Sketches of any days can be merged, so a table of these rows answers for
    every longer span, and a new day adds rows without reading old payments.
    """
    rows = latest_txns(raw.select("txn_key", "transaction_loaded_at", "status", "issuer", "type", "creditor_name", "amount_amount", "booking_date_time"))
    paid = rows.where((F.col("status") == "CLEARED") & (F.col("issuer") == settings.issuer) & F.col("booking_date_time").isNotNull())
    return paid.groupBy("type", F.to_date("booking_date_time").alias("day")).agg(
        F.count("*").alias("n_payments"), F.hll_sketch_agg("creditor_name", PAYEE_SKETCH).alias("payees"),
        F.kll_sketch_agg_bigint((F.col("amount_amount") * 100).cast("long"), AMOUNT_SKETCH).alias("amounts"))


def payment_profiles(daily: DataFrame) -> DataFrame:
    """Payments, distinct payees, and median and 95th percentile of amounts per type and day, month and whole time, from ``daily_profiles``."""
    spans = F.explode(F.array(F.struct(F.lit("day").alias("span"), F.col("day").alias("start")), F.struct(F.lit("month").alias("span"), F.trunc("day", "month").alias("start")),
                              F.struct(F.lit("all").alias("span"), F.lit(None).cast("date").alias("start"))))
    merged = daily.withColumn("of", spans).groupBy("type", "of").agg(
        F.min("day").alias("first_day"), F.sum("n_payments").alias("n_payments"), F.hll_union_agg("payees").alias("payees"), F.kll_merge_agg_bigint("amounts", AMOUNT_SKETCH).alias("amounts"))
    amounts = F.when(F.kll_sketch_get_n_bigint("amounts") > 0, F.col("amounts"))
    return merged.select("type", "of.span", F.coalesce("of.start", "first_day").alias("start"), "n_payments", F.hll_sketch_estimate("payees").alias("payees"), *[
        (F.kll_sketch_get_quantile_bigint(amounts, F.lit(q)).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(name) for q, name in ((0.5, "amount_p50"), (0.95, "amount_p95"))])
