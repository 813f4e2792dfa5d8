"""Lookups attached to cleared ledger rows, and the history aggregates they use.

Every attachment is a left join that keeps the fact row when nothing matches
and multiplies it when the lookup repeats a key, as the cleared model does.
Lookups grow with the ledger, so none is broadcast by force: AQE broadcasts a
side only when its measured size is under the threshold, and
:func:`ledgerlake.operators.joins.lookup_join` handles NULL and hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import SALT, join_salted, lookup_join, salt_facts

CARD_PURCHASE = "CARD_TRANSACTION"
CLEARING_TYPES = ("CARD_TRANSACTION", "CARD_TRANSACTION_REFUND", "CARD_TRANSACTION_REFUND_REVERSAL")


def cleared_rows(ledger: DataFrame, issuer: str = "HOUSE") -> DataFrame:
    """Ledger rows that are CLEARED and of the house issuer (exact case)."""
    return ledger.where((F.col("status") == "CLEARED") & (F.col("issuer") == issuer))


def with_exchange(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Instructed source amount (as double) and currency on ``rates.id = exchange_id``."""
    dim = rates.select(
        F.col("id"),
        F.col("instructed_amount_amount").cast("double").alias("src_amount"),
        F.col("instructed_amount_currency").alias("src_amount_currency_code"),
    )
    return lookup_join(facts, dim, {"exchange_id": "id"})


def clearing_debits(history: DataFrame, since=None) -> DataFrame:
    """Positive card debits of any status or issuer: references eligible for clearing data.

    ``since`` limits them to rows loaded strictly after that time (the
    incremental lookback).
    """
    rows = history.where(
        F.col("type").isin(*CLEARING_TYPES)
        & (F.col("credit_debit_indicator") == "DEBIT")
        & (F.col("amount_amount") > 0)
    )
    if since is not None:
        rows = rows.where(F.col("transaction_loaded_at") > since)
    return rows


def clearing_refs(history: DataFrame, since=None) -> DataFrame:
    """Distinct references (as ``txn_id``) of positive card debits: the clearing-eligible set."""
    return (clearing_debits(history, since).select(F.col("transaction_reference").alias("txn_id"))
            .where(F.col("txn_id").isNotNull()).distinct())


def with_card_clearing(facts: DataFrame, history: DataFrame | None, clearing: DataFrame, since=None,
                       refs: DataFrame | None = None) -> DataFrame:
    """Clearing data for rows whose reference was cleared as a positive card debit.

    A reference qualifies when some history row is such a debit; each cleared
    record of a qualifying reference gives one output row, however many debits
    share the reference (a semi-join, so repeated debits do not multiply rows).
    ``refs`` may give the eligible references directly (a maintained set).
    """
    refs = clearing_refs(history, since) if refs is None else refs
    qualified = clearing.join(refs, "txn_id", "left_semi").select(
        "txn_id", "wallet_service_provider", "amt_interchange_val",
        F.col("mer_cntry").alias("merchant_country"),
        F.col("mer_num").alias("merchant_number"),
        F.col("mer_post_code").alias("merchant_post_code"),
    )
    return lookup_join(facts, qualified, {"transaction_reference": "txn_id"})


def _plan_dim(plans: DataFrame) -> DataFrame:
    return plans.select("company_id", "plan_id", "plan_name",
                        F.col("plan_start_at").alias("_plan_start"), F.col("plan_end_at").alias("_plan_end"))


def _in_force(closed: bool):
    def condition(fact, d):
        t = fact("value_date_time")
        start_ok = (t >= d("_plan_start")) if closed else (t > d("_plan_start"))
        return start_ok & ((t < d("_plan_end")) | d("_plan_end").isNull())
    return condition


def _member_dim(members: DataFrame) -> DataFrame:
    return members.select(
        "company_id", "member_id",
        F.when(F.col("member_id").isNotNull(), F.col("last_name")).alias("last_name"),
    )


def with_plan(facts: DataFrame, plans: DataFrame, hot: list[tuple] = (), closed: bool = False) -> DataFrame:
    """Plan in force at the value time: ``start < t`` and (``t < end`` or open end).

    Both bounds are strict unless ``closed`` is set, in which case the start is
    inclusive. Overlapping plans give one row each.
    """
    joined = lookup_join(facts, _plan_dim(plans), ["company_id"], condition=_in_force(closed), hot=hot)
    return joined.drop("_plan_start", "_plan_end")


def with_plan_and_member(facts: DataFrame, plans: DataFrame, members: DataFrame, hot: list[tuple] = (),
                         closed: bool = False) -> DataFrame:
    """:func:`with_plan` then :func:`with_member`, sharing one salted shuffle of the facts on company."""
    salted = salt_facts(facts, ["company_id"], hot)
    planned = join_salted(salted, _plan_dim(plans), ["company_id"], condition=_in_force(closed), hot=hot)
    joined = join_salted(planned.drop("_plan_start", "_plan_end"), _member_dim(members), ["company_id"], hot=hot)
    return joined.drop(SALT)


def with_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """User category name on ``transaction_id``, as stored."""
    dim = categories.select("transaction_id", F.col("name").alias("category"))
    return lookup_join(facts, dim, ["transaction_id"])


def with_member(facts: DataFrame, members: DataFrame, hot: list[tuple] = ()) -> DataFrame:
    """Surname of the member owning the company; only rows with a member id carry one."""
    return lookup_join(facts, _member_dim(members), ["company_id"], hot=hot)


def first_card_use(history: DataFrame) -> DataFrame:
    """Earliest card purchase per (account, card) over all history, any status or issuer.

    NULL account or card values form their own groups. A hash aggregate with a
    map-side partial minimum, so hot accounts cost one partial row per task.
    """
    return (
        history.where((F.col("type") == CARD_PURCHASE) & (F.col("credit_debit_indicator") == "DEBIT"))
        .groupBy("account_id", "card_identification")
        .agg(F.min("booking_date_time").alias("card_activation_date"))
    )


def with_first_card_use(facts: DataFrame, first_use: DataFrame, hot: list[tuple] = ()) -> DataFrame:
    """First recorded use of the row's card; both keys must be equal and non-NULL."""
    return lookup_join(facts, first_use, ["account_id", "card_identification"], hot=hot)


def with_card_status(facts: DataFrame, cards: DataFrame, hot: list[tuple] = ()) -> DataFrame:
    """Card status and recorded activation date on account and serial number."""
    dim = cards.select(
        "account_id", F.col("serial_number"), "card_status",
        F.col("card_activation_date").alias("actual_card_activation_date"),
    )
    return lookup_join(facts, dim, {"account_id": "account_id", "card_serial_no": "serial_number"}, hot=hot)
