"""Jobs on how money moves: own transfers, circles, refunds, payees and their usual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import payments as P
from ledgerlake.operators import transfers as T
from ledgerlake.operators.names import counterparty_names
from ledgerlake.sources import load
from ledgerlake.sources.sinks import written


def own_transfer_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Both legs of transfers between a company's own accounts, and legs whose other half is missing."""
    return T.own_transfer_pairs(load(spark, root, "wallet_txns"))


def circular_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Money that returns through other accounts to the one it left."""
    return T.circular_flows(load(spark, root, "wallet_txns"))


def payment_chains_job(spark: SparkSession, root: str) -> DataFrame:
    """What was really paid once refunds and reversals are counted."""
    return P.payment_chains(load(spark, root, "wallet_txns"))


def payment_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payees and typical amounts per type and span, from a written table of day profiles."""
    return P.payment_profiles(written(P.daily_profiles(load(spark, root, "wallet_txns")), "daily_profiles"))


def counterparty_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of each payer and payee, grouped."""
    return counterparty_names(load(spark, root, "wallet_txns"))
