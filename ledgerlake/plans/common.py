"""Shared plumbing of the registered jobs: parameters, inputs, materialised ledger, hot keys.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables, reads them with declared schemas, and writes whatever tables it
builds under a fresh run folder inside the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.times import ntz
from ledgerlake.operators import lookups as LK
from ledgerlake.operators.cleared import (CLEARED_KEY, VERSION_COLUMNS, HotKeys, attach_lookups, build_cleared, classify,
                                          cleared_from_raw)
from ledgerlake.operators.ledger import build_ledger, latest_txns
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings
from ledgerlake.session import run_dir
from ledgerlake.sources import load_many
from ledgerlake.sources.sinks import file_dealer, write_layout, write_table, written
from ledgerlake.sources.tables import CLEARED_LOOKUPS, LEDGER_LOOKUPS

# Default run parameters of the registered jobs (fixed so that runs repeat).
AS_OF = dt.datetime(2025, 7, 1)
SPLIT = dt.datetime(2024, 9, 1)
LEDGER_INPUTS = ("wallet_txns",) + LEDGER_LOOKUPS
ALL_INPUTS = LEDGER_INPUTS + CLEARED_LOOKUPS

# Cluster columns of the cleared table: time, scheme, type, account.
CLEARED_CLUSTER = ["transaction_at", "scheme_code", "transaction_type", "account_id"]

# Share of rows above which a join key is treated as hot and salted.
HOT_SHARE = 0.01


def inputs(spark: SparkSession, root: str, names=ALL_INPUTS) -> dict[str, DataFrame]:
    return load_many(spark, root, names)


def until_split(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The inputs as they were at the split."""
    return t | {"wallet_txns": t["wallet_txns"].where(F.col("transaction_loaded_at") <= SPLIT)}


def hot_keys(raw: DataFrame, share: float = HOT_SHARE) -> HotKeys:
    """Hot account, company and card keys of the raw rows, in one bounded pass.

    ``freqItems`` returns at most about ``1 / share`` candidates per column, a
    superset of the keys holding ``share`` of the rows; a false positive only
    costs a few replicated lookup rows.
    """
    cols = raw.select(
        "account_id", "company_id",
        F.struct("account_id", "card_identification").alias("account_card"),
        F.struct("account_id", "card_serial_no").alias("account_serial"),
    )
    found = cols.stat.freqItems(["account_id", "company_id", "account_card", "account_serial"], share).first()

    def singles(values):
        return [(v,) for v in values if v is not None]

    def pairs(values):
        return [tuple(v) for v in values if v is not None and all(x is not None for x in v)]

    return HotKeys(
        account=singles(found["account_id_freqItems"]),
        company=singles(found["company_id_freqItems"]),
        account_card=pairs(found["account_card_freqItems"]),
        account_serial=pairs(found["account_serial_freqItems"]),
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: cuts lineage and avoids recomputation."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def ledger_table(spark: SparkSession, t: dict[str, DataFrame], work: str, as_of=AS_OF,
                 raw: DataFrame | None = None, settings: HouseSettings = DEFAULT_SETTINGS,
                 hot: HotKeys | None = None, name: str = "ledger") -> DataFrame:
    """Build the ledger from raw rows (default: all of ``wallet_txns``), write it, read it back."""
    raw = t["wallet_txns"] if raw is None else raw
    hot = hot or hot_keys(t["wallet_txns"])
    ledger = build_ledger(raw, t["txn_types"], t["accounts"], as_of, settings, hot_accounts=hot.account)
    return materialize(ledger, f"{work}/{name}")


def ledger_rows(t: dict[str, DataFrame], as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS, hot: HotKeys | None = None) -> DataFrame:
    """The ledger as a plan: a job that reads it once or twice scans only the columns it uses."""
    hot = hot or hot_keys(t["wallet_txns"])
    return build_ledger(t["wallet_txns"], t["txn_types"], t["accounts"], as_of, settings, hot_accounts=hot.account)


def cleared_times(ledger: DataFrame, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Times of the cleared rows of a written ledger, which tell how to lay out the cleared table."""
    return LK.cleared_rows(ledger, settings.issuer).select("booking_date_time")


def write_cleared(ledger: DataFrame, t: dict[str, DataFrame], path: str, as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS,
                  hot: HotKeys | None = None, by_date: bool = False) -> DataFrame:
    """The clustered cleared table of a written ledger, ``by_date`` in a folder for each ``transaction_date``; written and read back."""
    cleared = build_cleared(ledger, ledger, t, as_of, settings, hot=hot, deal=file_dealer(cleared_times(ledger, settings)))
    if by_date:
        cleared = cleared.withColumn("transaction_date", F.to_date("transaction_at"))
    write_layout(cleared, path, "transaction_date" if by_date else None, CLEARED_CLUSTER, dealt=True)
    return ledger.sparkSession.read.parquet(path)


def card_history(t: dict[str, DataFrame]) -> DataFrame:
    """What first card use and clearing eligibility read of the ledger, straight from the raw rows and without lookups."""
    return latest_txns(t["wallet_txns"].select(
        "txn_key", "transaction_loaded_at", "type", "credit_debit_indicator", "amount_amount", "transaction_reference",
        "account_id", "card_identification", "booking_date_time"))


def enriched_cleared(spark: SparkSession, root: str, as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS,
                     job: str = "cleared") -> DataFrame:
    """Cleared rows with every lookup and classification column, before the final projection.

    Used by the jobs that report one attachment or one rule next to its inputs.
    """
    t = inputs(spark, root)
    hot = hot_keys(t["wallet_txns"])
    ledger = ledger_rows(t, as_of, settings, hot)
    rows = LK.cleared_rows(ledger, settings.issuer)
    enriched = attach_lookups(rows, card_history(t), t, hot=hot)
    stamped = enriched.withColumn("inserted_at", ntz(as_of))
    return classify(stamped, settings).withColumn(CLEARED_KEY, F.col("txn_key").cast("string"))


def cleared_plan(spark: SparkSession, root: str, as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The cleared table as a plan: a report on it computes and scans only the columns it uses, and writes nothing."""
    t = inputs(spark, root)
    hot = hot_keys(t["wallet_txns"])
    return build_cleared(ledger_rows(t, as_of, settings, hot), card_history(t), t, as_of, settings, hot=hot)


def newest_versions(raw: DataFrame) -> DataFrame:
    """``VERSION_COLUMNS`` of each key's newest version, written and read back."""
    return written(latest_txns(raw.select(*VERSION_COLUMNS)), "newest_versions")


def cleared_rebuild(t: dict[str, DataFrame], as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS, hot: HotKeys | None = None,
                    versions: DataFrame | None = None) -> DataFrame:
    """The cleared table of all raw rows, dealt to its files and not yet written, for jobs that need no ledger table."""
    versions = newest_versions(t["wallet_txns"]) if versions is None else versions
    return cleared_from_raw(t["wallet_txns"], versions, versions, t, as_of, settings, hot=hot or hot_keys(t["wallet_txns"]))


def cleared_table(spark: SparkSession, root: str, as_of=AS_OF, settings: HouseSettings = DEFAULT_SETTINGS,
                  job: str = "cleared", work: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """(ledger, cleared) tables built from ``root``, both written under a run folder."""
    t = inputs(spark, root)
    work = work or run_dir(spark, job)
    hot = hot_keys(t["wallet_txns"])
    ledger = ledger_table(spark, t, work, as_of, settings=settings, hot=hot)
    return ledger, write_cleared(ledger, t, f"{work}/cleared", as_of, settings, hot), work
