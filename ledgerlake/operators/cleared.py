"""The cleared-transactions model: house-issuer cleared ledger rows, enriched and classified.

``build_cleared`` takes the ledger rows to classify and, separately, the full
ledger history: first card use and clearing eligibility look at every ledger
row of any status or issuer, also when only a batch is being classified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import ntz
from ledgerlake.operators import classify as C
from ledgerlake.operators import lookups as LK
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ledger import described, latest_txns, ledger_lookups
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings
from ledgerlake.sources.sinks import FILE, Dealer, file_dealer

CLEARED_KEY = "cleared_transaction_id"


NULL_TEXT = object()
EMPTY_TEXT = object()


# Output columns of the cleared table, in table order, as (name, source):
# the source is a ledger or derived column, a NULL text or the empty text.
CLEARED_SPEC: list[tuple[str, object]] = [
        ("cleared_transaction_id", "txn_key"),
        ("txn_ref", "transaction_reference"),
        ("created_at", "creation_datetime"),
        ("updated_at", "updation_datetime"),
        ("acceptance_method", "card_auth_type"),
        ("account_id", "account_id"),
        ("company_id", "company_id"),
        ("plan_id", "plan_id"),
        ("plan_name", "plan_name"),
        ("amount", "amount"),
        ("amount_currency_code", "amount_currency"),
        ("authorization_code", NULL_TEXT),
        ("bank_account_number", "account_number"),
        ("bank_reference", NULL_TEXT),
        ("bank_sort_code", "sort_code"),
        ("card_acceptor", "merchant_name"),
        ("card_form_factor", NULL_TEXT),
        ("card_pan", "card_identification"),
        ("card_serial_number", "card_serial_no"),
        ("cleared_at", "value_date_time"),
        ("is_contactless", "is_contactless"),
        ("description", "description"),
        ("external_account_number", "external_account_number"),
        ("external_txn_type", "type"),
        ("gl_items_json", NULL_TEXT),
        ("local_at", "booking_date_time"),
        ("merchant_category_code", "mcc"),
        ("merchant_country", "merchant_country"),
        ("merchant_number", "merchant_number"),
        ("merchant_post_code", "merchant_post_code"),
        ("new_balance_amount", "new_balance_amount"),
        ("notification_reference", EMPTY_TEXT),
        ("payee_name", "creditor_name"),
        ("payer_name", "debtor_name"),
        ("payment_reference", "transaction_information"),
        ("scheme_code", "local_instrument"),
        ("src_amount", "src_amount"),
        ("src_amount_currency_code", "src_amount_currency_code"),
        ("transaction_at", "booking_date_time"),
        ("transaction_type", "type"),
        ("card_activation_date", "card_activation_date"),
        ("actual_card_activation_date", "actual_card_activation_date"),
        ("card_status", "card_status"),
        ("category", "category"),
        ("wallet_service_provider", "wallet_service_provider"),
        ("loaded_at", "transaction_loaded_at"),
        *[(n, n) for n in (
            "issuer", "updated_by_id", "updated_by_type", "creditor_account_identification", "creditor_name",
            "debtor_name", "debtor_account_identification", "balance_transaction_id", "reference_transaction_id",
            "amount_lc_currency", "amount_lc_amount", "status_reason", "other_account_id", "other_account_type",
            "wallet_account_id", "other_wallet_account_id", "exchange_id", "debtor_account_id",
            "creditor_account_id", "external_transaction_tracking_id", "transaction_id", "transaction_link_id",
            "status", "migration_date_time", "merchant_identifier", "additional_data",
            "creditor_agent_identification", "creditor_agent_scheme_name", "creditor_scheme_name",
            "debtor_agent_identification", "debtor_scheme_name", "fee_amount_amount", "fee_amount_currency",
            "instrument_sub_type", "modification_completed_on", "original_transaction_reference",
            "txn_alert_seq_number", "credit_debit_indicator", "approval_info", "initiation_info", "balance",
            "balance_changed_on", "direction", "tax", "credit", "bounced", "deposit", "fin_transfer",
            "is_description_include_last_name", "is_pos", "transaction_category", "revenue", "revenue_category",
            "is_turnover", "xero", "sage", "quickbooks", "freeagent", "mca", "invoice", "pos", "pos1", "pos2",
            "energy", "insurance", "telephone", "valid_psp_revenue_terms", "actual_cashback",
            "potential_cashback", "inserted_at", "tis_transaction_type", "card_id", "issuer_institution",
            "merchant_location", "reservation_balance", "platform_fee_amount_amount",
            "platform_fee_amount_currency", "platform_fee_external_tracking_id", "event_json",
        )],
]


def cleared_projection() -> list[Column]:
    """The cleared table's select list."""
    out = []
    for name, src in CLEARED_SPEC:
        if src is NULL_TEXT:
            out.append(F.lit(None).cast("string").alias(name))
        elif src is EMPTY_TEXT:
            out.append(F.lit("").alias(name))
        elif name == CLEARED_KEY:
            out.append(F.col(src).cast("string").alias(name))
        else:
            out.append(F.col(src).alias(name))
    return out


CLEARED_COLUMNS = [name for name, _ in CLEARED_SPEC]

# Internal columns the presentation table leaves out.
PRESENTATION_DROPPED = ("bank_account_number", "bank_reference", "bank_sort_code", "gl_items_json", "xero", "sage",
                        "quickbooks", "freeagent", "mca", "invoice", "energy", "insurance", "telephone",
                        "valid_psp_revenue_terms")
PRESENTATION_COLUMNS = [c for c in CLEARED_COLUMNS if c not in PRESENTATION_DROPPED]


@dataclass
class HotKeys:
    """Hot key values per join key, found on the raw input (see :func:`joins.find_hot_keys`)."""

    account: list = ()
    company: list = ()
    account_card: list = ()
    account_serial: list = ()


# Raw-transaction attributes the lookups read; equal on every ledger row of one key.
LOOKUP_KEYS = ["txn_key", "exchange_id", "transaction_reference", "transaction_id", "company_id",
               "value_date_time", "account_id", "card_identification", "card_serial_no"]


# What decides, per raw row, which version is the newest, whether it is cleared, and what the lookups attach to any row.
VERSION_COLUMNS = [*LOOKUP_KEYS, "transaction_loaded_at", "status", "issuer", "type", "credit_debit_indicator",
                   "amount_amount", "booking_date_time"]


def cleared_lookups(narrow: DataFrame, history: DataFrame | None, lookups: dict[str, DataFrame], clearing_since=None,
                    hot: HotKeys | None = None, first_use: DataFrame | None = None, refs: DataFrame | None = None) -> DataFrame:
    """Left-join the seven lookups to narrow rows with ``LOOKUP_KEYS``. The two company-keyed joins share one salted shuffle."""
    hot = hot or HotKeys()
    out = LK.with_exchange(narrow, lookups["exchange_rates"])
    out = LK.with_card_clearing(out, history, lookups["card_clearing"], since=clearing_since, refs=refs)
    out = LK.with_category(out, lookups["txn_categories"])
    out = LK.with_plan_and_member(out, lookups["company_plans"], lookups["company_members"], hot=hot.company)
    first_use = LK.first_card_use(history) if first_use is None else first_use
    out = LK.with_first_card_use(out, first_use, hot=hot.account_card)
    return LK.with_card_status(out, lookups["cards"], hot=hot.account_serial)


def attach_lookups(rows: DataFrame, history: DataFrame | None, lookups: dict[str, DataFrame],
                   clearing_since=None, hot: HotKeys | None = None, first_use: DataFrame | None = None,
                   refs: DataFrame | None = None, deal: Dealer | None = None) -> DataFrame:
    """Left-join the seven lookups to cleared ledger rows.

    The lookups only read raw-transaction attributes, which are the same on
    every ledger row of a key (rows of one key differ only by balance element
    and ledger lookups). So the joins run on one narrow row per key, and the
    wide ledger rows are joined back once on the key: each wide row meets
    every combination of its key's lookup matches, exactly as chained left
    joins give, while the wide rows are shuffled once instead of once per
    lookup key.
    ``first_use`` and ``refs`` may be given as maintained state instead of
    being derived from ``history``. With ``deal`` the wide rows are shuffled to
    the files they will be written to, and their matches follow them there, so
    that writing needs no further shuffle.
    """
    narrow = rows.select(*LOOKUP_KEYS, *(["booking_date_time"] if deal else [])).dropDuplicates(["txn_key"])
    attached = cleared_lookups(narrow, history, lookups, clearing_since, hot, first_use, refs).drop(*LOOKUP_KEYS[1:])
    if deal is None:
        return rows.join(attached, "txn_key", "left")
    matches = deal(attached, "booking_date_time", ["txn_key"]).drop("booking_date_time")
    # A file's share of the narrow matches fits in memory, so the wide rows need no sort for the join.
    return deal(rows, "booking_date_time", ["txn_key"]).join(matches.hint("shuffle_hash"), [FILE, "txn_key"], "left").drop(FILE)


def key_multiplicity(rows: DataFrame, history: DataFrame, lookups: dict[str, DataFrame],
                     cleared: DataFrame) -> DataFrame:
    """Why a cleared key has several rows: the number of matches each source contributes.

    For every key of ``cleared`` with more than one row: its ledger rows
    (balance elements times ledger lookup matches) and its matches in each
    cleared lookup (rates, clearing records, plans in force, categories,
    members, cards), each at least 1. Their product is the key's row count in
    the cleared table. Lookups are counted per key first, then joined to one
    narrow row per repeated key.
    """
    per_key = cleared.groupBy(CLEARED_KEY).count().where("count > 1").select(
        F.col(CLEARED_KEY).cast("long").alias("txn_key"), F.col("count").alias("rows"))
    ledger_rows = rows.groupBy("txn_key").agg(F.count(F.lit(1)).alias("ledger_rows"))
    narrow = rows.select(*LOOKUP_KEYS).dropDuplicates(["txn_key"]).join(per_key.select("txn_key"), "txn_key",
                                                                      "left_semi")
    refs = LK.clearing_debits(history).select(F.col("transaction_reference").alias("txn_id"))
    clearing = lookups["card_clearing"].join(refs, "txn_id", "left_semi")

    def counted(dim: DataFrame, keys: list[str], name: str) -> DataFrame:
        return dim.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    out = lookup_join(narrow, counted(lookups["exchange_rates"], ["id"], "rate_rows"), {"exchange_id": "id"})
    out = lookup_join(out, counted(clearing, ["txn_id"], "clearing_rows"), {"transaction_reference": "txn_id"})
    out = lookup_join(out, counted(lookups["txn_categories"], ["transaction_id"], "category_rows"),
                         ["transaction_id"])
    out = lookup_join(out, counted(lookups["company_members"], ["company_id"], "member_rows"), ["company_id"])
    out = lookup_join(out, counted(lookups["cards"], ["account_id", "serial_number"], "card_rows"),
                         {"account_id": "account_id", "card_serial_no": "serial_number"})
    plans = LK.with_plan(narrow.select("txn_key", "company_id", "value_date_time"), lookups["company_plans"])
    plan_rows = plans.groupBy("txn_key").agg(F.count("plan_id").alias("plan_rows"))
    out = per_key.join(ledger_rows, "txn_key", "left").join(out, "txn_key", "left").join(plan_rows, "txn_key", "left")
    counts = ["ledger_rows", "rate_rows", "clearing_rows", "plan_rows", "category_rows", "member_rows", "card_rows"]
    return out.select(
        F.col("txn_key").cast("string").alias(CLEARED_KEY), "rows",
        *[F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("bigint").alias(c) for c in counts])


def classify(df: DataFrame, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Direction, amount, flags, category, revenue and cashback, in staged projections.

    Later stages read columns of earlier ones (direction, category, the six
    turnover flags), as aliases are reused in the cleared model.
    """
    staged = df.withColumns({
        "direction": C.direction(),
        "amount": C.signed_amount(),
        "is_contactless": C.is_contactless(),
        "transaction_category": C.transaction_category(),
    })
    staged = C.keyword_flags(staged, settings=settings)
    return staged.withColumns({
        "is_turnover": C.is_turnover(),
        "revenue": C.revenue(settings),
        "revenue_category": C.revenue_category(),
        "actual_cashback": C.actual_cashback(settings),
        "potential_cashback": C.potential_cashback(settings),
    })


def build_cleared(rows: DataFrame, history: DataFrame | None, lookups: dict[str, DataFrame], as_of=None,
                  settings: HouseSettings = DEFAULT_SETTINGS, clearing_since=None,
                  hot: HotKeys | None = None, already_cleared: bool = False,
                  first_use: DataFrame | None = None, refs: DataFrame | None = None, deal: Dealer | None = None) -> DataFrame:
    """The cleared table for ledger ``rows``: filter, attach lookups, classify, project.

    ``history`` is the full ledger used by first card use and clearing
    eligibility. ``clearing_since`` applies the incremental lookback to the
    clearing debits. ``as_of`` is the insert time. ``deal`` shuffles the rows to
    the files of a table laid out by ``transaction_at``.
    """
    cleared = rows if already_cleared else LK.cleared_rows(rows, settings.issuer)
    enriched = attach_lookups(cleared, history, lookups, clearing_since=clearing_since, hot=hot,
                              first_use=first_use, refs=refs, deal=deal)
    classified = classify(enriched.withColumn("inserted_at", ntz(as_of)), settings)
    return classified.select(*cleared_projection())


def cleared_from_raw(raw: DataFrame, versions: DataFrame, history: DataFrame, lookups: dict[str, DataFrame], as_of=None,
                     settings: HouseSettings = DEFAULT_SETTINGS, clearing_since=None, hot: HotKeys | None = None) -> DataFrame:
    """The cleared table straight from raw rows, without a ledger table; the rows of :func:`build_cleared`.

    ``versions`` has ``VERSION_COLUMNS`` of the newest version of each key to
    build, ``history`` those of all keys, both from written tables. Which raw
    rows count, and all that is attached to them, is found on these narrow rows.
    The wide raw rows are shuffled once, to the files of a table laid out by
    ``transaction_at``. A table of a few columns shuffles only what these need.
    """
    hot = hot or HotKeys()
    rows = LK.cleared_rows(versions, settings.issuer)
    deal = file_dealer(rows.select("booking_date_time"))
    found = ledger_lookups(rows, lookups["txn_types"], lookups["accounts"], hot.account)
    found = cleared_lookups(found, history, lookups, clearing_since, hot)
    attached = found.select("txn_key", F.col("transaction_loaded_at").alias("_newest"), "booking_date_time",
                            *[c for c in found.columns if c not in VERSION_COLUMNS])
    matches = deal(attached, "booking_date_time", ["txn_key"]).drop("booking_date_time").hint("shuffle_hash")
    # Copies of a version share their file, where one of them is kept. Older versions go with the join.
    wide = latest_txns(deal(LK.cleared_rows(raw, settings.issuer), "booking_date_time", ["txn_key"]), [FILE, "txn_key"])
    newest = wide.join(matches, [FILE, "txn_key"]).where(F.col("transaction_loaded_at").eqNullSafe(F.col("_newest")))
    return classify(described(newest, as_of, settings), settings).select(*cleared_projection())


def build_presentation(cleared: DataFrame) -> DataFrame:
    """The cleared table, or some columns of it, without the 14 internal columns."""
    return cleared.select(*[c for c in PRESENTATION_COLUMNS if c in cleared.columns])
