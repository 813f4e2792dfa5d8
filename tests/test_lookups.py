"""Lookup joins: interval bounds, first card use, clearing eligibility, skew-safe joins."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from helpers import T0, raw_rows
from ledgerlake.operators import lookups as LK
from ledgerlake.operators.joins import find_hot_keys, lookup_join
from ledgerlake.plans.common import hot_keys


def test_plan_interval_is_strict_and_open_ended(spark):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    facts = spark.createDataFrame(
        [(1, 7, start), (2, 7, dt.datetime(2024, 1, 15)), (3, 7, end), (4, 8, dt.datetime(2030, 1, 1)),
         (5, None, dt.datetime(2024, 1, 15)), (6, 7, None)],
        "txn_key long, company_id long, value_date_time timestamp_ntz")
    plans = spark.createDataFrame(
        [(7, 1, "Plus", start, end), (8, 2, "Max", start, None)],
        "company_id long, plan_id int, plan_name string, plan_start_at timestamp_ntz, plan_end_at timestamp_ntz")
    got = sorted((r.txn_key, r.plan_id) for r in LK.with_plan(facts, plans, hot=[(7,)]).collect())
    assert got == [(1, None), (2, 1), (3, None), (4, 2), (5, None), (6, None)]
    closed = sorted((r.txn_key, r.plan_id) for r in LK.with_plan(facts, plans, closed=True).collect())
    assert closed[0] == (1, 1)


def test_first_card_use_covers_all_history(spark):
    later = T0 + dt.timedelta(days=1)
    ledger = raw_rows(spark, [
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "DEBIT", "account_id": 1,
         "card_identification": "c", "booking_date_time": T0, "status": "DECLINED", "issuer": "PARTNERBANK"},
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "DEBIT", "account_id": 1,
         "card_identification": "c", "booking_date_time": later},
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "DEBIT", "account_id": 1,
         "card_identification": None, "booking_date_time": later},
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "CREDIT", "account_id": 1,
         "card_identification": "c", "booking_date_time": T0 - dt.timedelta(days=9)},
    ])
    got = sorted(((r.card_identification or ""), r.card_activation_date) for r in LK.first_card_use(ledger).collect())
    assert got == [("", later), ("c", T0)]
    attached = LK.with_first_card_use(ledger, LK.first_card_use(ledger))
    assert sorted((r.txn_key, r.card_activation_date) for r in attached.collect()) == [
        (1, T0), (2, T0), (3, None), (4, T0)]


def test_clearing_is_a_semi_join_on_qualifying_debits(spark):
    debit = dict(type="CARD_TRANSACTION", credit_debit_indicator="DEBIT", amount_amount=Decimal("5"))
    ledger = raw_rows(spark, [
        {**debit, "transaction_reference": "r1"},
        {**debit, "transaction_reference": "r1", "status": "PENDING"},
        {**debit, "transaction_reference": "r2", "amount_amount": Decimal("0")},
        {"type": "CARD_TRANSACTION", "credit_debit_indicator": "CREDIT", "transaction_reference": "r3"},
        {**debit, "transaction_reference": None},
    ])
    clearing = spark.createDataFrame(
        [("r1", "w", Decimal("0.1")), ("r1", "w2", Decimal("0.2")), ("r2", "w", None), ("r3", "w", None)],
        "txn_id string, wallet_service_provider string, amt_interchange_val decimal(18,6)").selectExpr(
        "*", "'GB' mer_name", "'x' mer_cat", "'GB' mer_cntry", "'1' mer_num", "'E1' mer_post_code")
    out = LK.with_card_clearing(ledger, ledger, clearing)
    got = sorted((r.txn_key, r.wallet_service_provider or "") for r in out.collect())
    assert got == [(1, "w"), (1, "w2"), (2, "w"), (2, "w2"), (3, ""), (4, ""), (5, "")]
    since = LK.with_card_clearing(ledger, ledger, clearing, since=T0)
    assert {r.wallet_service_provider for r in since.collect()} == {None}


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(7)
    facts = [(i, rng.choice([None, 1, 1, 1, 1, 2, 3, 4]), rng.choice([None, "a", "b"])) for i in range(400)]
    dims = [(k, c, f"v{k}{c}{j}") for k in (1, 2, 3, None) for c in ("a", "b", None) for j in range(2)]
    f = spark.createDataFrame(facts, "txn_key long, k long, c string")
    d = spark.createDataFrame(dims, "k long, c string, v string")
    hot = find_hot_keys(f, ["k", "c"], min_share=0.1)
    assert (1, "a") in hot or (1, "b") in hot
    salted = lookup_join(f, d, ["k", "c"], hot=hot, salts=8)
    plain = f.join(d, ["k", "c"], "left").select("txn_key", "k", "c", "v")
    assert sorted(map(tuple, salted.select("txn_key", "k", "c", "v").collect()), key=repr) == \
        sorted(map(tuple, plain.collect()), key=repr)


def test_hot_keys_of_raw_rows(spark):
    raw = raw_rows(spark, [{"account_id": 1 if i % 3 else i, "company_id": 9} for i in range(60)])
    hot = hot_keys(raw, share=0.2)
    assert (1,) in hot.account and (9,) in hot.company
