"""Status history, late loads, daily funds and table drift against plain Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from helpers import T0, raw_rows
from ledgerlake.operators import history as H

HOUR = dt.timedelta(hours=1)


def test_status_intervals(spark):
    states = ["PENDING", "PENDING", "CLEARED", None, None, "CLEARED"]
    rows = [{"txn_key": 1, "status": s, "transaction_loaded_at": T0 + i * HOUR} for i, s in enumerate(states)]
    rows += [rows[2], {"txn_key": 2, "status": None}, {"txn_key": 3, "status": "cleared"},
             {"txn_key": 3, "status": "CLEARED", "transaction_loaded_at": T0 + HOUR}]
    random.Random(1).shuffle(rows)
    got = [tuple(r) for r in H.status_intervals(raw_rows(spark, rows)).orderBy("txn_key", "valid_from").collect()]
    at = [T0 + i * HOUR for i in range(6)]
    assert got == [(1, "PENDING", at[0], at[2], 2, False), (1, "CLEARED", at[2], at[3], 1, False),
                   (1, None, at[3], at[5], 2, False), (1, "CLEARED", at[5], None, 1, True),
                   (2, None, at[0], None, 1, True), (3, "cleared", at[0], at[1], 1, False), (3, "CLEARED", at[1], None, 1, True)]


def _simulated_refresh(rows):
    """Hourly runs at half past, one after the other."""
    run, last = T0.replace(minute=30) - 24 * HOUR, max(r["synced_at"] for r in rows)
    mark, loaded, passed = None, {}, {}
    while run < last + HOUR:
        ready = [r for r in rows if r["synced_at"] <= run]
        for r in ready:
            passed.setdefault((r["txn_key"], r["transaction_loaded_at"]), run)
        new = [r for r in ready if mark is None or r["transaction_loaded_at"] > mark]
        for r in new:
            loaded.setdefault(r["txn_key"], set()).add(r["transaction_loaded_at"])
        mark = max([r["transaction_loaded_at"] for r in new] + ([mark] if mark else []), default=None)
        run += HOUR
    out = set()
    for key in {r["txn_key"] for r in rows}:
        newest = max((r for r in rows if r["txn_key"] == key), key=lambda r: r["transaction_loaded_at"])
        at, held = newest["transaction_loaded_at"], loaded.get(key, set())
        if at not in held:
            out.add((key, at, newest["synced_at"], passed[key, at], max(held, default=None), "stale" if held else "missing"))
    return out


def test_missed_loads_equal_a_simulated_refresh(spark):
    chance = random.Random(5)
    rows = {}
    for _ in range(300):
        at = T0 + dt.timedelta(minutes=10 * chance.randrange(400))
        late = dt.timedelta(minutes=chance.choice([0, 5, 10, 20, 60, 300]))
        key = chance.randrange(120)
        rows[key, at] = {"txn_key": key, "transaction_loaded_at": at, "synced_at": at + late}
    rows = list(rows.values())
    want = _simulated_refresh(rows)
    got = H.missed_loads(raw_rows(spark, rows + rows[:20])).collect()
    assert {r.outcome for r in got} == {"missing", "stale"}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _balance(amount, sign="CREDIT", currency="GBP", kind="InterimCleared"):
    return {"type": kind, "creditDebitIndicator": sign, "amount": {"amount": amount, "currency": currency}}


def test_daily_funds(spark):
    def row(account, day, *elements, **more):
        return {"account_id": account, "booking_date_time": T0 + dt.timedelta(days=day), "balance": json.dumps({"balances": elements}), **more}

    rows = [
        row(1, 0, _balance("1000")), row(1, 0, _balance("x"), _balance("2050"), _balance("9")),  # later key of the same time wins
        row(2, 1, _balance(300, "DEBIT")), row(1, 3, _balance("100")), row(2, 4, _balance("7", currency="EUR")),
        row(3, 2, _balance("5", currency=None)), row(1, 2, _balance("1", kind="Expected")),
        row(1, 5, _balance("1"), status="PENDING"), row(1, 5, _balance("1"), issuer="OTHER"), row(None, 5, _balance("1")),
        row(4, 5), {"account_id": 4, "booking_date_time": T0, "balance": "{"},
    ]
    got = {(r.currency, (r.day - T0.date()).days): (r.accounts, r.total_balance) for r in H.daily_funds(raw_rows(spark, rows)).collect()}
    pounds = ["20.5", "17.5", "17.5", "-2", "-2"]
    assert got == {**{("GBP", d): (1 if d == 0 else 2, Decimal(x)) for d, x in enumerate(pounds)},
                   ("EUR", 4): (1, Decimal("0.07")), **{(None, d): (1, Decimal("0.05")) for d in (2, 3, 4)}}


def test_table_drift(spark):
    schema = "k string, a int, b string"
    refreshed = [("same", 1, None), ("same", 2, "x"), ("extra", 1, "x"), ("b", 1, None), ("twice", 1, "x"), ("twice", 1, "x"), ("swap", 1, "x"), ("swap", 2, "y")]
    rebuilt = [("same", 2, "x"), ("same", 1, None), ("b", 1, ""), ("twice", 1, "x"), ("gone", None, None), ("swap", 2, "x"), ("swap", 1, "y")]
    out = H.table_drift(spark.createDataFrame(refreshed, schema), spark.createDataFrame(rebuilt, schema), "k", ["k", "b", "a"])
    assert {tuple(r[:4]) + (tuple(r[4]),) for r in out.collect()} == {
        ("extra", "extra", 1, 0, ()), ("gone", "missing", 0, 1, ()), ("b", "changed", 1, 1, ("b",)),
        ("twice", "changed", 2, 1, ("a", "b", "k"))}
