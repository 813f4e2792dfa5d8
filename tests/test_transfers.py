"""Own transfers, circles, refunds, profiles, names and balances against plain Python, on made-up rows with many ties."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from helpers import raw_rows
from ledgerlake.operators import payments as P
from ledgerlake.operators.history import balance_movements
from ledgerlake.operators.names import counterparty_names
from ledgerlake.operators.transfers import circular_flows, own_transfer_pairs

START = dt.datetime(2024, 1, 1)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def _older(row):
    """An earlier version of ``row`` that must not count."""
    return row | {"transaction_loaded_at": dt.datetime(2023, 1, 1), "amount_amount": Decimal("999.00")}


def test_own_transfers(spark):
    rnd = random.Random(3)
    rows = [{"txn_key": k + 1, "type": rnd.choice(["OWN_ACCOUNT_TRANSFER", "INTERNAL_BOOK_TRANSFER"]), "credit_debit_indicator": rnd.choice(["DEBIT", "CREDIT"]),
             "company_id": rnd.choice([1, 1, 1, 2, None]), "account_id": rnd.choice([1, 2, 3]), "amount_amount": Decimal(rnd.choice([5, 5, 7])),
             "booking_date_time": rnd.choice([None, *[_at(12 * h) for h in range(60)]])} for k in range(160)]
    unfit = [rows[0] | {"txn_key": 900, "type": "DIRECT_DEBIT"}, rows[0] | {"txn_key": 901, "status": "PENDING"}, rows[0] | {"txn_key": 902, "credit_debit_indicator": None}]

    def pair(d, c):
        same = all(d[x] is not None and d[x] == c[x] for x in ("company_id", "amount_amount"))
        times = d["booking_date_time"], c["booking_date_time"]
        if same and None not in times and d["account_id"] != c["account_id"] and abs(times[0] - times[1]) <= dt.timedelta(hours=48):
            return abs(times[0] - times[1]), d["txn_key"], c["txn_key"]

    debits, credits = ([r for r in rows if r["credit_debit_indicator"] == side] for side in ("DEBIT", "CREDIT"))
    used, expected = set(), set()
    for gap, d, c in sorted(filter(None, (pair(d, c) for d in debits for c in credits))):
        if not {d, c} & used:
            used |= {d, c}
            expected.add((d, c, int(gap.total_seconds()), "paired"))
    expected |= {(r["txn_key"], None, None, "debit_only") for r in debits if r["txn_key"] not in used}
    expected |= {(None, r["txn_key"], None, "credit_only") for r in credits if r["txn_key"] not in used}
    got = own_transfer_pairs(raw_rows(spark, [*rows, *unfit, _older(rows[0])])).collect()
    assert Counter((r.debit_txn_key, r.credit_txn_key, r.gap_seconds, r.status) for r in got) == Counter(expected)
    assert len([r for r in got if r.status == "paired"]) > 20
    assert own_transfer_pairs(raw_rows(spark, rows).limit(0)).count() == 0


def test_circular_flows(spark):
    rnd = random.Random(5)
    rows = [{"txn_key": k + 1, "debtor_account_identification": rnd.choice(["a", "b", "c", "d", "e", "", None]), "creditor_account_identification": rnd.choice("abcde"),
             "amount_amount": Decimal(rnd.choice(["90.00", "100.00", "110.00", "99.00", "121.00", "0.00"])), "amount_currency": rnd.choice(["GBP", "GBP", "GBP", "EUR", None]),
             "booking_date_time": rnd.choice([None, *[_at(24 * d) for d in range(20)]])} for k in range(260)]
    rows += [r | {"txn_key": 500 + r["txn_key"]} for r in rows[:30]]  # the other party's row of the same payment
    payments = {}
    for r in rows:
        key = tuple(r[c] for c in ("debtor_account_identification", "creditor_account_identification", "amount_amount", "amount_currency", "booking_date_time"))
        if all(key) and key[0] != key[1]:
            payments[key] = min(payments.get(key, 10**9), r["txn_key"])
    payments, expected = [(*key, k) for key, k in payments.items()], set()

    def grow(path):
        first, last = path[0], path[-1]
        for p in payments:
            if (p[0] == last[1] and p[3] == first[3] and last[4] < p[4] <= first[4] + dt.timedelta(days=7) and 9 * first[2] <= 10 * p[2] <= 11 * first[2]):
                if p[1] == first[0]:
                    expected.add((",".join(str(x[5]) for x in [*path, p]), first[0], len(path) + 1, first[3], first[4], p[4], first[2], p[2]))
                elif len(path) < 3 and p[1] not in {x[0] for x in path} | {last[1]}:
                    grow([*path, p])

    for p in payments:
        grow([p])
    got = [tuple(r) for r in circular_flows(raw_rows(spark, rows)).collect()]
    assert Counter(got) == Counter(expected) and {r[2] for r in got} == {2, 3, 4}
    assert circular_flows(raw_rows(spark, rows).limit(0)).count() == 0


def test_payment_chains(spark):
    rnd = random.Random(7)
    references = [f"r{k}" for k in range(60)]
    rows = [{"txn_key": k + 1, "transaction_reference": rnd.choice([None, "", *references]), "original_transaction_reference": rnd.choice([None, None, None, "", rnd.choice(references), f"gone{k % 3}"]),
             "amount_amount": rnd.choice([None, Decimal("1.10"), Decimal("2.20")]), "amount_currency": rnd.choice(["GBP", "EUR", None]),
             "status": rnd.choice(["CLEARED", "PENDING"]), "credit_debit_indicator": rnd.choice(["DEBIT", "CREDIT", None])} for k in range(70)]
    rows.append({"txn_key": 200, "transaction_reference": "self", "original_transaction_reference": "self", "credit_debit_indicator": "DEBIT"})
    own, original = (lambda r: r["transaction_reference"] or None), (lambda r: r["original_transaction_reference"] or None)
    chain = {x: {x} for r in rows for x in (own(r), original(r)) if x}
    for r in rows:
        if own(r) and original(r) and chain[own(r)] is not chain[original(r)]:
            both = chain[own(r)] | chain[original(r)]
            chain.update(dict.fromkeys(both, both))
    members, expected = defaultdict(list), set()
    for r in rows:
        if own(r) or original(r):
            members[min(chain[own(r) or original(r)])].append(r)
    owned = {own(r) for r in rows}
    for part in members.values():
        if any(map(original, part)):
            missing = len({original(r) for r in part} - {None} - owned)
            for currency in {r.get("amount_currency", "GBP") for r in part}:
                here = [r for r in part if r.get("amount_currency", "GBP") == currency]
                sums = [sum((r.get("amount_amount", Decimal(10)) or 0 for r in here if r.get("status", "CLEARED") == "CLEARED" and r["credit_debit_indicator"] == s), Decimal(0)) for s in ("DEBIT", "CREDIT")]
                expected.add((min(r["txn_key"] for r in part), currency, len(here), *sums, sums[1] - sums[0], missing))
    assert Counter(tuple(r) for r in P.payment_chains(raw_rows(spark, rows)).collect()) == Counter(expected)
    assert P.payment_chains(raw_rows(spark, rows).limit(0)).count() == 0


def test_payment_profiles(spark):
    rnd = random.Random(9)
    rows = [{"type": rnd.choice(["CARD", None]), "creditor_name": rnd.choice([None, f"p{rnd.randrange(900)}"]), "amount_amount": Decimal(rnd.randrange(100000)) / 100,
             "booking_date_time": _at(rnd.randrange(24 * 70))} for _ in range(4000)]
    rows += [{"type": "EMPTY", "amount_amount": None, "booking_date_time": _at(1)}, {"type": "EMPTY", "booking_date_time": None}]
    spans = defaultdict(list)
    for r in rows:
        if r["booking_date_time"]:
            day = r["booking_date_time"].date()
            for span in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                spans[r["type"], *span].append(r)
    got = P.payment_profiles(P.daily_profiles(raw_rows(spark, rows))).collect()
    assert len(got) == len(spans)
    for r in got:
        part = spans[r.type, r.span, None if r.span == "all" else r.start]
        assert r.n_payments == len(part) and r.start <= min(x["booking_date_time"].date() for x in part)
        assert r.payees == pytest.approx(len({x.get("creditor_name") for x in part} - {None}), rel=0.05)
        amounts = [x["amount_amount"] for x in part if x["amount_amount"] is not None]
        for q, value in ((0.5, r.amount_p50), (0.95, r.amount_p95)):
            if not amounts:
                assert value is None
                continue
            assert value in amounts
            assert sum(a <= value for a in amounts) >= (q - 0.01) * len(amounts) and sum(a < value for a in amounts) <= (q + 0.01) * len(amounts)
    assert P.payment_profiles(P.daily_profiles(raw_rows(spark, rows).limit(0))).count() == 0


def test_counterparty_names(spark):
    groups = [["Marrow Bakery", "MARROW  BAKERY Ltd.", "marrow-bakery", "Marow Bakery", "Marrow Bakerry LLP", "Marow Bakary"],  # the last one through another
              ["Unit 12 Stores"], ["Unit 13 Stores"],  # another digit is another name
              ["Barrow Bakery"],  # another first letter
              ["Café Noir Ltd", "CAFÉ noir", "Cafe Noir"],
              ["Ltd"], ["Short"], ["Shirt"], ["", "--", " . "], ["x" * 3000, "x" * 3001]]
    names = list(itertools.chain(*groups))
    rows = [{"creditor_name": n} for n in names] + [{"debtor_name": names[0], "creditor_name": names[0]}, {"debtor_name": names[0]}, {}]
    got = counterparty_names(raw_rows(spark, rows)).collect()
    found = defaultdict(set)
    for r in got:
        found[r.group_name].add(r.name)
        assert r.n_rows == (3 if r.name == names[0] else 1)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups)) and len(got) == len(names)
    assert "marow bakary" in found and "ltd" in found and "" in found
    assert counterparty_names(raw_rows(spark, rows).limit(0)).count() == 0


def test_balance_movements(spark):
    rnd = random.Random(11)

    def reported(currency, minor):
        return json.dumps({"balances": [{"type": "InterimCleared", "creditDebitIndicator": "CREDIT", "amount": {"amount": str(minor), "currency": currency}}]})

    rows = []
    for k in range(200):
        currency, minor = rnd.choice(["GBP", "GBP", "EUR", None]), rnd.randrange(10000)
        rows.append({"txn_key": k + 1, "account_id": rnd.choice([1, 2]), "booking_date_time": _at(rnd.randrange(24 * 20)), "amount_amount": rnd.choice([None, Decimal("1.50"), Decimal("4.00")]),
                     "amount_currency": rnd.choice(["GBP", "GBP", "EUR", None]), "credit_debit_indicator": rnd.choice(["DEBIT", "CREDIT", None]),
                     "balance": reported(currency, minor) if rnd.random() < 0.5 else rnd.choice([None, "{}", "not JSON"]), "of": (currency, Decimal(minor) / 100)})
        if not (rows[-1]["balance"] or "").startswith('{"'):
            rows[-1]["of"] = None
    expected = set()
    for account, currency in itertools.product((1, 2), ("GBP", "EUR", None)):
        own = sorted((r for r in rows if r["account_id"] == account), key=lambda r: (r["booking_date_time"], r["txn_key"]))
        closings = {r["booking_date_time"].date(): i for i, r in enumerate(own) if r["of"] and r["of"][0] == currency}
        for (_, before), (day, now) in itertools.pairwise(closings.items()):
            part = [r for r in own[before + 1 : now + 1] if r["amount_currency"] == currency]
            moved = sum(((r["amount_amount"] or 0) * (-1 if r["credit_debit_indicator"] == "DEBIT" else 1) for r in part), Decimal(0))
            opening, closing = own[before]["of"][1], own[now]["of"][1]
            expected.add((account, currency, day, opening, closing, moved, len(part), closing - opening - moved))
    assert Counter(map(tuple, balance_movements(raw_rows(spark, rows)).collect())) == Counter(expected) and len(expected) > 50
    assert balance_movements(raw_rows(spark, rows).limit(0)).count() == 0
