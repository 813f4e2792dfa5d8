"""Recurring payments on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import raw_rows
from ledgerlake.operators.payments import recurring_payments


def _paid(day, name, amount="10.00", **more):
    base = {"company_id": 1, "type": "DIRECT_DEBIT", "credit_debit_indicator": "DEBIT", "creditor_name": name,
            "booking_date_time": dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=day), "amount_amount": Decimal(amount)}
    return base | more


def test_recurring_payments(spark):
    rows = [
        # Monthly rent with one late payment, spelled differently; twice on one day.
        _paid(0, "Big  Rent"), _paid(31, "big rent "), _paid(60, "BIG RENT", "4.00"), _paid(60, "Big Rent", "5.00"), _paid(95, "Big Rent"),
        _paid(125, "Big Rent", "12.00"),
        # Irregular, too few days, no payee, not cleared, credited, without company.
        _paid(0, "Shop"), _paid(1, "Shop"), _paid(20, "Shop"), _paid(90, "Shop"),
        _paid(0, "Twice"), _paid(7, "Twice"),
        *[_paid(7 * k, " ") for k in range(4)], *[_paid(7 * k, "Held", status="PENDING") for k in range(4)],
        *[_paid(7 * k, "In", credit_debit_indicator="CREDIT") for k in range(4)], *[_paid(7 * k, "Lost", company_id=None) for k in range(4)],
        # Card payments name the merchant; no currency is a group of its own.
        *[_paid(7 * k, "Issuer", type="CARD_TRANSACTION", merchant_name="Gym", amount_currency=None) for k in range(3)],
    ]
    later = {"transaction_loaded_at": dt.datetime(2024, 6, 1), "txn_key": 1}
    rows.append(_paid(0, "Big Rent", "11.00") | later)  # a newer version of the first payment
    got = {tuple(r) for r in recurring_payments(raw_rows(spark, rows)).collect()}
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    assert got == {(1, "big rent", "GBP", 5, day(0), day(125), 30, Decimal("10.00"), day(155)),
                   (1, "gym", None, 3, day(0), day(14), 7, Decimal("10.00"), day(21))}
    assert recurring_payments(raw_rows(spark, rows).limit(0)).count() == 0
