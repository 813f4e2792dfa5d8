"""The monthly revenue report after a refresh, on made-up cleared rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import reports as R
from ledgerlake.operators.cleared import CLEARED_KEY

SCHEMA = f"{CLEARED_KEY} string, company_id long, transaction_at timestamp_ntz, revenue_category string, revenue decimal(18,6), inserted_at timestamp_ntz"
OLD, NEW = dt.datetime(2024, 9, 1), dt.datetime(2025, 7, 1)


def _row(key, company, month, line, revenue, at=OLD):
    return key, company, dt.datetime(2024, month, 5), line, revenue and Decimal(revenue), at


def test_restated_months(spark):
    kept = [_row("a", 1, 3, "card", "1.5"), _row("b", 1, 3, "card", None), _row("f", None, 4, None, None)]
    before = [*kept, _row("c", 1, 3, "card", "2"), _row("c", 1, 3, "card", "2"), _row("d", 2, 5, "fee", "4"), _row("e", 3, 6, "fee", "7")]
    came = [_row("c", 1, 3, "card", "5", NEW), _row("d", 2, 10, "fee", "4", NEW),  # one row of two is left; moved to an open month
            _row("e", 3, 6, "fee", "7", NEW),  # as before
            _row("g", None, 4, None, None, NEW), _row("h", 4, 7, "fee", "0", NEW)]
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in (before, kept + came))
    reported = R.monthly_revenue(first)
    current = R.added(reported, R.report_changes(first, second, OLD))
    assert set(map(tuple, current.collect())) == set(map(tuple, R.monthly_revenue(second).collect()))
    got = {tuple(r) for r in R.restatements(reported, current, dt.date(2024, 9, 1)).collect()}
    day, d = (lambda month: dt.date(2024, month, 1)), Decimal
    assert got == {(1, day(3), "card", d("5.5"), d("6.5"), d(1), 4, 3), (2, day(5), "fee", d(4), None, d(-4), 1, 0),
                   (None, day(4), None, None, None, d(0), 1, 2), (4, day(7), "fee", None, d(0), d(0), 0, 1)}
    assert R.restatements(reported, R.added(reported, R.report_changes(first, first, OLD)), dt.date(2024, 9, 1)).count() == 0
