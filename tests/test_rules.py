"""Classification of cleared rows: direction, keyword flags, category, revenue and cashback."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import classify_rows
from ledgerlake.operators.cleared import classify


def _run(spark, rows, *cols):
    out = classify(classify_rows(spark, rows)).orderBy("txn_key").collect()
    if len(cols) == 1:
        return [r[cols[0]] for r in out]
    return [tuple(r[c] for c in cols) for r in out]


def test_direction(spark):
    got = _run(spark, [
        {"type": "INTERNAL_BOOK_TRANSFER", "credit_debit_indicator": "CREDIT"},
        {"type": "INTERNAL_BOOK_TRANSFER", "credit_debit_indicator": "DEBIT"},
        {"type": "REWARD", "credit_debit_indicator": "CREDIT"},
        {"type": None, "credit_debit_indicator": "CREDIT"},
        {"type": "CASH_DEPOSIT", "credit_debit_indicator": "credit"},
    ], "direction")
    assert got == ["Inbound", "Internal", "Outbound", "Outbound", "Outbound"]


@pytest.mark.parametrize("flag,cases", [
    ("tax", [("Q1 VAT due", None, 1), ("VAT due", None, 0), ("x", "Tax", 1), ("x", "TAX ", 0),
             ("paid Revenue and Customs", None, 1), (None, None, 0)]),
    ("credit", [("loan payment", None, 1), ("loan", None, 0), ("a loan, repaid", None, 0),
                ("pay Capital on Tap", None, 1), ("x", "LOAN", 1), ("funding circle x", None, 1)]),
    ("deposit", [("Office rent", None, 1), ("x", "rent", 1), ("x", "Rent ", 0)]),
    ("fin_transfer", [("INV 1 IBAN", None, 1), ("INV 1 INV IBAN", None, 0), ("to House savings", None, 1),
                      ("internal transfer", None, 1), ("housekeeping", None, 0)]),
])
def test_gated_keyword_flags(spark, flag, cases):
    rows = [{"description": d, "category": c} for d, c, _ in cases]
    assert _run(spark, rows, flag) == [want for _, _, want in cases]


def test_gate_needs_exact_gbp_and_type(spark):
    rows = [{"description": "Q1 VAT due", "amount_currency": "gbp"},
            {"description": "Q1 VAT due", "type": "FEE"},
            {"description": "Q1 VAT due", "type": None}]
    assert _run(spark, rows, "tax") == [0, 0, 0]


def test_last_name_is_literal(spark):
    rows = [{"description": "paid smith", "last_name": None},
            {"description": "paid smith", "last_name": ""},
            {"description": "paid smith", "last_name": "SMITH"},
            {"description": "paid sm_th", "last_name": "m_t"},
            {"description": "paid smith", "last_name": "m_t"},
            {"description": "100% paid", "last_name": "%"}]
    assert _run(spark, rows, "is_description_include_last_name") == [0, 1, 1, 1, 0, 1]


def test_bounced(spark):
    rows = [{"status_reason": "NOT_SUFFICIENT_FUNDS"}, {"new_balance_amount": Decimal("-1")},
            {"new_balance_amount": Decimal("-1"), "amount_currency": "EUR"}, {}]
    assert _run(spark, rows, "bounced") == [1, 1, 0, 0]


def test_turnover(spark):
    rows = [{"description": "loan payment"}, {"description": "loan payment", "amount_currency": "EUR"},
            {"description": "sale"}, {"description": "sale", "credit_debit_indicator": "DEBIT"}]
    assert _run(spark, rows, "is_turnover") == [0, 1, 1, 0]


def test_pos_flags_read_the_text_before_ref(spark):
    rows = [{"description": "BCARD ref: 1"}, {"description": "BCARD"}, {"description": "Acme ref: BCARD"},
            {"description": "STRIPE ref 9"}, {"description": "MV shop ref 1"}, {"description": "Preferred MV"}]
    assert _run(spark, rows, "pos", "pos1", "pos2") == [
        (1, 0, 1), (0, 0, 0), (0, 0, 0), (1, 1, 0), (1, 0, 1), (0, 0, 0)]


def test_is_pos_mca_invoice(spark):
    rows = [{"description": "Mvula"}, {"description": "fdms x"}, {"description": "xfdms"},
            {"description": "SUMUP INV 1"}, {"description": "SumUp INV 1"},
            {"description": "FIRST bank data", "credit_debit_indicator": "DEBIT"}]
    assert _run(spark, rows, "is_pos", "mca", "invoice") == [
        (1, 0, 0), (1, 1, 0), (1, 0, 0), (1, 0, 0), (1, 0, 1), (1, 0, 0)]


def test_code_and_outbound_flags(spark):
    out = dict(type="CARD_TRANSACTION", credit_debit_indicator="DEBIT")
    rows = [{**out, "description": "British Gas"}, {"description": "British Gas"},
            {"mcc": "4900", "description": None}, {**out, "description": "AXA cover"},
            {**out, "description": "EE bill"}, {"mcc": "4812"}, {"description": "Stripe payout"},
            {"description": "Stripe eBay payout"}]
    assert _run(spark, rows, "energy", "insurance", "telephone", "valid_psp_revenue_terms") == [
        (1, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 1, 0), (0, 0, 0, 1),
        (0, 0, 0, 0)]


def test_accounting_and_contactless(spark):
    rows = [{"description": "Xero sub", "card_auth_type": "CONTACTLESS_EMV"},
            {"description": "the sage co", "card_auth_type": "contactless"},
            {"description": "Intuit", "card_auth_type": None}]
    assert _run(spark, rows, "xero", "sage", "quickbooks", "is_contactless") == [
        (1, 0, 0, 1), (0, 1, 0, 0), (0, 0, 1, 0)]


def test_signed_amount(spark):
    rows = [{"credit_debit_indicator": "DEBIT"}, {"credit_debit_indicator": "debit"},
            {"credit_debit_indicator": None}, {"amount_amount": None}]
    assert _run(spark, rows, "amount") == [-100.0, 100.0, 100.0, None]
