"""Classification of cleared transactions: direction, keyword flags, revenue, cashback.

The keyword rules are data (:data:`KEYWORD_RULES`): each rule has a guard, the
words and substrings it looks for, merchant codes and vetoes. They compile to
one projection of OR-ed substring tests over the description lower-cased
once, all native expressions inside whole-stage codegen. Term lists are the
business vocabulary of the rules and are kept in natural order.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import any_of, any_sql, contains_sql, flag, ref_prefix, sql_literal, word_sql
from ledgerlake.operators.settings import DEFAULT_SETTINGS, HouseSettings

# Types whose credits are money coming in.
INBOUND_TYPES = ("ACQUIRER_SETTLEMENT", "DOMESTIC_TRANSFER", "CARD_TO_CARD_TRANSFER", "INTERNAL_BOOK_TRANSFER",
                 "CROSSBORDER_TRANSFER", "CASH_DEPOSIT")
# Types that move money between a customer's own accounts.
INTERNAL_TYPES = ("OWN_ACCOUNT_TRANSFER", "INTERNAL_BOOK_TRANSFER", "FX_TRANSFER")
# Types excluded from the GBP keyword rules.
UNGATED_TYPES = ("FEE", "UNKNOWN", "ADJUSTMENT")
# Bank transfer types, and those that also carry the transfer fee.
TRANSFER_TYPES = ("DOMESTIC_TRANSFER", "CARD_TO_CARD_TRANSFER", "ACQUIRER_SETTLEMENT")
FEE_BEARING_TYPES = ("ACQUIRER_SETTLEMENT", "DOMESTIC_TRANSFER", "CARD_TO_CARD_TRANSFER", "DIRECT_DEBIT",
                     "DIRECT_DEBIT_REFUND_REVERSAL", "DIRECT_DEBIT_REFUND")
POST_OFFICE = ("POSTOFFICE", "POST_OFFICE")

LOWER = "_desc_lower"
PREFIX_LOWER = "_prefix_lower"


def _c(name: str) -> Column:
    return F.col(name)


def is_card_debit() -> Column:
    return (_c("type") == "CARD_TRANSACTION") & (_c("credit_debit_indicator") == "DEBIT")


def direction() -> Column:
    """Inbound for a credit of an inbound type; Internal for own transfers; else Outbound."""
    return (
        F.when(_c("type").isin(*INBOUND_TYPES) & (_c("credit_debit_indicator") == "CREDIT"), F.lit("Inbound"))
        .when(_c("type").isin(*INTERNAL_TYPES), F.lit("Internal"))
        .otherwise(F.lit("Outbound"))
    )


def signed_amount() -> Column:
    """Amount as a double, negated for debits."""
    amt = _c("amount_amount")
    return F.when(_c("credit_debit_indicator") == "DEBIT", -amt).otherwise(amt).cast("double")


def is_contactless() -> Column:
    return flag(_c("card_auth_type").startswith("CONTACTLESS"))


def gate() -> Column:
    """GBP rows that are not fees, unknown or adjustments."""
    return ~_c("type").isin(*UNGATED_TYPES) & (_c("amount_currency") == "GBP")


@dataclass(frozen=True)
class KeywordRule:
    """One 0/1 flag: ``guard`` and (codes, words, substrings, extra) unless vetoed."""

    name: str
    guard: str = "none"              # none | gate | inbound | outbound | inbound_types
    words: tuple = ()                # matched as space-delimited words, ignoring case
    contains: tuple = ()             # matched as substrings, ignoring case
    codes: tuple = ()                # exact merchant codes, any direction
    vetoes: tuple = ()               # substrings that force 0, ignoring case
    on_prefix: bool = False          # match the text before the first 'ref'
    extra: str | None = None         # name of a rule-specific condition below


# Keyword vocabulary of the classification rules.
KEYWORD_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("tax", "gate", contains=(" HMRC ", " VAT ", " TAX ", "Revenue and Customs"), extra="category_tax"),
    KeywordRule("credit", "gate",
                words=("interest", "repayment", "installment", "Funding Circle", "FC", "Iwoca", "Thincats",
                       "Ratesetter", "Rate setter", "Kabbage", "Lending", "Loan", "MarketInvoice", "MI",
                       "Shawbrook", "Aldermore", "Bibby", "Close Brothers", "Factoring", "Leasing"),
                contains=("Capital on tap",), extra="category_loan"),
    KeywordRule("bounced", "gate", extra="bounced"),
    KeywordRule("deposit", "gate", contains=("deposit", "office"), extra="category_rent"),
    KeywordRule("fin_transfer", "gate", contains=("internal transfer",), extra="fin_transfer"),
    KeywordRule("is_description_include_last_name", "gate", extra="last_name"),
    KeywordRule("is_pos", "inbound_types",
                contains=("worldpay", "paymentsense", "izettle", "cardnet", "bcard", "mv", "fdms", "elavon",
                          "sumup", "stripe", "square"), extra="first_data"),
    KeywordRule("xero", contains=("xero",)),
    KeywordRule("sage", contains=(" sage ",)),
    KeywordRule("quickbooks", contains=("quickbooks", "intuit")),
    KeywordRule("freeagent", contains=("freeagent",)),
    KeywordRule("mca", "inbound", contains=("Elavon", "WORLDPAY", " FDMS "), extra="fdms"),
    KeywordRule("invoice", "inbound", extra="invoice"),
    KeywordRule("pos", "inbound", on_prefix=True, words=("MV",),
                contains=("WORLDPAY", "FIRSTDATA", "FIRST DATA", "PAYMENTSENSE", "IZETTLE", "CARDNET", "BCARD",
                          "FDMS", "ELAVON", "SUMUP", "SQUARE", "STRIPE")),
    KeywordRule("pos1", "inbound", on_prefix=True, contains=("STRIPE",)),
    KeywordRule("pos2", "inbound", on_prefix=True, words=("MV",),
                contains=("WORLDPAY", "FIRSTDATA", "FIRST DATA", "PAYMENTSENSE", "IZETTLE", "CARDNET", "BCARD",
                          "FDMS", "ELAVON", "SUMUP", "SQUARE")),
    KeywordRule("energy", "outbound", words=("GAS", "ENERGY", "POWER", "E.ORG"),
                contains=("ECOTRICITY", "ELECTRIC", "FIRST UTILITY", "ENERGIA"), codes=("4900",)),
    KeywordRule("insurance", "outbound", words=("RAC", "INS"),
                contains=("INSURANCE", "PREMIUM", "SIMPLY BUSINESS", "INSURE", "COVER", "HASTINGS DIRECT",
                          "DIRECT LINE", "PROTECTIVITY", "SIMPLYBUSINESS", "AVIVA", "INSURAN", "RCIB", "ESURE",
                          "DL FOR BUSINESS", "SWINTON", "AGEAS", "PROTECT", "UNDERW", "ASSURED", "HISCOX", "AXA",
                          "LEGAL & GEN", "VITALITY"),
                codes=("2310", "5960", "6300", "6310")),
    KeywordRule("telephone", "outbound", words=("EE", "MOBILE", "BT"),
                contains=("INTERNET", "O2", "GIFFGAFF", "VODAFONE", "VOXI", "VIRGIN MOBILE", "VOIPFONE",
                          "VIRGIN MEDIA", "BUZZ CONNECT", "VONAGE", "PLUSNET", "XLN", "TALKTALK", "EPHONICA",
                          "REBTEL", "ORANGE", "H3G"),
                codes=("4811", "4812", "4813", "4815", "4817", "4818", "4819", "4821", "1502", "1503", "1504",
                       "2385", "2386", "2387", "2388", "2481", "2501", "2502", "2503")),
    KeywordRule("valid_psp_revenue_terms", "inbound",
                contains=("Stripe", "Shopify", "Checkout.com", "PayPal", "Amazon", "Amzn", "Klarna", "Braintree",
                          "BogCommerce", "Square", "Auth.net", "WooCommerce", "Cratejoy", "Authorize.Net",
                          "Chargify", "Chargebee", "Recurly", "Profitwell", "ChartMogul", "xZuora", "Fusebill",
                          "Aria", "Magento", "PrestaShop"),
                vetoes=("eBay", "Airbnb")),
)

# Words that mark an invoice payment, and substrings that do.
INVOICE_WORDS = ("INV", "INVOICE", "LIM", "LTD", "LLP", "Limited")
INVOICE_CONTAINS = (" INV-", " Limit", "remittance", "remitance")

FLAG_NAMES = tuple(r.name for r in KEYWORD_RULES)


def _extra_sql(name: str, settings: HouseSettings) -> str:
    d, cat = LOWER, "lower(category)"
    if name == "category_tax":
        return f"{cat} = 'tax'"
    if name == "category_loan":
        return f"{cat} = 'loan'"
    if name == "category_rent":
        return f"{cat} = 'rent'"
    if name == "bounced":
        return "(status_reason = 'NOT_SUFFICIENT_FUNDS' OR new_balance_amount < 0)"
    if name == "fin_transfer":
        return (f"({word_sql(d, settings.brand)} OR (contains({d}, 'iban') "
                f"AND NOT (startswith({d}, 'inv') AND contains({d}, ' inv'))))")
    if name == "last_name":
        return f"(last_name IS NOT NULL AND contains({d}, lower(last_name)))"
    if name == "first_data":
        # 'first' followed anywhere later by 'data' (LIKE's % spans line breaks).
        return f"{d} LIKE '%first%data%'"
    if name == "fdms":
        return f"(contains(description, 'FDMS') OR startswith({d}, 'fdms '))"
    if name == "invoice":
        text_hit = any_sql([word_sql(d, w) for w in INVOICE_WORDS] + [f"startswith({d}, 'inv- ')"]
                            + [contains_sql(d, t) for t in INVOICE_CONTAINS])
        return (f"(coalesce(contains({cat}, 'invoice'), false) OR (description IS NOT NULL "
                f"AND NOT contains(description, 'SUMUP') AND {text_hit}))")
    raise ValueError(f"unknown rule condition {name}")


_GUARDS = {
    "none": "true",
    "gate": f"(type NOT IN ({', '.join(sql_literal(t) for t in UNGATED_TYPES)}) AND amount_currency = 'GBP')",
    "inbound": "direction = 'Inbound'",
    "outbound": "direction = 'Outbound'",
    "inbound_types": f"type IN ({', '.join(sql_literal(t) for t in INBOUND_TYPES)})",
}


def rule_sql(rule: KeywordRule, settings: HouseSettings = DEFAULT_SETTINGS) -> str:
    """SQL text of one rule's 0/1 flag; reads ``direction``, the lowered text and lookups."""
    text = PREFIX_LOWER if rule.on_prefix else LOWER
    hits = ([word_sql(text, w) for w in rule.words] + [contains_sql(text, t) for t in rule.contains]
            + ([_extra_sql(rule.extra, settings)] if rule.extra else []))
    body = any_sql(hits)
    if rule.vetoes:
        body = f"(NOT {any_sql([contains_sql(text, t) for t in rule.vetoes])} AND {body})"
    cond = f"({_GUARDS[rule.guard]} AND {body})"
    if rule.codes:
        cond = f"(mcc IN ({', '.join(sql_literal(c) for c in rule.codes)}) OR {cond})"
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


def rule_flag(rule: KeywordRule, settings: HouseSettings = DEFAULT_SETTINGS) -> Column:
    """The 0/1 column of one rule, built JVM-side from its SQL text in one call."""
    return F.expr(rule_sql(rule, settings))


def keyword_flags(df: DataFrame, rules=KEYWORD_RULES, settings: HouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``direction`` (if absent) and one 0/1 column per rule.

    The description and its ``ref`` prefix are lower-cased once in an earlier
    projection; the flags follow in one ``withColumns``.
    """
    staged = df if "direction" in df.columns else df.withColumn("direction", direction())
    staged = staged.withColumns({
        LOWER: F.lower(_c("description")),
        PREFIX_LOWER: F.lower(ref_prefix(_c("description"))),
    })
    flagged = staged.withColumns({r.name: rule_flag(r, settings) for r in rules})
    return flagged.drop(LOWER, PREFIX_LOWER)


def is_turnover() -> Column:
    """Inbound with none of tax, credit, bounced, deposit, own transfer or owner payment."""
    clean = any_of([_c(n) != 0 for n in ("tax", "credit", "bounced", "deposit", "fin_transfer",
                                         "is_description_include_last_name")])
    return flag((_c("direction") == "Inbound") & ~clean)


def transaction_category() -> Column:
    """Payment rail category; never NULL."""
    t, cdi, inst = _c("type"), _c("credit_debit_indicator"), _c("local_instrument")
    credit, debit = cdi == "CREDIT", cdi == "DEBIT"
    incoming = (
        F.when(F.upper(inst) == "UK.OBIE.FPS", F.lit("Faster Payment (IN)"))
        .when(inst == "UK.OBIE.BACS", F.lit("BACS (IN)"))
        .when(inst == "UK.OBIE.CHAPS", F.lit("CHAPS (IN)"))
        .otherwise(F.lit("OTHER FasterPayment In"))
    )
    top_up = (
        F.when(inst.isin(*POST_OFFICE) & (_c("card_auth_type") == "CHIP"), F.lit("Other Cash Top Up"))
        .when(inst.isin(*POST_OFFICE, "PAYPOINT", "LEDGER"), inst)
        .otherwise(F.lit("Other Cash Top Up"))
    )
    return (
        F.when(is_card_debit(), F.lit("Card Purchase"))
        .when(t.isin(*TRANSFER_TYPES) & credit, incoming)
        .when(t.isin(*TRANSFER_TYPES) & debit, F.lit("Faster Payment (OUT)"))
        .when((t == "DIRECT_DEBIT") & debit, F.lit("Direct Debit (OUT)"))
        .when((t == "CASH_WITHDRAWAL") & debit, F.lit("Cash Withdrawal"))
        .when(t.isin("ADJUSTMENT", "CASH_DEPOSIT") & credit, top_up)
        .otherwise(F.lit("Other"))
    )


REVENUE_TYPE = "decimal(38,6)"


def _dec(value: Decimal) -> Column:
    return F.lit(value)


def revenue(settings: HouseSettings = DEFAULT_SETTINGS) -> Column:
    """Fee revenue per row, in exact decimals; needs ``transaction_category`` and clearing data."""
    t, amt, inst = _c("type"), _c("amount_amount"), _c("local_instrument")
    auth = _c("card_auth_type")
    expr = (
        F.when(is_card_debit(), F.coalesce(_c("amt_interchange_val"), amt * _dec(settings.interchange_rate)))
        .when(inst == "PAYPOINT", _dec(settings.paypoint_rate) * F.abs(amt))
        .when(inst.isin(*POST_OFFICE) & (auth != "CHIP"), _dec(settings.post_office_fee))
        .when(t == "CASH_WITHDRAWAL", _dec(settings.cash_withdrawal_fee))
        .when(t.isin(*FEE_BEARING_TYPES), _dec(settings.transfer_fee))
        .when((_c("transaction_category") == "Other Cash Top Up") & (amt > _dec(settings.top_up_threshold)),
              amt * _dec(settings.top_up_rate))
        .when((_c("transaction_category") == "Other Cash Top Up") & (amt <= _dec(settings.top_up_threshold)),
              _dec(settings.top_up_flat_fee))
    )
    return expr.cast(REVENUE_TYPE)


def revenue_category() -> Column:
    t, cdi = _c("type"), _c("credit_debit_indicator")
    return (
        F.when(is_card_debit(), F.lit("CardInterchange"))
        .when(t.isin("CASH_DEPOSIT", "ADJUSTMENT") & (cdi == "CREDIT"), F.lit("CashTopUp"))
        .when(t == "CASH_WITHDRAWAL", F.lit("CashWithdrawal"))
        .when(t.isin(*FEE_BEARING_TYPES), F.lit("BankTransferFee"))
    )


def _cashback(exclusions, settings: HouseSettings, eligible: Column) -> Column:
    """Rate times the absolute amount on eligible rows, 0 for excluded codes from their cut-off.

    The merchant code is read as an integer ('06012' is 6012); a non-numeric
    or NULL code, or a NULL value date, never excludes. Other rows give 0.
    """
    mcc = _c("mcc").try_cast("int")
    value_date = F.to_date(_c("value_date_time"))
    earned = F.abs(_c("amount_amount")) * _dec(settings.cashback_rate)
    excluded = any_of([mcc.isin(*codes) & (value_date >= F.lit(cutoff)) for codes, cutoff in exclusions]) \
        if exclusions else F.lit(False)
    value = F.when(excluded, F.lit(0)).otherwise(earned)
    return F.when(eligible, value).otherwise(F.lit(0)).cast("double")


def actual_cashback(settings: HouseSettings = DEFAULT_SETTINGS) -> Column:
    """0.5% of card purchases on the cashback plan, minus excluded merchant codes from their cut-offs."""
    eligible = is_card_debit() & (_c("plan_name") == settings.cashback_plan)
    return _cashback(settings.cashback_exclusions, settings, eligible)


def potential_cashback(settings: HouseSettings = DEFAULT_SETTINGS) -> Column:
    """The cashback any card purchase would earn on the cashback plan."""
    return _cashback(settings.potential_cashback_exclusions, settings, is_card_debit())
