"""Business parameters of the ledger and cleared models.

Brand words, issuer codes, plan names, rates and cut-off dates are data, not
code: a deployment for another issuer passes its own :class:`HouseSettings`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class HouseSettings:
    # Issuer code of the house bank; the cleared table keeps only its rows.
    issuer: str = "HOUSE"
    # Brand word: fee marker "<brand> fees", adjustment texts, own-transfer word.
    brand: str = "house"
    # Plan that pays cashback on card purchases.
    cashback_plan: str = "Plus_with_cashback"
    # Cashback rate on the absolute card purchase amount.
    cashback_rate: Decimal = Decimal("0.005")
    # Merchant codes that earn no cashback from a cut-off date (inclusive).
    cashback_exclusions: tuple = (
        ((6012, 9311, 9399), dt.date(2023, 10, 24)),
        ((6211,), dt.date(2025, 3, 12)),
    )
    # Exclusions that also apply to potential cashback (any plan).
    potential_cashback_exclusions: tuple = (
        ((6012, 9311, 9399), dt.date(2023, 10, 24)),
    )
    # Card interchange rate used when the clearing record has none.
    interchange_rate: Decimal = Decimal("0.0158")
    # Pay-point fee rate on the absolute amount.
    paypoint_rate: Decimal = Decimal("0.03")
    # Cash top-up fee: rate above the threshold, flat fee at or below it.
    top_up_rate: Decimal = Decimal("0.005")
    top_up_threshold: Decimal = Decimal("500")
    top_up_flat_fee: Decimal = Decimal("2.5")
    # Flat fees per post-office deposit, cash withdrawal and bank transfer.
    post_office_fee: Decimal = Decimal("1")
    cash_withdrawal_fee: Decimal = Decimal("1")
    transfer_fee: Decimal = Decimal("0.2")
    extra: dict = field(default_factory=dict)

    @property
    def fee_marker(self) -> str:
        return f"{self.brand} fees"

    @property
    def brand_title(self) -> str:
        return self.brand[:1].upper() + self.brand[1:]


DEFAULT_SETTINGS = HouseSettings()
