"""Business settings. Operators take these as parameters and use the values here as defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def year(self) -> int:
        """The year in which the period ends, used as the reporting year in year-over-year comparisons."""
        return self.end.year

    @property
    def year_start(self) -> date:
        """The first day of the reporting year."""
        return date(self.year, 1, 1)

    def last_months(self, num_months: int) -> date:
        """Return the start date of the last `num_months` calendar months, including the period's final month."""
        year, month = divmod(self.end.year * 12 + self.end.month - num_months, 12)
        return date(year, month + 1, 1)


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
AS_OF = REPORTING_PERIOD.end
CURRENT_YEAR = REPORTING_PERIOD.year

# Weekly spend per campaign, in USD, above which customer acquisition cost is expected to rise.
WEEKLY_SPEND_CAP = 5200

LEAD_PRODUCT = "PR0001"
SUMMER_SALE = "Deal Days"
WINTER_SALE = "Frost Sale"
SUBSCRIBER = "subscriber"
ONE_TIME = "one_time"
COUPON_OBJECTIVE = "promotion"
SEARCH_CHANNEL = "Web Search"

# The fees that the marketplace bills on every order line.
FEE_TYPES = ("referral_fee", "fulfillment_fee", "storage_fee", "other_marketplace_fee")


@dataclass(frozen=True)
class PricingRules:
    """Standard discount and coupon rates, as fractions of gross revenue.

    `sale_discounts` is keyed by a substring of the event name, and the first match applies.
    """

    renewal_discount: Decimal = Decimal("0.10")
    sale_discounts: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            SUMMER_SALE: Decimal("0.20"),
            WINTER_SALE: Decimal("0.27"),
        }
    )
    product_discounts: Mapping[str, Decimal] = field(
        default_factory=lambda: {LEAD_PRODUCT: Decimal("0.08")}
    )
    discount_cap: Decimal = Decimal("0.42")
    first_order_coupon: Decimal = Decimal("0.25")


@dataclass(frozen=True)
class CostRules:
    """Annual, non-compounding inflation rates applied to standard unit cost after the base year."""

    base_year: int = 2024
    inflation: Decimal = Decimal("0.025")
    inflation_by_product: Mapping[str, Decimal] = field(
        default_factory=lambda: {LEAD_PRODUCT: Decimal("0.07")}
    )


@dataclass(frozen=True)
class RateCard:
    """Marketplace fee rates. Referral and `other` are fractions of net revenue; the rest are USD per unit."""

    referral: Decimal = Decimal("0.15")
    referral_by_product: Mapping[str, Decimal] = field(
        default_factory=lambda: {LEAD_PRODUCT: Decimal("0.17")}
    )
    fulfillment: Decimal = Decimal("4.25")
    fulfillment_by_product: Mapping[str, Decimal] = field(
        default_factory=lambda: {LEAD_PRODUCT: Decimal("6.40")}
    )
    fulfillment_by_category: Mapping[str, Decimal] = field(
        default_factory=lambda: {"Accessories": Decimal("5.10")}
    )
    storage: Decimal = Decimal("0.38")
    peak_storage: Decimal = Decimal("0.85")
    peak_months: tuple[int, ...] = (10, 11, 12)
    other: Decimal = Decimal("0.012")


@dataclass(frozen=True)
class Subjects:
    """The products, campaigns and week expected to show each business pattern."""

    refunded_product: str = "PR0021"
    low_margin_product: str = LEAD_PRODUCT
    growing_product: str = LEAD_PRODUCT
    seasonal_products: Sequence[str] = ("PR0093", "PR0343")
    saturated_campaign: str = "CP0000001"
    spiking_campaign: str = "CP0000002"
    spike_week: date = date(2025, 4, 14)
    cheap_campaign: str = "CP0000002"
    premium_campaign: str = "CP0000003"
    coupon_campaign: str = "CP0000004"
    coupon_rival: str = "CP0000003"


DEFAULT_SUBJECTS = Subjects()
STANDARD_PRICING = PricingRules()
STANDARD_COSTS = CostRules()
STANDARD_RATES = RateCard()
