"""Small synthetic raw tables covering the edge cases that the schemas allow.

Values are sampled from short lists so that ties, zero denominators and boundary dates are common. The
data includes nulls, duplicates, orphaned foreign keys, negative amounts, dates outside the reporting
period, charges dated before their orders, and key skew: one customer and one product each account
for a third of their table's rows.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from marginloom.settings import FEE_TYPES
from tests.tables import day, make_records

_BOUNDARY_DATES = (
    "2023-12-31 2024-01-01 2024-01-31 2024-02-29 2024-03-31 2024-07-09 2024-11-29 2024-12-31 "
    "2025-03-03 2025-06-30 2025-07-07 2025-10-01 2025-10-31 2025-11-28 2025-12-28 2025-12-31"
)
_AMOUNTS = (
    "0.00",
    "0.01",
    "0.05",
    "10.00",
    "10.00",
    "19.99",
    "33.33",
    "250.10",
    "-4.15",
)
_CHANNELS = ("Web Search", "Video", "Organic", "organic", "", None)
_PRODUCTS = ("PR0001", "PR0002", "PR0003", "PR0004", "PR0005", "Pré6", "P🐾")
_CAMPAIGNS = tuple(f"K{i}" for i in range(8))
_CUSTOMERS = tuple(f"C{i}" for i in range(90))

# Intentionally malformed ad report lines.
_MALFORMED_LINES = (
    None,
    "",
    "date_day,campaign_id,product_id,ad_spend,a,b,c,d,e",
    "2025-02-30,K1,,1,,,,,",
    '2025-01-01,K1,"PR,1",1,,,,',
    "2025-01-01,K1,, 1,,,,,",
    "2025-01-01,K1,,1.234,,,,,",
    "2025-01-01,K1,,1,,,,,1\n",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    customers = [_make_customer(rng, customer_id) for customer_id in _CUSTOMERS]
    orders = [_make_order(rng, f"O{i}", customers) for i in range(360)]
    items = [_make_item(rng, f"I{i}") for i in range(520)]
    tables = {
        "dim_products": [_make_product(rng, product_id) for product_id in _PRODUCTS],
        "dim_events": _make_events(),
        "dim_campaigns": [
            _make_campaign(rng, campaign_id) for campaign_id in _CAMPAIGNS[1:]
        ],
        "dim_customers": customers,
        "fact_ad_performance": _make_ads(rng),
        "ad_report_lines": [_make_report_line(rng, i) for i in range(150)],
        "fact_subscriptions": [_make_subscription(rng, f"S{i}") for i in range(70)],
        "fact_orders": rng.with_copies(orders),
        "fact_order_items": rng.with_copies(items),
        "fact_refunds": rng.with_copies(
            [_make_charge(rng, "refund", i) for i in range(150)]
        ),
        "fact_amazon_fees": rng.with_copies(
            [_make_charge(rng, "fee", i) for i in range(3000)]
        ),
        "fact_cogs": rng.with_copies(
            [_make_charge(rng, "cogs", i) for i in range(500)]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomDataGenerator(Random):
    def one_of(self, *values):
        return self.choice(values)

    def day(self) -> date:
        return day(self.choice(_BOUNDARY_DATES.split())) + timedelta(
            self.one_of(0, 0, 0, 1, 2, -1, -7)
        )

    def amount(self) -> Decimal:
        return Decimal(self.choice(_AMOUNTS))

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def product(self) -> str:
        return self.skewed((*_PRODUCTS, "unlisted"))

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows[: len(rows) // 10], k=len(rows) // 6)


def _make_product(rng: _RandomDataGenerator, product_id: str) -> dict:
    return {
        "product_id": product_id,
        "sku": rng.one_of("A-1", "a-1", product_id),
        "asin": rng.one_of("Z1", product_id, None),
        "product_name": rng.one_of(
            "Bowl", 'Lead, 18" \\ red', " Napf\r\ngroß ", "100%s"
        ),
        "category": rng.one_of("Accessories", "accessories", "Outdoor", None),
        "launch_date": rng.day(),
        "unit_cost": rng.amount(),
        "list_price": rng.amount(),
    }


def _make_events() -> list[dict]:
    return make_records(
        "event_id start_date end_date event_type event_name description",
        ("E1", "2023-12-20", "2024-01-01", "holiday", "New Year", ""),
        (
            "E10",
            "2024-07-09",
            "2024-07-10",
            "retail_event",
            "Deal Days 2024",
            "two\nlines",
        ),
        ("E2", "2024-07-01", "2024-07-31", "stockout", "Shortage", None),
        (
            "E3",
            "2024-11-29",
            "2024-11-29",
            "retail_event",
            "Late Deal Days and Frost Sale",
            None,
        ),
        ("E4", "2025-11-28", "2025-11-28", "holiday", "frost sale preview", None),
        ("E5", "2025-11-27", "2025-11-29", "retail_event", "Frost Sale 2025", None),
        (
            "E6",
            "2025-03-05",
            "2025-03-01",
            "operational_anomaly",
            "Ends before it starts",
            None,
        ),
        ("E7", "2026-03-01", "2026-03-02", "holiday", "Out of range", None),
    )


def _make_campaign(rng: _RandomDataGenerator, campaign_id: str) -> dict:
    return {
        "campaign_id": campaign_id,
        "campaign_name": rng.one_of("Wave", 'Wave, "north"'),
        "channel": rng.choice(_CHANNELS[:2]),
        "start_date": rng.day(),
        "end_date": rng.one_of(rng.day(), None),
        "objective": rng.one_of("promotion", "promotion", "flight", None),
    }


def _make_customer(rng: _RandomDataGenerator, customer_id: str) -> dict:
    return {
        "customer_id": customer_id,
        "first_order_date": rng.day(),
        "acquisition_channel": rng.choice(_CHANNELS),
        "acquisition_campaign_id": rng.or_null(rng.skewed(_CAMPAIGNS[::-1])),
        "customer_type": rng.one_of("subscriber", "one_time", "one_time", "Subscriber"),
    }


def _make_ads(rng: _RandomDataGenerator) -> list[dict]:
    keys = dict.fromkeys(
        (
            rng.day(),
            rng.choice(_CAMPAIGNS[:3] + _CAMPAIGNS[5:]),
            rng.or_null(rng.product()),
        )
        for _ in range(500)
    )
    return [
        {
            "date_day": date_day,
            "campaign_id": campaign_id,
            "product_id": product_id,
            "ad_spend": rng.one_of(rng.amount(), 0, 2600, 4000, 5200, 8500, -2600),
            "impressions": rng.or_null(2_000_000_000),
            "clicks": rng.or_null(rng.randrange(50)),
            "attributed_sales": rng.or_null(rng.amount()),
            "new_customers": rng.or_null(rng.one_of(0, 0, 1, 3, 7)),
        }
        for date_day, campaign_id, product_id in keys
    ]


def _make_report_line(rng: _RandomDataGenerator, line_id: int) -> dict:
    key = [rng.day(), rng.one_of("K1", "K9"), rng.one_of("PR0001", "")]
    fields = [*key, rng.amount(), 5, "", -1, "1.5", 2]
    quote = rng.one_of("", '"')
    valid_line = ",".join(f"{quote}{field}{quote}" for field in fields)
    return {
        "line_id": line_id,
        "file_name": "ads.csv",
        "received_at": datetime(2026, 1, rng.randint(1, 3), tzinfo=UTC),
        "csv_line": (
            _MALFORMED_LINES[line_id] if line_id < len(_MALFORMED_LINES) else valid_line
        ),
    }


def _make_subscription(rng: _RandomDataGenerator, subscription_id: str) -> dict:
    start = rng.day()
    return {
        "subscription_id": subscription_id,
        "customer_id": rng.skewed((*_CUSTOMERS, "stranger")),
        "product_id": rng.product(),
        "start_date": start,
        "cancellation_date": rng.one_of(None, rng.day(), start, start + timedelta(60)),
        "initial_coupon_code": rng.one_of("HELLO", "hello", None),
        "billing_frequency_days": rng.one_of(30, 30, 1, 14, 0, -5, 2_000_000_000, None),
        "cancellation_reason": rng.one_of("price", "", 'said "no",\nthen left', None),
    }


def _make_order(
    rng: _RandomDataGenerator, order_id: str, customers: list[dict]
) -> dict:
    customer = rng.skewed(customers)
    return {
        "order_id": order_id,
        "customer_id": rng.or_null(
            customer["customer_id"] if rng.random() < 0.95 else "stranger"
        ),
        "order_date": rng.one_of(
            rng.day(),
            customer["first_order_date"]
            + timedelta(rng.one_of(0, 0, 29, 30, 60, 89, 90)),
        ),
        "order_status": rng.or_null("completed"),
        "gross_revenue": rng.or_null(rng.amount()),
        "discounts": rng.or_null(0),
        "coupons": rng.or_null(0),
        "net_revenue_before_refunds": rng.or_null(rng.amount()),
        "units": rng.or_null(1),
        "is_subscription_order": rng.or_null(rng.random() < 0.5),
        "sales_channel": rng.one_of("Shop", "shop", None),
    }


def _make_item(rng: _RandomDataGenerator, item_id: str) -> dict:
    gross = rng.amount()
    discount = rng.one_of(0, 0, rng.amount())
    coupon = rng.one_of(0, 0, 0, 1)
    return {
        "order_item_id": item_id,
        "order_id": f"O{rng.randrange(380)}",
        "product_id": rng.product(),
        "quantity": rng.one_of(1, 1, 1, 3, 0, -1),
        "unit_price": gross,
        "gross_revenue": gross,
        "discount_amount": discount,
        "coupon_amount": coupon,
        "net_revenue_before_refunds": gross - discount - coupon,
    }


def _make_charge(rng: _RandomDataGenerator, charge_type: str, index: int) -> dict:
    """Build a refund, fee or COGS record whose order and product are intentionally unrelated to its item."""
    item_id = f"I{rng.randrange(540)}"
    return {
        f"{charge_type}_id": f"{charge_type}{index}",
        f"{charge_type}_date": rng.day(),
        f"{charge_type}_amount": rng.amount(),
        "order_item_id": item_id if charge_type == "cogs" else rng.or_null(item_id),
        "order_id": "O0",
        "product_id": (
            rng.or_null(rng.product()) if charge_type == "refund" else rng.product()
        ),
        "fee_type": rng.one_of(*FEE_TYPES, *FEE_TYPES, "STORAGE_FEE"),
        "quantity": 1,
        "unit_cost": 1,
    }
