"""Business parameters of the warehouse.

The retailer's rules (reporting period, extract time, tax rate, shipping
tariffs, holidays, campaigns, labels) are values here rather than literals
buried in queries, so a different period or tariff table is one argument away.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Channel rows: (channel_id, code, display name).
CHANNELS = (
    (1, "ONLINE", "Online shop"),
    (2, "OFFLINE", "Physical stores"),
)

# Order status rows: (status_key, status, description, is_sale).
ORDER_STATUSES = (
    (1, "CREATED", "Created, not yet paid", False),
    (2, "PAID", "Paid, not yet delivered", True),
    (3, "FULFILLED", "Delivered or bought in store", True),
    (4, "CANCELLED", "Cancelled", False),
    (5, "REFUNDED", "Delivered, then refunded", False),
)

# Display labels of payment methods; any other method is its own label.
PAYMENT_METHOD_LABELS = {
    "CARD": "Card",
    "CASH": "Cash",
    "TRANSFER": "Bank transfer",
    "GATEWAY": "Payment gateway",
}

# Display labels of traffic sources; any other source is its own label.
TRAFFIC_SOURCE_LABELS = {
    "ads": "Social ads",
    "direct": "Direct / newsletter",
    "referral": "Referral",
    "organic": "Search (organic)",
}

# Customer status codes and their names; any other code is 'Unknown'.
CUSTOMER_STATUS_NAMES = {"A": "Active", "I": "Deactivated"}

# Shipping tariff per province_id, in pesos.
SHIPPING_TARIFFS = {
    1: Decimal("1200.00"),
    2: Decimal("1500.00"),
    3: Decimal("1500.00"),
    4: Decimal("1800.00"),
}

# Fixed holidays as (month, day): New Year, Labour Day, Christmas.
HOLIDAYS = ((1, 1), (5, 1), (12, 25))

# Campaign windows: (name, first day, last day, discount, free shipping).
CAMPAIGNS = (
    ("hot_sale", dt.date(2024, 5, 13), dt.date(2024, 5, 15), 0.20, True),
    ("hot_sale", dt.date(2025, 5, 12), dt.date(2025, 5, 14), 0.20, True),
    ("cyber", dt.date(2024, 11, 4), dt.date(2024, 11, 6), 0.15, True),
    ("black_friday", dt.date(2024, 11, 29), dt.date(2024, 12, 1), 0.15, False),
)

# Gift seasons: (name, month of the holiday, days in the window ending on the
# third Sunday of that month).
GIFT_WINDOWS = (
    ("fathers_day", 6, 10),
    ("childrens_day", 8, 7),
    ("mothers_day", 10, 10),
)

# The nine valid (order, payment, shipment) status triples; None = no shipment.
VALID_STATUS_TRIPLES = (
    ("CREATED", "PENDING", None),
    ("CANCELLED", "FAILED", None),
    ("CANCELLED", "REFUNDED", "CANCELLED"),
    ("PAID", "PAID", "READY"),
    ("PAID", "PAID", "SHIPPED"),
    ("FULFILLED", "PAID", "DELIVERED"),
    ("FULFILLED", "PAID", None),
    ("REFUNDED", "REFUNDED", "DELIVERED"),
    ("REFUNDED", "REFUNDED", None),
)

# Allowed values of coded source columns: (table, column, values).
SOURCE_DOMAINS = (
    ("customer_account", "status", ("A", "I")),
    ("product", "status", ("A", "I")),
    ("sales_order", "status", ("CREATED", "PAID", "FULFILLED", "CANCELLED", "REFUNDED")),
    ("sales_order", "currency_code", ("ARS",)),
    ("postal_address", "country_code", ("AR",)),
    ("payment", "method", ("CASH", "CARD", "TRANSFER", "GATEWAY")),
    ("payment", "status", ("PENDING", "PAID", "FAILED", "REFUNDED")),
    ("shipment", "status", ("READY", "SHIPPED", "DELIVERED", "CANCELLED")),
)

# Payment methods allowed per channel_id.
METHODS_BY_CHANNEL = {1: ("CARD", "GATEWAY"), 2: ("CASH", "CARD", "TRANSFER")}


@dataclass(frozen=True)
class Params:
    """Run parameters shared by every job."""

    period_start: dt.date = dt.date(2024, 1, 1)
    period_end: dt.date = dt.date(2025, 10, 1)  # exclusive
    snapshot: dt.datetime = dt.datetime(2025, 9, 30, 23, 59, 59)
    total_label: str = "ALL"
    tax_rate: Decimal = Decimal("0.21")
    free_shipping_from: Decimal = Decimal("45000.00")
    money_tolerance: Decimal = Decimal("0.01")
    store_payment_delay_seconds: int = 300
    store_open_hour: int = 10
    store_last_hour: int = 20
    inactive_lookback_days: int = 90
    dormant_after_days: int = 120
    never_ordered_after_days: int = 180
    customer_address_min_id: int = 1000
    sale_statuses: tuple = ("PAID", "FULFILLED")
    tariffs: dict = field(default_factory=lambda: dict(SHIPPING_TARIFFS))
    holidays: tuple = HOLIDAYS
    campaigns: tuple = CAMPAIGNS
    gift_windows: tuple = GIFT_WINDOWS

    @property
    def period_start_key(self) -> int:
        return int(self.period_start.strftime("%Y%m%d"))

    @property
    def period_last_day(self) -> dt.date:
        return self.period_end - dt.timedelta(days=1)

    @property
    def period_end_key(self) -> int:
        return int(self.period_last_day.strftime("%Y%m%d"))


DEFAULT = Params()
