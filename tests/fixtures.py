"""Small hand-built source tables.

`clean_sources` is a made-up retailer that breaks no data-quality rule:
four orders (two online sales, one store sale, one cancelled online order),
their lines, payments, shipments, covering web sessions and survey answers.
Every name, email and reference in it is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dm

from tillstar.sources.reader import Sources
from tillstar.sources.schemas import SOURCE_SCHEMAS

T = dt.datetime


def rows_to_df(spark, table, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])


def clean_rows():
    return {
        "province": [(1, "Valle", "VAL"), (2, "Costa", "COS"), (3, "Llano", "LLA"),
                     (4, "Sierra", "SIE")],
        "retail_store": [(1, "Store One", 1), (2, "Store Two", 2)],
        "product_category": [(1, "Packs", None), (11, "Daypacks", 1), (2, "Kitchen", None),
                             (21, "Stoves", 2)],
        "product": [(100, "SKU-100", "Trail Pack", 11, Dm("6000.00"), "A", T(2023, 1, 1)),
                    (101, "SKU-101", "Camp Stove", 21, Dm("15000.00"), "A", T(2023, 1, 1)),
                    (102, "SKU-102", "Big Stove", 21, Dm("45000.00"), "A", T(2023, 1, 1))],
        "customer_account": [
            (10, "ana@example.com", "Ana", "Sol", None, "A", T(2023, 3, 1, 9, 0, 0)),
            (11, "bruno@example.com", "Bruno", "Mar", "+54 1", "A", T(2023, 4, 1, 9, 0, 0)),
            (12, "carla@example.com", "Carla", "Rio", None, "I", T(2023, 5, 1, 9, 0, 0)),
        ],
        "postal_address": [
            (1, "Store street 1", None, "Puerto", 1, "1000", "AR", T(2020, 1, 1)),
            (2, "Store street 2", None, "Bahia", 2, "2000", "AR", T(2020, 1, 1)),
            (1001, "Home 1", None, "Puerto", 1, "1001", "AR", T(2023, 3, 1, 9, 0, 0)),
            (1002, "Home 2", "Apt 2", "Bahia", 2, "2002", "AR", T(2023, 4, 1, 9, 0, 0)),
        ],
        "sales_order": [
            (1, 10, 1, None, T(2024, 1, 5, 11, 0, 0), 1001, 1001, "FULFILLED", "ARS",
             Dm("12000.00"), Dm("2520.00"), Dm("1200.00"), Dm("15720.00")),
            (2, 11, 2, 2, T(2024, 1, 20, 15, 0, 0), 1002, 2, "FULFILLED", "ARS",
             Dm("30000.00"), Dm("6300.00"), Dm("0.00"), Dm("36300.00")),
            (3, 10, 1, None, T(2024, 2, 2, 12, 0, 0), 1001, 1001, "PAID", "ARS",
             Dm("45000.00"), Dm("9450.00"), Dm("0.00"), Dm("54450.00")),
            (4, 11, 1, None, T(2024, 2, 10, 16, 0, 0), 1002, 1002, "CANCELLED", "ARS",
             Dm("12000.00"), Dm("2520.00"), Dm("1500.00"), Dm("16020.00")),
        ],
        "sales_order_item": [
            (11, 1, 100, 2, Dm("6000.00"), Dm("0.00"), Dm("12000.00")),
            (21, 2, 101, 2, Dm("15000.00"), Dm("0.00"), Dm("30000.00")),
            (31, 3, 102, 1, Dm("45000.00"), Dm("0.00"), Dm("45000.00")),
            (41, 4, 100, 2, Dm("6000.00"), Dm("0.00"), Dm("12000.00")),
        ],
        "payment": [
            (1, 1, "CARD", "PAID", Dm("15720.00"), T(2024, 1, 5, 11, 1, 0), "TX1"),
            (2, 2, "CASH", "PAID", Dm("36300.00"), T(2024, 1, 20, 15, 5, 0), None),
            (3, 3, "GATEWAY", "PAID", Dm("54450.00"), T(2024, 2, 2, 12, 2, 0), "TX3"),
            (4, 4, "CARD", "FAILED", Dm("16020.00"), None, None),
        ],
        "shipment": [
            (1, 1, "Ruta", "TR1", "DELIVERED", T(2024, 1, 6, 9, 0, 0), T(2024, 1, 8, 18, 0, 0)),
            (3, 3, "Ruta", "TR3", "SHIPPED", T(2024, 2, 3, 9, 0, 0), None),
        ],
        "web_session": [
            (100, 10, T(2024, 1, 5, 10, 50, 0), T(2024, 1, 5, 11, 5, 0), "ads", "mobile"),
            (101, 10, T(2024, 2, 2, 11, 55, 0), T(2024, 2, 2, 12, 0, 0), "direct", "desktop"),
            (102, 11, T(2024, 2, 10, 15, 50, 0), None, "organic", None),
            (103, None, T(2024, 2, 11, 8, 0, 0), T(2024, 2, 11, 8, 3, 0), None, "tablet"),
        ],
        "nps_response": [
            (1, 10, 1, 10, "Great", T(2024, 1, 15, 10, 0, 0)),
            (2, 11, 2, 9, "Muy bien, gracias", T(2024, 1, 21, 10, 0, 0)),
            (3, None, 1, 8, None, T(2024, 1, 25, 10, 0, 0)),
            (4, None, 2, 7, "ok", T(2024, 2, 3, 10, 0, 0)),
            (5, None, 1, 6, "slow", T(2024, 2, 12, 10, 0, 0)),
        ],
    }


def make_sources(spark, rows=None, **changes) -> Sources:
    """Sources from `clean_rows()`, with whole tables replaced by `changes`."""
    data = dict(rows or clean_rows())
    data.update(changes)
    return Sources(**{t: rows_to_df(spark, t, r) for t, r in data.items()})
