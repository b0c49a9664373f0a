"""Declared schemas of the source extracts and of the star.

Sources are bound by column name to these types; nothing is inferred.  Each
source's first column is its key.  Money is DECIMAL(12,2), timestamps are
local wall-clock TIMESTAMP_NTZ, ids are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
SH = T.ShortType()
DATE = T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "province": _schema(("province_id", L, False), ("name", S, False), ("code", S, False)),
    "retail_store": _schema(("store_id", L, False), ("name", S, False), ("address_id", L, False)),
    "product_category": _schema(
        ("category_id", L, False), ("name", S, False), ("parent_id", L, True)
    ),
    "product": _schema(
        ("product_id", L, False), ("sku", S, False), ("name", S, False),
        ("category_id", L, False), ("list_price", MONEY, False), ("status", S, False),
        ("created_at", TS, False),
    ),
    "customer_account": _schema(
        ("customer_id", L, False), ("email", S, False), ("first_name", S, True),
        ("last_name", S, True), ("phone", S, True), ("status", S, False),
        ("created_at", TS, False),
    ),
    "postal_address": _schema(
        ("address_id", L, False), ("line1", S, False), ("line2", S, True), ("city", S, False),
        ("province_id", L, False), ("postal_code", S, False), ("country_code", S, False),
        ("created_at", TS, False),
    ),
    "sales_order": _schema(
        ("order_id", L, False), ("customer_id", L, False), ("channel_id", L, False),
        ("store_id", L, True), ("order_date", TS, False), ("billing_address_id", L, True),
        ("shipping_address_id", L, False), ("status", S, False), ("currency_code", S, False),
        ("subtotal", MONEY, False), ("tax_amount", MONEY, False),
        ("shipping_fee", MONEY, False), ("total_amount", MONEY, False),
    ),
    "sales_order_item": _schema(
        ("order_item_id", L, False), ("order_id", L, False), ("product_id", L, False),
        ("quantity", I, False), ("unit_price", MONEY, False),
        ("discount_amount", MONEY, False), ("line_total", MONEY, False),
    ),
    "payment": _schema(
        ("payment_id", L, False), ("order_id", L, False), ("method", S, False),
        ("status", S, False), ("amount", MONEY, False), ("paid_at", TS, True),
        ("transaction_ref", S, True),
    ),
    "shipment": _schema(
        ("shipment_id", L, False), ("order_id", L, False), ("carrier", S, False),
        ("tracking_number", S, True), ("status", S, False), ("shipped_at", TS, True),
        ("delivered_at", TS, True),
    ),
    "web_session": _schema(
        ("session_id", L, False), ("customer_id", L, True), ("started_at", TS, False),
        ("ended_at", TS, True), ("source", S, True), ("device", S, True),
    ),
    "nps_response": _schema(
        ("nps_id", L, False), ("customer_id", L, True), ("channel_id", L, False),
        ("score", SH, False), ("comment", S, True), ("responded_at", TS, False),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Star tables.  Nullable flags follow the warehouse DDL: a column marked
# not-nullable is checked before a table is published.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": _schema(
        ("product_key", I, False), ("product_id", L, False), ("sku", S, False),
        ("name", S, False), ("category", S, True), ("family", S, True),
        ("list_price", MONEY, True),
    ),
    "dim_date": _schema(
        ("date_key", I, False), ("full_date", DATE, False), ("year", SH, False),
        ("quarter", SH, False), ("month", SH, False), ("month_name", S, False),
        ("year_month", S, False), ("week_of_year", SH, False), ("day", SH, False),
        ("day_of_week", SH, False), ("day_name", S, False), ("is_weekend", B, False),
    ),
    "dim_channel": _schema(
        ("channel_key", I, False), ("channel_id", L, False), ("code", S, False), ("name", S, False)
    ),
    "dim_province": _schema(
        ("province_key", I, False), ("province_id", L, False), ("name", S, False),
        ("code", S, True),
    ),
    "dim_customer": _schema(
        ("customer_key", I, False), ("customer_id", L, True), ("email", S, True),
        ("first_name", S, True), ("last_name", S, True), ("full_name", S, False),
        ("phone", S, True), ("status", S, False), ("status_name", S, False),
        ("created_at", TS, True),
    ),
    "dim_store": _schema(
        ("store_key", I, False), ("store_id", L, True), ("name", S, False), ("city", S, True),
        ("province_name", S, True),
    ),
    "dim_payment_method": _schema(
        ("payment_method_key", I, False), ("method", S, False), ("method_name", S, False)
    ),
    "dim_order_status": _schema(
        ("status_key", I, False), ("status", S, False), ("description", S, False),
        ("is_sale", B, False),
    ),
    "dim_traffic": _schema(
        ("traffic_key", I, False), ("source", S, False), ("source_name", S, False),
        ("device", S, False),
    ),
    "fact_sales_order": _schema(
        ("order_id", L, False), ("date_key", I, False), ("customer_key", I, False),
        ("channel_key", I, False), ("store_key", I, False), ("province_key", I, False),
        ("payment_method_key", I, False), ("status_key", I, False),
        ("order_timestamp", TS, False), ("is_sale", B, False), ("subtotal", MONEY, False),
        ("tax_amount", MONEY, False), ("shipping_fee", MONEY, False),
        ("total_amount", MONEY, False),
    ),
    "fact_sales_item": _schema(
        ("order_item_id", L, False), ("order_id", L, False), ("date_key", I, False),
        ("customer_key", I, False), ("channel_key", I, False), ("store_key", I, False),
        ("province_key", I, False), ("product_key", I, False), ("status_key", I, False),
        ("is_sale", B, False), ("quantity", I, False), ("unit_price", MONEY, False),
        ("discount_amount", MONEY, False), ("line_total", MONEY, False),
    ),
    "fact_payment": _schema(
        ("payment_id", L, False), ("order_id", L, False), ("date_key", I, False),
        ("paid_date_key", I, True), ("channel_key", I, False),
        ("payment_method_key", I, False), ("status", S, False), ("amount", MONEY, False),
        ("paid_at", TS, True), ("transaction_ref", S, True),
    ),
    "fact_shipment": _schema(
        ("shipment_id", L, False), ("order_id", L, False), ("date_key", I, False),
        ("shipped_date_key", I, True), ("delivered_date_key", I, True),
        ("channel_key", I, False), ("store_key", I, False), ("province_key", I, False),
        ("carrier", S, True), ("tracking_number", S, True), ("status", S, False),
        ("shipped_at", TS, True), ("delivered_at", TS, True), ("delivery_days", D, True),
    ),
    "fact_web_session": _schema(
        ("session_id", L, False), ("date_key", I, False), ("customer_key", I, False),
        ("traffic_key", I, False), ("active_user_key", S, False), ("is_logged_in", B, False),
        ("started_at", TS, False), ("ended_at", TS, True), ("duration_seconds", I, True),
    ),
    "fact_nps": _schema(
        ("nps_id", L, False), ("date_key", I, False), ("customer_key", I, False),
        ("channel_key", I, False), ("score", SH, False), ("nps_category", S, False),
        ("comment", S, True), ("responded_at", TS, False),
    ),
}

DIMENSIONS = tuple(n for n in STAR_SCHEMAS if n.startswith("dim_"))
FACTS = tuple(n for n in STAR_SCHEMAS if n.startswith("fact_"))

# Foreign keys of the star: (table, column, dimension, dimension key).
STAR_REFERENCES = (
    ("fact_sales_order", "date_key", "dim_date", "date_key"),
    ("fact_sales_order", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales_order", "channel_key", "dim_channel", "channel_key"),
    ("fact_sales_order", "store_key", "dim_store", "store_key"),
    ("fact_sales_order", "province_key", "dim_province", "province_key"),
    ("fact_sales_order", "payment_method_key", "dim_payment_method", "payment_method_key"),
    ("fact_sales_order", "status_key", "dim_order_status", "status_key"),
    ("fact_sales_item", "date_key", "dim_date", "date_key"),
    ("fact_sales_item", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales_item", "channel_key", "dim_channel", "channel_key"),
    ("fact_sales_item", "store_key", "dim_store", "store_key"),
    ("fact_sales_item", "province_key", "dim_province", "province_key"),
    ("fact_sales_item", "product_key", "dim_product", "product_key"),
    ("fact_sales_item", "status_key", "dim_order_status", "status_key"),
    ("fact_payment", "date_key", "dim_date", "date_key"),
    ("fact_payment", "paid_date_key", "dim_date", "date_key"),
    ("fact_payment", "channel_key", "dim_channel", "channel_key"),
    ("fact_payment", "payment_method_key", "dim_payment_method", "payment_method_key"),
    ("fact_shipment", "date_key", "dim_date", "date_key"),
    ("fact_shipment", "shipped_date_key", "dim_date", "date_key"),
    ("fact_shipment", "delivered_date_key", "dim_date", "date_key"),
    ("fact_shipment", "channel_key", "dim_channel", "channel_key"),
    ("fact_shipment", "store_key", "dim_store", "store_key"),
    ("fact_shipment", "province_key", "dim_province", "province_key"),
    ("fact_web_session", "date_key", "dim_date", "date_key"),
    ("fact_web_session", "customer_key", "dim_customer", "customer_key"),
    ("fact_web_session", "traffic_key", "dim_traffic", "traffic_key"),
    ("fact_nps", "date_key", "dim_date", "date_key"),
    ("fact_nps", "customer_key", "dim_customer", "customer_key"),
    ("fact_nps", "channel_key", "dim_channel", "channel_key"),
)

# Marts, filter lists and cubes, as written by the warehouse build.
OUTPUT_DDL = {
    "mart_sales_daily": "date date, month string, channel string, province string, "
                        "orders bigint, sales double",
    "mart_sales_province": "month string, channel string, province string, province_code string, "
                           "orders bigint, sales double",
    "mart_ticket_monthly": "month string, channel string, province string, orders bigint, "
                           "sales double, avg_ticket double",
    "mart_active_users_daily": "period date, source string, active_users bigint, sessions bigint",
    "mart_active_users_monthly": "period string, source string, active_users bigint, "
                                 "sessions bigint",
    "mart_nps_daily": "period date, channel string, responses bigint, promoters bigint, "
                      "passives bigint, detractors bigint, nps double",
    "mart_nps_monthly": "period string, channel string, responses bigint, promoters bigint, "
                        "passives bigint, detractors bigint, nps double",
    "mart_product_rank_monthly": "month string, channel string, province string, product string, "
                                 "category string, units bigint, item_sales double, "
                                 "month_rank int",
    "dashboard_filter_lists": "filter string, member string",
    "cube_sales": "month string, channel string, province string, orders bigint, sales double, "
                  "net_sales double, tax double, shipping double, avg_ticket double",
    "cube_nps": "month string, channel string, responses bigint, promoters bigint, "
                "passives bigint, detractors bigint, nps double",
    "cube_active_users": "month string, source string, active_users bigint, sessions bigint",
    "cube_product_rank": "month string, channel string, province string, product string, "
                         "category string, units bigint, item_sales double, rank int",
}

MARTS = tuple(n for n in OUTPUT_DDL if n.startswith("mart_"))
CUBES = tuple(n for n in OUTPUT_DDL if n.startswith("cube_"))
WAREHOUSE_TABLES = DIMENSIONS + FACTS + MARTS + ("dashboard_filter_lists",) + CUBES


def warehouse_schema(table: str) -> T.StructType:
    if table in STAR_SCHEMAS:
        return STAR_SCHEMAS[table]
    return T.StructType.fromDDL(OUTPUT_DDL[table])
