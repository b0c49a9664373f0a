"""Dimension builders.

Catalogue dimensions (channel, status, province, store, product) are small
and fixed in size; they are numbered with a single ordered window.  The
customer dimension grows with the business and is numbered in parallel
(`dense_key`).  Dimensions derived from large tables (payment methods,
traffic pairs) first reduce to distinct values, which Spark aggregates
map-side before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import (
    CHANNELS, CUSTOMER_STATUS_NAMES, ORDER_STATUSES, PAYMENT_METHOD_LABELS,
    TRAFFIC_SOURCE_LABELS,
)
from tillstar.functions.columns import constant_table, date_key, map_label, year_month
from tillstar.functions.keys import checked_broadcast, dense_key, small_dense_key
from tillstar.sources.schemas import STAR_SCHEMAS

UNKNOWN = "unknown"


def dim_date(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per day in [start, end_exclusive) with calendar attributes.

    `week_of_year` is the ISO week while `year` is the calendar year, so
    2024-12-30 is year 2024, week 1.  Names are full English names.
    """
    last = end_exclusive - dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    ) if last >= start else spark.range(0).select(F.current_date().alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        year_month(d).alias("year_month"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_channel(spark: SparkSession) -> DataFrame:
    """The two sales channels, keyed in channel_id order."""
    rows = [(i + 1, cid, code, name) for i, (cid, code, name) in enumerate(sorted(CHANNELS))]
    return constant_table(spark, rows, STAR_SCHEMAS["dim_channel"])


def dim_order_status(spark: SparkSession) -> DataFrame:
    """The five order statuses and whether each counts as a sale."""
    return constant_table(spark, list(ORDER_STATUSES), STAR_SCHEMAS["dim_order_status"])


def dim_province(province: DataFrame) -> DataFrame:
    keyed = small_dense_key(province, "province_id", "province_key")
    return keyed.select("province_key", "province_id", "name", "code")


def dim_product(product: DataFrame, category: DataFrame) -> DataFrame:
    """Products with category and family (the category's parent) flattened."""
    cat = category.select(F.col("category_id"), F.col("name").alias("category"),
                          F.col("parent_id"))
    fam = category.select(F.col("category_id").alias("parent_id"), F.col("name").alias("family"))
    flat = (
        product.select("product_id", "sku", "name", "category_id", "list_price")
        .join(checked_broadcast(cat), "category_id", "left")
        .join(checked_broadcast(fam), "parent_id", "left")
    )
    keyed = small_dense_key(flat, "product_id", "product_key")
    return keyed.select("product_key", "product_id", "sku", "name", "category", "family",
                        "list_price")


def dim_customer(spark: SparkSession, customer: DataFrame) -> DataFrame:
    """Customers numbered 1..n by customer_id, plus the unknown member -1."""
    status = F.col("status")
    status_name = map_label(status, CUSTOMER_STATUS_NAMES, default="Unknown")
    base = customer.select(
        "customer_id", "email", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "phone", "status", status_name.alias("status_name"), "created_at",
    )
    keyed = dense_key(base, "customer_id", "customer_key")
    schema = STAR_SCHEMAS["dim_customer"]
    unknown = constant_table(spark, 
        [(-1, None, None, None, None, "Unknown", None, "N/A", "Unknown / anonymous", None)],
        schema,
    )
    return keyed.select(*[f.name for f in schema.fields]).unionByName(unknown)


def dim_store(spark: SparkSession, store: DataFrame, address: DataFrame,
              province: DataFrame) -> DataFrame:
    """Stores with their city and province name, plus the online member -1."""
    addr = address.select(F.col("address_id"), F.col("city"), F.col("province_id"))
    prov = province.select(F.col("province_id"), F.col("name").alias("province_name"))
    store_addr = addr.join(checked_broadcast(store.select("address_id").distinct()), "address_id",
                           "left_semi")
    flat = (
        store.select("store_id", "name", "address_id")
        .join(checked_broadcast(store_addr), "address_id", "left")
        .join(checked_broadcast(prov), "province_id", "left")
    )
    keyed = small_dense_key(flat, "store_id", "store_key")
    schema = STAR_SCHEMAS["dim_store"]
    online = constant_table(spark, [(-1, None, "Online (no store)", None, None)], schema)
    return keyed.select("store_key", "store_id", "name", "city", "province_name").unionByName(online)


def dim_payment_method(payment: DataFrame) -> DataFrame:
    """Distinct payment methods in binary order with display labels."""
    methods = payment.select("method").distinct()
    keyed = small_dense_key(methods, "method", "payment_method_key")
    return keyed.select(
        "payment_method_key", "method",
        map_label(F.col("method"), PAYMENT_METHOD_LABELS).alias("method_name"),
    )


def traffic_columns(source="source", device="device"):
    """(source, device) with NULL replaced by 'unknown', as used for lookups."""
    return (F.coalesce(F.col(source), F.lit(UNKNOWN)).alias("source"),
            F.coalesce(F.col(device), F.lit(UNKNOWN)).alias("device"))


def dim_traffic(web_session: DataFrame) -> DataFrame:
    """Observed (source, device) pairs, NULL as 'unknown', with a source label."""
    pairs = web_session.select(*traffic_columns()).distinct()
    keyed = small_dense_key(pairs, ["source", "device"], "traffic_key")
    return keyed.select(
        "traffic_key", "source",
        map_label(F.col("source"), TRAFFIC_SOURCE_LABELS).alias("source_name"),
        "device",
    )


