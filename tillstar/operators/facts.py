"""Fact builders.

Every fact keeps the grain of its source and inherits the order's keys.
Joins are written so that Spark shuffles each large table on the key it is
joined by, lets the planner broadcast the small catalogue dimensions, and
never sends the NULL customer of anonymous rows through a customer join
(those rows would all hash to one task).  Skewed but real keys, such as a
shared kiosk account or the four store addresses, are looked up by broadcast
and kept out of the shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import date_key, seconds_between
from tillstar.functions.keys import checked_broadcast, spread
from tillstar.operators.dimensions import traffic_columns


def latest_payment_per_order(payment: DataFrame) -> DataFrame:
    """(order_id, method, paid_at) of each order's payment with the highest id."""
    return payment.groupBy("order_id").agg(
        F.max_by("method", "payment_id").alias("method"),
        F.max_by("paid_at", "payment_id").alias("last_paid_at"),
    )


def distinct_orders(sales_order: DataFrame) -> DataFrame:
    """sales_order with exact repeated rows counted once (copies share order_id)."""
    return spread(sales_order, "order_id").dropDuplicates(["order_id"])


HOT_KEY_FRACTION = 0.001


def customer_key_lookup(df: DataFrame, dim_customer: DataFrame, id_col: str = "customer_id",
                        spread_col: str | None = None, hot_fraction: float = HOT_KEY_FRACTION,
                        key_source: DataFrame | None = None) -> DataFrame:
    """Add customer_key (-1 for NULL or unknown ids) without hot join keys.

    Two kinds of rows would pile into single tasks of a shuffled join: rows
    without a customer (NULL keys all hash alike) and rows of a shared account
    such as a store kiosk.  With `spread_col` (a unique row id) both are taken
    out of the shuffle: customers holding at least `hot_fraction` of the rows
    are found by a map-side pre-aggregated count - there
    can be at most 1 / hot_fraction of them, so their keys are broadcast - and
    those rows, like anonymous ones, travel the shuffled join under their own
    row id, which matches no customer.  `key_source` (for example the raw
    table's id column) is what gets counted, so finding hot keys reads one
    column instead of recomputing `df`.
    """
    keys = dim_customer.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_cust"), "customer_key")
    anonymous = F.col(id_col).isNull()
    if spread_col is None:
        keyed = df.withColumn("_routed", anonymous).withColumn(
            "_cust", F.when(anonymous, F.lit(None).cast("bigint")).otherwise(F.col(id_col)))
        joined = keyed.join(keys.withColumn("_routed", F.lit(False)), ["_routed", "_cust"], "left")
        return joined.drop("_routed", "_cust").withColumn(
            "customer_key", F.coalesce(F.col("customer_key"), F.lit(-1)))
    source = (key_source if key_source is not None else df).select(id_col)
    counts = source.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col(id_col).isNotNull() & (F.col("_n") >= total * F.lit(hot_fraction))
                       ).select(F.col(id_col).alias("_cust"))
    # At most 1 / hot_fraction rows by construction, so both lookups broadcast.
    hot_known = keys.join(F.broadcast(hot), "_cust")
    hot_keys = hot.join(F.broadcast(hot_known), "_cust", "left").select(
        F.col("_cust").alias("_hot_id"), F.col("customer_key").alias("_hot_key"),
        F.lit(True).alias("_is_hot"))
    tagged = df.join(F.broadcast(hot_keys), F.col(id_col) == F.col("_hot_id"), "left")
    routed = anonymous | F.coalesce(F.col("_is_hot"), F.lit(False))
    tagged = tagged.withColumn("_routed", routed).withColumn(
        "_cust", F.when(routed, F.col(spread_col)).otherwise(F.col(id_col)))
    joined = spread(tagged, "_routed", "_cust").join(keys.withColumn("_routed", F.lit(False)), ["_routed", "_cust"], "left")
    return joined.withColumn(
        "customer_key", F.coalesce(F.col("_hot_key"), F.col("customer_key"), F.lit(-1))
    ).drop("_routed", "_cust", "_hot_id", "_hot_key", "_is_hot")


def join_addresses(df: DataFrame, key_col: str, row_id: str, postal_address: DataFrame,
                   retail_store: DataFrame, columns, how: str = "left") -> DataFrame:
    """Attach `columns` of the address `key_col` points to, without hot join keys.

    Every store sale points at one of a handful of store addresses, which
    would be the hottest keys of a plain join.  Those addresses are known from
    the store catalogue: they are looked up in a small broadcast table, and
    their rows carry `row_id` (unique) as the key of the shuffled join, which
    therefore only matches customer addresses.  `how` is "left" or "inner".
    """
    columns = list(columns)
    addr = postal_address.select("address_id", *columns)
    at_stores = addr.join(checked_broadcast(retail_store.select("address_id").distinct()),
                          "address_id", "left_semi")
    store_side = at_stores.select(F.col("address_id").alias("_store_addr"),
                                  *[F.col(c).alias(f"_s_{c}") for c in columns],
                                  F.lit(True).alias("_at_store"))
    tagged = df.join(checked_broadcast(store_side), F.col(key_col) == F.col("_store_addr"), "left")
    tagged = tagged.withColumn("_at_store", F.coalesce(F.col("_at_store"), F.lit(False))).withColumn(
        "_addr", F.when(F.col("_at_store"), F.col(row_id)).otherwise(F.col(key_col)))
    other_side = addr.select(F.lit(False).alias("_at_store"), F.col("address_id").alias("_addr"),
                             F.lit(True).alias("_found"),
                             *[F.col(c).alias(f"_a_{c}") for c in columns])
    joined = spread(tagged, "_at_store", "_addr").join(other_side, ["_at_store", "_addr"], "left")
    for c in columns:
        joined = joined.withColumn(c, F.when(F.col("_at_store"), F.col(f"_s_{c}"))
                                   .otherwise(F.col(f"_a_{c}")))
    if how == "inner":
        joined = joined.where(F.col("_at_store") | F.col("_found").isNotNull())
    return joined.drop("_store_addr", "_at_store", "_addr", "_found",
                       *[f"_s_{c}" for c in columns], *[f"_a_{c}" for c in columns])


def order_provinces(orders: DataFrame, postal_address: DataFrame,
                    retail_store: DataFrame | None) -> DataFrame:
    """Add the province_id of each order's shipping address (inner: unknown addresses drop)."""
    if retail_store is None:
        addr = postal_address.select(F.col("address_id").alias("shipping_address_id"),
                                     "province_id")
        return orders.join(addr, "shipping_address_id")
    return join_addresses(orders, "shipping_address_id", "order_id", postal_address, retail_store,
                          ["province_id"], how="inner")


def loaded_orders(sales_order: DataFrame, payment: DataFrame, postal_address: DataFrame,
                  dim_province: DataFrame, dim_channel: DataFrame, dim_order_status: DataFrame,
                  dim_payment_method: DataFrame | None = None,
                  retail_store: DataFrame | None = None) -> DataFrame:
    """Distinct orders that load into the order fact, with their lookup keys.

    Loaded orders have a payment, a known channel, a shipping address whose
    province exists and an exact status code; the rest are left out (the
    row-count reconciliation reveals them).  Without `dim_payment_method`
    the payment only has to exist.
    """
    orders = distinct_orders(sales_order)
    pay = latest_payment_per_order(payment).select("order_id", "method")
    # Channels and statuses are fixed lists and provinces a small catalogue:
    # they are broadcast whatever the planner's size threshold is, so the
    # orders are never shuffled on a key with a handful of values.
    joined = (
        order_provinces(orders.join(pay, "order_id"), postal_address, retail_store)
        .join(checked_broadcast(dim_province.select("province_id", "province_key")), "province_id")
        .join(F.broadcast(dim_channel.select("channel_id", "channel_key")), "channel_id")
        .join(F.broadcast(dim_order_status.select("status", "status_key", "is_sale")), "status")
    )
    if dim_payment_method is not None:
        joined = joined.join(dim_payment_method.select("method", "payment_method_key"), "method")
    return joined


def fact_sales_order(sales_order: DataFrame, payment: DataFrame, postal_address: DataFrame,
                     dim_province: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                     dim_channel: DataFrame, dim_payment_method: DataFrame,
                     dim_order_status: DataFrame, retail_store: DataFrame | None = None) -> DataFrame:
    """One row per loaded order with its dimension keys and amounts."""
    stores = checked_broadcast(
        dim_store.where(F.col("store_id").isNotNull()).select("store_id", "store_key"))
    joined = loaded_orders(sales_order, payment, postal_address, dim_province, dim_channel,
                           dim_order_status, dim_payment_method, retail_store) \
        .join(stores, "store_id", "left")
    keyed = customer_key_lookup(joined, dim_customer, spread_col="order_id",
                                key_source=sales_order)
    return keyed.select(
        "order_id",
        date_key("order_date").alias("date_key"),
        "customer_key",
        "channel_key",
        F.coalesce(F.col("store_key"), F.lit(-1)).alias("store_key"),
        "province_key",
        "payment_method_key",
        "status_key",
        F.col("order_date").alias("order_timestamp"),
        "is_sale",
        "subtotal", "tax_amount", "shipping_fee", "total_amount",
    )


ORDER_KEYS = ("date_key", "customer_key", "channel_key", "store_key", "province_key",
              "status_key", "is_sale")


def fact_sales_item(sales_order_item: DataFrame, fact_order: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """One row per line of a loaded order whose product exists."""
    order_keys = fact_order.select("order_id", *ORDER_KEYS)
    products = checked_broadcast(dim_product.select("product_id", "product_key"))
    return (
        spread(sales_order_item, "order_id").join(order_keys, "order_id")
        .join(products, "product_id")
        .select("order_item_id", "order_id", "date_key", "customer_key", "channel_key",
                "store_key", "province_key", "product_key", "status_key", "is_sale",
                "quantity", "unit_price", "discount_amount", "line_total")
    )


def fact_payment(payment: DataFrame, fact_order: DataFrame,
                 dim_payment_method: DataFrame) -> DataFrame:
    """Every payment of a loaded order, failed attempts included."""
    order_keys = fact_order.select("order_id", "date_key", "channel_key")
    methods = dim_payment_method.select("method", "payment_method_key")
    return (
        spread(payment, "order_id").join(order_keys, "order_id")
        .join(methods, "method")
        .select("payment_id", "order_id", "date_key",
                date_key("paid_at").alias("paid_date_key"),
                "channel_key", "payment_method_key", "status", "amount", "paid_at",
                "transaction_ref")
    )


def fact_shipment(shipment: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Shipments of loaded orders with dispatch and delivery date roles."""
    order_keys = fact_order.select("order_id", "date_key", "channel_key", "store_key",
                                   "province_key")
    return (
        spread(shipment, "order_id").join(order_keys, "order_id")
        .select("shipment_id", "order_id", "date_key",
                date_key("shipped_at").alias("shipped_date_key"),
                date_key("delivered_at").alias("delivered_date_key"),
                "channel_key", "store_key", "province_key", "carrier", "tracking_number",
                "status", "shipped_at", "delivered_at",
                (seconds_between("shipped_at", "delivered_at").cast("double") / 86400.0)
                .alias("delivery_days"))
    )


def fact_web_session(web_session: DataFrame, dim_traffic: DataFrame,
                     dim_customer: DataFrame) -> DataFrame:
    """One row per distinct session with its traffic key and active-user key.

    The traffic key takes the place of the two texts before repeated sessions
    are dropped: rows of numbers and times alone are told apart by hashing,
    rows with text by sorting.
    """
    src, dev = traffic_columns()
    with_pair = web_session.withColumn("_source", src).withColumn("_device", dev)
    traffic = dim_traffic.select(F.col("source").alias("_source"),
                                 F.col("device").alias("_device"), "traffic_key")
    joined = with_pair.join(traffic, ["_source", "_device"]).select(
        "session_id", "customer_id", "started_at", "ended_at", "traffic_key")
    sessions = spread(joined, "session_id").dropDuplicates(["session_id"])
    keyed = customer_key_lookup(sessions, dim_customer, spread_col="session_id",
                                key_source=web_session)
    user_key = F.when(F.col("customer_id").isNotNull(),
                      F.concat(F.lit("C"), F.col("customer_id").cast("string"))) \
        .otherwise(F.concat(F.lit("S"), F.col("session_id").cast("string")))
    return keyed.select(
        "session_id",
        date_key("started_at").alias("date_key"),
        "customer_key",
        "traffic_key",
        user_key.alias("active_user_key"),
        F.col("customer_id").isNotNull().alias("is_logged_in"),
        "started_at", "ended_at",
        seconds_between("started_at", "ended_at").cast("int").alias("duration_seconds"),
    )


def nps_category(score="score"):
    s = F.col(score)
    return F.when(s >= 9, F.lit("PROMOTER")).when(s >= 7, F.lit("PASSIVE")).otherwise(
        F.lit("DETRACTOR"))


def fact_nps(nps_response: DataFrame, dim_channel: DataFrame,
             dim_customer: DataFrame) -> DataFrame:
    """Survey answers of known channels with the score bucketed."""
    joined = nps_response.join(F.broadcast(dim_channel.select("channel_id", "channel_key")),
                               "channel_id")
    keyed = customer_key_lookup(joined, dim_customer, spread_col="nps_id",
                                key_source=nps_response)
    return keyed.select(
        "nps_id",
        date_key("responded_at").alias("date_key"),
        "customer_key", "channel_key", "score",
        nps_category().alias("nps_category"),
        "comment", "responded_at",
    )
