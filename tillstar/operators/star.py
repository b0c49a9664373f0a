"""The star schema as a lazily built set of DataFrames.

`Star` builds each dimension and fact on first use and keeps the DataFrame,
so one job can use several tables without repeating their plans.  Nothing
runs until an action, except the dense customer numbering (which is
checkpointed), the size checks that decide whether a derived dimension
may be broadcast, and the count of web sessions that sets their partitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT, PAYMENT_METHOD_LABELS, TRAFFIC_SOURCE_LABELS, Params
from tillstar.functions.columns import date_key, map_label
from tillstar.functions.keys import checked_broadcast, forget_sizes, spread
from tillstar.operators import dimensions as dims
from tillstar.operators import facts
from tillstar.sources.reader import Sources, read_sources


class Star:
    def __init__(self, spark: SparkSession, sources: Sources | None, params: Params = DEFAULT,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.src = sources
        self.params = params
        forget_sizes()
        # Prebuilt star tables (for example read back from a published
        # warehouse) take the place of building them from the sources.
        for name, df in (tables or {}).items():
            self.__dict__[name] = df

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, params: Params = DEFAULT,
                 fmt: str = "parquet") -> "Star":
        return cls(spark, read_sources(spark, source_dir, fmt), params)

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.params.period_start, self.params.period_end)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dims.dim_channel(self.spark)

    @cached_property
    def dim_order_status(self) -> DataFrame:
        return dims.dim_order_status(self.spark)

    @cached_property
    def dim_province(self) -> DataFrame:
        return dims.dim_province(self.src.province)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.src.product, self.src.product_category)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.spark, self.src.customer_account)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.spark, self.src.retail_store, self.src.postal_address,
                              self.src.province)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return dims.dim_payment_method(self.src.payment)

    @cached_property
    def dim_traffic(self) -> DataFrame:
        return dims.dim_traffic(self.src.web_session)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def channel_names(self) -> DataFrame:
        """channel_key -> channel name and code; a fixed two-row list, broadcast."""
        return F.broadcast(self.dim_channel.select(
            "channel_key", F.col("name").alias("channel"), F.col("code").alias("channel_code")))

    @cached_property
    def province_names(self) -> DataFrame:
        """province_key -> province name and code; a small catalogue, broadcast after a count."""
        return checked_broadcast(self.dim_province.select(
            "province_key", F.col("name").alias("province"), F.col("code").alias("province_code")))

    @cached_property
    def product_names(self) -> DataFrame:
        """product_key -> product name and category; broadcast after a count."""
        return checked_broadcast(self.dim_product.select(
            "product_key", F.col("name").alias("product"), "category"))

    # ---- facts ------------------------------------------------------------
    @cached_property
    def fact_sales_order(self) -> DataFrame:
        return facts.fact_sales_order(
            self.src.sales_order, self.src.payment, self.src.postal_address,
            self.dim_province, self.dim_customer, self.dim_store, self.dim_channel,
            checked_broadcast(self.dim_payment_method), self.dim_order_status,
            self.src.retail_store,
        )

    @cached_property
    def fact_sales_item(self) -> DataFrame:
        return facts.fact_sales_item(self.src.sales_order_item, self.fact_sales_order,
                                     self.dim_product)

    @cached_property
    def fact_payment(self) -> DataFrame:
        return facts.fact_payment(self.src.payment, self.fact_sales_order,
                                  checked_broadcast(self.dim_payment_method))

    @cached_property
    def fact_shipment(self) -> DataFrame:
        return facts.fact_shipment(self.src.shipment, self.fact_sales_order)

    @cached_property
    def fact_web_session(self) -> DataFrame:
        return facts.fact_web_session(self.src.web_session, checked_broadcast(self.dim_traffic),
                                      self.dim_customer)

    @cached_property
    def fact_nps(self) -> DataFrame:
        return facts.fact_nps(self.src.nps_response, self.dim_channel, self.dim_customer)

    # ---- shared views -----------------------------------------------------
    def in_calendar(self, date_key_col: str = "date_key"):
        """Predicate: the date key lies inside the reporting calendar."""
        p = self.params
        return F.col(date_key_col).between(p.period_start_key, p.period_end_key)

    def in_period(self, ts_col: str):
        """Predicate on a timestamp equal to `in_calendar` on its date key.

        Written on the raw timestamp so Parquet can skip row groups with it.
        """
        p = self.params
        start = F.lit(p.period_start.isoformat() + " 00:00:00").cast("timestamp_ntz")
        end = F.lit(p.period_end.isoformat() + " 00:00:00").cast("timestamp_ntz")
        return (F.col(ts_col) >= start) & (F.col(ts_col) < end)

    def month_of(self, date_key_col: str = "date_key"):
        """year_month ('yyyy-MM') of a yyyyMMdd key, without a calendar join."""
        k = F.lpad(F.col(date_key_col).cast("string"), 8, "0")
        return F.concat(F.substring(k, 1, 4), F.lit("-"), F.substring(k, 5, 2))

    def date_of(self, date_key_col: str = "date_key"):
        k = F.col(date_key_col)
        return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                           (k % 100).cast("int"))

    # ---- report views -------------------------------------------------------
    # Reports need the order, line, session and answer grains with their
    # channel, province, status and traffic attributes, but not the customer
    # or store keys.  Building them without those lookups avoids the
    # customer numbering and its checkpoint.  When the facts are already
    # built (read back from a warehouse), the views come from the facts.
    def _prebuilt(self, name: str) -> bool:
        return name in self.__dict__

    @cached_property
    def loaded_orders(self) -> DataFrame:
        """Loaded orders with the columns of their source, customer_id included."""
        return facts.loaded_orders(self.src.sales_order, self.src.payment, self.src.postal_address,
                                   self.dim_province, self.dim_channel, self.dim_order_status,
                                   retail_store=self.src.retail_store)

    @cached_property
    def order_view(self) -> DataFrame:
        """Loaded orders: order_id, date_key, channel/province/status keys, method, amounts."""
        if self._prebuilt("fact_sales_order") or self.src is None:
            pm = self.dim_payment_method.select("payment_method_key", "method")
            stores = self.dim_store.select("store_key", "store_id")
            return (self.fact_sales_order.join(checked_broadcast(pm), "payment_method_key")
                    .join(checked_broadcast(stores), "store_key"))
        return self.loaded_orders.select(
            "order_id", date_key("order_date").alias("date_key"), "channel_key",
            "province_key", "status_key", "method", "store_id",
            F.col("order_date").alias("order_timestamp"),
            "is_sale", "subtotal", "tax_amount", "shipping_fee", "total_amount")

    @cached_property
    def item_view(self) -> DataFrame:
        """Lines of loaded orders whose product exists, with the order's attributes."""
        if self._prebuilt("fact_sales_item") or self.src is None:
            return self.fact_sales_item
        order_keys = self.order_view.select("order_id", "date_key", "channel_key",
                                            "province_key", "status_key", "is_sale")
        products = checked_broadcast(self.dim_product.select("product_id", "product_key"))
        return (self.src.sales_order_item.join(order_keys, "order_id").join(products, "product_id")
                .select("order_item_id", "order_id", "date_key", "channel_key", "province_key",
                        "product_key", "status_key", "is_sale", "quantity", "line_total"))

    @cached_property
    def session_rows(self) -> int:
        """Rows of web sessions, repeated ones included; Parquet files tell it without their columns being read."""
        return (self.fact_web_session if self.src is None else self.src.web_session).count()

    @cached_property
    def session_view(self) -> DataFrame:
        """Distinct sessions with active-user key, login flag and traffic labels."""
        if self._prebuilt("fact_web_session") or self.src is None:
            tr = self.dim_traffic.select("traffic_key", F.col("source_name").alias("source"),
                                         "device")
            return self.fact_web_session.join(checked_broadcast(tr), "traffic_key")
        s = spread(self.src.web_session, "session_id", rows=self.session_rows).dropDuplicates(["session_id"])
        src_col, dev_col = dims.traffic_columns()
        user_key = F.when(F.col("customer_id").isNotNull(),
                          F.concat(F.lit("C"), F.col("customer_id").cast("string"))) \
            .otherwise(F.concat(F.lit("S"), F.col("session_id").cast("string")))
        return s.select(
            "session_id", date_key("started_at").alias("date_key"),
            user_key.alias("active_user_key"),
            F.col("customer_id").isNotNull().alias("is_logged_in"), "started_at",
            map_label(src_col, TRAFFIC_SOURCE_LABELS).alias("source"), dev_col.alias("device"))

    @cached_property
    def answer_view(self) -> DataFrame:
        """Survey answers of known channels with their category."""
        if self._prebuilt("fact_nps") or self.src is None:
            return self.fact_nps
        return self.src.nps_response.join(
            F.broadcast(self.dim_channel.select("channel_id", "channel_key")),
            "channel_id").select(
            "nps_id", date_key("responded_at").alias("date_key"), "channel_key", "score",
            facts.nps_category().alias("nps_category"), "responded_at")

    @cached_property
    def shipment_view(self) -> DataFrame:
        """Shipments of loaded orders with the order's channel, province and date keys."""
        if self._prebuilt("fact_shipment") or self.src is None:
            return self.fact_shipment
        order_keys = self.order_view.select("order_id", "date_key", "channel_key", "province_key")
        return self.src.shipment.join(order_keys, "order_id").select(
            "shipment_id", "order_id", "date_key",
            date_key("delivered_at").alias("delivered_date_key"), "channel_key", "province_key",
            "status", "shipped_at", "delivered_at")

    @cached_property
    def payment_view(self) -> DataFrame:
        """Payments of loaded orders."""
        if self._prebuilt("fact_payment") or self.src is None:
            return self.fact_payment
        return self.src.payment.join(self.order_view.select("order_id"), "order_id", "left_semi")

    @cached_property
    def sale_orders(self) -> DataFrame:
        """Sale orders (status counts as a sale) with channel and province names."""
        return self.named_orders.where(F.col("is_sale"))

    @cached_property
    def named_orders(self) -> DataFrame:
        """All loaded orders with channel, province and payment method names."""
        return (self.order_view.join(self.channel_names, "channel_key")
                .join(self.province_names, "province_key")
                .withColumn("method_name", map_label(F.col("method"), PAYMENT_METHOD_LABELS)))

    @cached_property
    def calendar_sale_orders(self) -> DataFrame:
        """Sale orders dated inside the calendar, with month and date columns."""
        return (self.sale_orders.where(self.in_period("order_timestamp"))
                .withColumn("month", self.month_of())
                .withColumn("date", self.date_of()))

    @cached_property
    def calendar_sessions(self) -> DataFrame:
        """Web sessions inside the calendar with month, date and source label."""
        return (self.session_view.where(self.in_period("started_at"))
                .withColumn("month", self.month_of())
                .withColumn("date", self.date_of()))

    @cached_property
    def calendar_nps(self) -> DataFrame:
        """Survey answers inside the calendar with month, date and channel name."""
        ch = self.channel_names.drop("channel_code")
        return (self.answer_view.where(self.in_period("responded_at")).join(ch, "channel_key")
                .withColumn("month", self.month_of())
                .withColumn("date", self.date_of()))

    @cached_property
    def calendar_sale_items(self) -> DataFrame:
        """Sale lines inside the calendar with month, channel, province, product names."""
        ch = self.channel_names.drop("channel_code")
        pr = self.province_names.drop("province_code")
        return (self.item_view.where(F.col("is_sale") & self.in_calendar())
                .join(ch, "channel_key").join(pr, "province_key").join(self.product_names, "product_key")
                .withColumn("month", self.month_of()))
