"""Data-quality rules over the source extracts.

Every rule yields the distinct keys that break it, as `(rule, offending_key)`
rows; a passing rule yields none.  Rules that look at one row at a time are
declared as `RowRule`s and evaluated together: all row rules of a table run
in a single scan that emits an array of (rule, key) hits and explodes it.
Rules that need other tables are small join plans (anti joins for
references, aggregates for uniqueness, an interval sweep for sessions).

`validation_report` gathers every rule into one row per rule with its count
and the five smallest offending keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import (
    CHANNELS, METHODS_BY_CHANNEL, SOURCE_DOMAINS, VALID_STATUS_TRIPLES, Params,
)
from tillstar.functions.columns import any_of, constant_table, seconds_between, union_all
from tillstar.functions.keys import checked_broadcast, ensure_checkpoint_dir, spread
from tillstar.operators.facts import distinct_orders, join_addresses
from tillstar.sources.reader import Sources
from tillstar.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

CHANNEL_IDS = tuple(c[0] for c in CHANNELS)

# References between sources: (table, column, referenced table, its key).
# A referenced table of None means the fixed channel ids.
FOREIGN_KEYS = (
    ("postal_address", "province_id", "province", "province_id"),
    ("retail_store", "address_id", "postal_address", "address_id"),
    ("product", "category_id", "product_category", "category_id"),
    ("product_category", "parent_id", "product_category", "category_id"),
    ("sales_order", "customer_id", "customer_account", "customer_id"),
    ("sales_order", "channel_id", None, None),
    ("sales_order", "store_id", "retail_store", "store_id"),
    ("sales_order", "billing_address_id", "postal_address", "address_id"),
    ("sales_order", "shipping_address_id", "postal_address", "address_id"),
    ("sales_order_item", "order_id", "sales_order", "order_id"),
    ("sales_order_item", "product_id", "product", "product_id"),
    ("payment", "order_id", "sales_order", "order_id"),
    ("shipment", "order_id", "sales_order", "order_id"),
    ("web_session", "customer_id", "customer_account", "customer_id"),
    ("nps_response", "customer_id", "customer_account", "customer_id"),
    ("nps_response", "channel_id", None, None),
)

# Timestamps that must not be later than the extract: (table, column).
SNAPSHOT_COLUMNS = (
    ("customer_account", "created_at"),
    ("postal_address", "created_at"),
    ("sales_order", "order_date"),
    ("payment", "paid_at"),
    ("shipment", "shipped_at"),
    ("shipment", "delivered_at"),
    ("web_session", "started_at"),
    ("web_session", "ended_at"),
    ("nps_response", "responded_at"),
)

UNIQUE_COLUMNS = (("customer_account", "email"), ("product", "sku"), ("province", "code"))


def key_text(c) -> Column:
    """A key rendered as text: integers in plain digits, NULL as 'NULL'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def first_column(table: str) -> str:
    return SOURCE_SCHEMAS[table].fields[0].name


def ts(value) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def hits(df: DataFrame, rule: str, key) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), key_text(key).alias("offending_key"))


def hits_of(df: DataFrame, key: str, checks) -> DataFrame:
    """(rule, offending_key) for every (rule, condition) a row breaks, in one pass."""
    arr = F.array(*[F.when(cond, F.struct(F.lit(name).alias("rule"),
                                          key_text(key).alias("offending_key")))
                    for name, cond in checks])
    return df.select(F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("h")).select(
        "h.rule", "h.offending_key")


@dataclass(frozen=True)
class RowRule:
    """A rule decided by one row of one table."""

    rule: str
    table: str
    condition: Callable[[Params], Column]
    key: str | None = None  # defaults to the table's first column

    def key_column(self) -> str:
        return self.key or first_column(self.table)


PlanRule = Callable[[Sources, Params], DataFrame]


@dataclass(frozen=True)
class RuleGroup:
    names: tuple
    row_rules: tuple = ()
    plan_rules: tuple = ()


def evaluate_row_rules(src: Sources, params: Params, rules) -> list[DataFrame]:
    """One scan per table for all of its row rules."""
    by_table: dict[str, list[RowRule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    frames = []
    for table, rs in by_table.items():
        hits_array = F.array(*[
            F.when(r.condition(params), F.struct(F.lit(r.rule).alias("rule"),
                                                 key_text(r.key_column()).alias("offending_key")))
            for r in rs])
        frames.append(src[table].select(F.explode(F.filter(hits_array, lambda x: x.isNotNull()))
                                        .alias("h")).select("h.rule", "h.offending_key"))
    return frames


def evaluate(src: Sources, params: Params, groups) -> DataFrame:
    """Distinct (rule, offending_key) rows of all rules in `groups`."""
    groups = list(groups)
    row_rules = [r for g in groups for r in g.row_rules]
    frames = evaluate_row_rules(src, params, row_rules)
    frames += [rule(src, params) for g in groups for rule in g.plan_rules]
    return union_all(frames).distinct()


# ---- keys and references -------------------------------------------------------
def _pk_rule(table: str) -> PlanRule:
    def rule(src: Sources, params: Params) -> DataFrame:
        k = first_column(table)
        counts = spread(src[table], k).groupBy(k).agg(F.count(F.lit(1)).alias("n"))
        return hits(counts.where((F.col("n") > 1) | F.col(k).isNull()), f"pk_{table}", k)
    return rule


PRIMARY_KEYS = RuleGroup(
    names=tuple(f"pk_{t}" for t in SOURCE_TABLES),
    plan_rules=tuple(_pk_rule(t) for t in SOURCE_TABLES),
)


def _references_to(ref_table: str | None) -> PlanRule:
    """All references to one table, checked with a single anti join.

    The referencing values of every (table, column) pair pointing at
    `ref_table` are reduced to distinct (rule, value) rows - aggregated
    map-side, so a hot value costs nothing - and matched against the
    referenced keys once.
    """
    refs = [(t, c, k) for t, c, r, k in FOREIGN_KEYS if r == ref_table]

    def rule(src: Sources, params: Params) -> DataFrame:
        values = union_all(
            src[t].where(F.col(c).isNotNull()).select(
                F.lit(f"fk_{t}_{c}").alias("rule"), F.col(c).cast("bigint").alias("value"))
            for t, c, _ in refs).distinct()
        if ref_table is None:
            bad = values.where(~F.col("value").isin(*CHANNEL_IDS))
        else:
            key = refs[0][2]
            keys = spread(src[ref_table].select(F.col(key).cast("bigint").alias("value")), "value").distinct()
            bad = values.join(keys, "value", "left_anti")
        return bad.select("rule", key_text("value").alias("offending_key"))
    return rule


FOREIGN_KEY_RULES = RuleGroup(
    names=tuple(f"fk_{t}_{c}" for t, c, _, _ in FOREIGN_KEYS),
    plan_rules=tuple(_references_to(r) for r in dict.fromkeys(fk[2] for fk in FOREIGN_KEYS)),
)


def _domain_rule(table: str, column: str, values) -> RowRule:
    return RowRule(f"domain_{table}_{column}", table,
                   lambda p, c=column, v=values: F.col(c).isNull() | ~F.col(c).isin(*v),
                   key=column)


DOMAINS = RuleGroup(
    names=tuple(f"domain_{t}_{c}" for t, c, _ in SOURCE_DOMAINS) + ("score_range",
                                                                   "positive_quantity"),
    row_rules=tuple(_domain_rule(*d) for d in SOURCE_DOMAINS) + (
        RowRule("score_range", "nps_response", lambda p: ~F.col("score").between(0, 10)),
        RowRule("positive_quantity", "sales_order_item", lambda p: F.col("quantity") <= 0),
    ),
)


def _unique_rule(table: str, column: str) -> PlanRule:
    def rule(src: Sources, params: Params) -> DataFrame:
        counts = src[table].where(F.col(column).isNotNull()).groupBy(column).agg(
            F.count(F.lit(1)).alias("n"))
        return hits(counts.where(F.col("n") > 1), f"unique_{table}_{column}", column)
    return rule


UNIQUE = RuleGroup(
    names=tuple(f"unique_{t}_{c}" for t, c in UNIQUE_COLUMNS) + ("ascii_email",),
    row_rules=(RowRule("ascii_email", "customer_account",
                       lambda p: F.col("email").rlike("[^\\x00-\\x7F]"), key="email"),),
    plan_rules=tuple(_unique_rule(t, c) for t, c in UNIQUE_COLUMNS),
)


# ---- amounts ---------------------------------------------------------------------
def _off(a: Column, b: Column, p: Params) -> Column:
    return F.abs(a - b) > F.lit(p.money_tolerance)


def _list_price(src: Sources, params: Params) -> DataFrame:
    prices = src.product.select("product_id", "list_price")
    bad = src.sales_order_item.join(prices, "product_id").where(
        F.col("unit_price") != F.col("list_price"))
    return hits(bad, "list_price", "order_item_id")


def _one_line_per_product(src: Sources, params: Params) -> DataFrame:
    pairs = spread(src.sales_order_item, "order_id").groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return pairs.select(F.lit("one_line_per_product").alias("rule"),
                        F.concat_ws(":", key_text("order_id"), key_text("product_id"))
                        .alias("offending_key"))


def _order_lines(src: Sources, params: Params) -> DataFrame:
    """Orders without lines, and subtotals that differ from their lines, in one join."""
    orders = distinct_orders(src.sales_order).select("order_id", "subtotal")
    lines = src.sales_order_item.groupBy("order_id").agg(F.sum("line_total").alias("lines"))
    joined = orders.join(lines, "order_id", "left")
    return hits_of(joined, "order_id", [
        ("order_has_items", F.col("lines").isNull()),
        ("subtotal", _off(F.coalesce(F.col("lines"), F.lit(0)), F.col("subtotal"), params)),
    ])


AMOUNTS = RuleGroup(
    names=("line_total", "list_price", "one_line_per_product", "order_has_items", "subtotal",
           "tax", "order_total"),
    row_rules=(
        RowRule("line_total", "sales_order_item", lambda p: _off(
            F.col("quantity") * F.col("unit_price") - F.col("discount_amount"),
            F.col("line_total"), p)),
        RowRule("tax", "sales_order", lambda p: _off(
            F.round(F.col("subtotal") * F.lit(p.tax_rate), 2), F.col("tax_amount"), p)),
        RowRule("order_total", "sales_order", lambda p: _off(
            F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee"),
            F.col("total_amount"), p)),
    ),
    plan_rules=(_list_price, _one_line_per_product, _order_lines),
)


# ---- channel rules ---------------------------------------------------------------
def tariff_of(province_id: Column, params: Params) -> Column:
    """Shipping tariff of a province, NULL when it has none."""
    expr = None
    for pid, fee in params.tariffs.items():
        cond = province_id == F.lit(pid)
        value = F.lit(fee).cast("decimal(12,2)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def orders_with_carry_out(src: Sources) -> DataFrame:
    """Distinct orders with a carry_out flag: bought in a store and addressed to it."""
    stores = checked_broadcast(
        src.retail_store.select("store_id", F.col("address_id").alias("_store_address")))
    return (distinct_orders(src.sales_order).join(stores, "store_id", "left")
            .withColumn("carry_out", F.col("store_id").isNotNull()
                        & (F.col("shipping_address_id") == F.col("_store_address")))
            .withColumn("carry_out", F.coalesce(F.col("carry_out"), F.lit(False))))


def _online_not_to_store(src: Sources, params: Params) -> DataFrame:
    store_addresses = src.retail_store.select(F.col("address_id").alias("shipping_address_id"))
    bad = src.sales_order.where(F.col("channel_id") == 1).join(
        checked_broadcast(store_addresses), "shipping_address_id", "left_semi")
    return hits(bad, "online_not_to_store", "order_id")


def _fees(src: Sources, params: Params) -> DataFrame:
    """Carry-out and shipping-fee rules over one order, store, shipment and address plan."""
    shipped = src.shipment.select("order_id").distinct().withColumn("_shipped", F.lit(True))
    orders = orders_with_carry_out(src).join(shipped, "order_id", "left")
    with_province = join_addresses(orders, "shipping_address_id", "order_id",
                                   src.postal_address, src.retail_store, ["province_id"])
    fee = F.col("shipping_fee")
    tariff = tariff_of(F.col("province_id"), params)
    carry_out = F.col("carry_out")
    return hits_of(with_province, "order_id", [
        ("carry_out", carry_out & ((fee != 0) | F.col("_shipped").isNotNull())),
        ("shipping_fee", ~carry_out & (
            ((fee != 0) & (tariff.isNull() | (fee != tariff)))
            | ((fee != 0) & (F.col("subtotal") >= F.lit(params.free_shipping_from))))),
    ])


CHANNEL_RULES = RuleGroup(
    names=("store_matches_channel", "carry_out", "online_not_to_store", "shipping_fee"),
    row_rules=(
        RowRule("store_matches_channel", "sales_order",
                lambda p: (F.col("channel_id") == 1) != F.col("store_id").isNull()),
    ),
    plan_rules=(_fees, _online_not_to_store),
)


# ---- payment rules ---------------------------------------------------------------
def _one_payment(src: Sources, params: Params) -> DataFrame:
    counts = spread(src.payment, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = src.sales_order.select("order_id").distinct()
    allk = orders.join(counts, "order_id", "full")
    return hits(allk.where(F.coalesce(F.col("n"), F.lit(0)) != 1), "one_payment", "order_id")


def _max_one_shipment(src: Sources, params: Params) -> DataFrame:
    counts = spread(src.shipment, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return hits(counts.where(F.col("n") > 1), "max_one_shipment", "order_id")


def _payments_of_known_orders(src: Sources, params: Params) -> DataFrame:
    orders = distinct_orders(src.sales_order).select(
        "order_id", "channel_id", "order_date", "total_amount")
    pay = src.payment.join(orders, "order_id")
    paid = F.col("paid_at").isNotNull()
    method = F.col("method")
    allowed = any_of((F.col("channel_id") == cid) & ~method.isin(*ms)
                     for cid, ms in METHODS_BY_CHANNEL.items())
    checks = [
        ("payment_amount", F.col("amount") != F.col("total_amount")),
        ("payment_fields", (paid != F.col("status").isin("PAID", "REFUNDED"))
         | (F.col("transaction_ref").isNotNull() & ~paid)
         | (paid & (method != "CASH") & F.col("transaction_ref").isNull())),
        ("method_by_channel", allowed),
        ("paid_after_order", F.col("paid_at") < F.col("order_date")),
        ("store_payment_delay", (F.col("channel_id") == 2) & (
            seconds_between("order_date", "paid_at") > params.store_payment_delay_seconds)),
    ]
    return hits_of(pay, "payment_id", checks)


PAYMENT_RULES = RuleGroup(
    names=("one_payment", "max_one_shipment", "payment_amount", "payment_fields",
           "method_by_channel", "paid_after_order", "store_payment_delay"),
    plan_rules=(_one_payment, _max_one_shipment, _payments_of_known_orders),
)


# ---- status combinations ---------------------------------------------------------
def _state_combinations(src: Sources, params: Params) -> DataFrame:
    """Orders with an invalid (order, payment, shipment) status combination.

    Payment and shipment statuses are first reduced to their distinct values
    per order, so an order with many payment attempts and shipments yields at
    most (distinct payment statuses x distinct shipment statuses) triples.
    """
    orders = distinct_orders(src.sales_order).select("order_id", F.col("status").alias("o"))
    pays = spread(src.payment, "order_id").select("order_id", F.col("status").alias("p")).distinct()
    ships = spread(src.shipment, "order_id").select("order_id", F.col("status").alias("s")).distinct()
    triples = orders.join(pays, "order_id", "left").join(ships, "order_id", "left")
    valid = constant_table(src.sales_order.sparkSession, 
        list(VALID_STATUS_TRIPLES), "vo string, vp string, vs string")
    cond = ((F.col("o") == F.col("vo")) & (F.col("p") == F.col("vp"))
            & F.col("s").eqNullSafe(F.col("vs")))
    bad = triples.join(F.broadcast(valid), cond, "left_anti")
    return hits(bad.select("order_id").distinct(), "state_combinations", "order_id")


def _paid_online_ships(src: Sources, params: Params) -> DataFrame:
    shipped = src.shipment.select("order_id")
    o = src.sales_order.where((F.col("channel_id") == 1)
                              & F.col("status").isin("PAID", "FULFILLED", "REFUNDED"))
    return hits(spread(o, "order_id").join(shipped, "order_id", "left_anti"), "paid_online_ships", "order_id")


STATE_RULES = RuleGroup(
    names=("state_combinations", "paid_online_ships"),
    plan_rules=(_state_combinations, _paid_online_ships),
)


# ---- shipment timeline -----------------------------------------------------------
def _shipment_timeline(src: Sources, params: Params) -> DataFrame:
    last_paid = spread(src.payment, "order_id").groupBy("order_id").agg(
        F.max_by("paid_at", "payment_id").alias("last_paid_at"))
    s = src.shipment.join(last_paid, "order_id", "left")
    shipped = F.col("shipped_at").isNotNull()
    delivered = F.col("delivered_at").isNotNull()
    status = F.col("status")
    presence_ok = (
        (status.isin("READY", "CANCELLED") & ~shipped & ~delivered)
        | ((status == "SHIPPED") & shipped & ~delivered)
        | ((status == "DELIVERED") & shipped & delivered)
    )
    tracking = F.col("tracking_number").isNotNull() & (F.length("tracking_number") > 0)
    bad = (
        ~F.coalesce(presence_ok, F.lit(False))
        | (tracking != shipped)
        | F.coalesce(F.col("shipped_at") < F.col("last_paid_at"), F.lit(False))
        | F.coalesce(F.col("delivered_at") <= F.col("shipped_at"), F.lit(False))
    )
    return hits(s.where(bad), "shipment_timeline", "shipment_id")


SHIPMENT_RULES = RuleGroup(names=("shipment_timeline",), plan_rules=(_shipment_timeline,))


# ---- time rules ------------------------------------------------------------------
def _snapshot_rule(table: str, column: str) -> RowRule:
    return RowRule(f"after_snapshot_{table}_{column}", table,
                   lambda p, c=column: F.col(c) > ts(p.snapshot))


def _store_hours(p: Params) -> Column:
    d = F.col("order_date")
    hour = F.hour(d)
    holiday = any_of((F.month(d) == m) & (F.dayofmonth(d) == day) for m, day in p.holidays)
    return (F.col("channel_id") == 2) & (
        (F.weekday(d) == 6) | (hour < p.store_open_hour) | (hour > p.store_last_hour) | holiday)


def _order_after_signup(src: Sources, params: Params) -> DataFrame:
    cust = src.customer_account.select("customer_id", "created_at")
    bad = src.sales_order.join(spread(cust, "customer_id").hint("shuffle_hash"), "customer_id").where(
        F.col("order_date") < F.col("created_at"))
    return hits(bad, "order_after_signup", "order_id")


def order_addresses(src: Sources) -> DataFrame:
    """(order_id, customer_id, order_date, address_id, role_row) once per address role.

    role_row = order_id * 2 + (0 billing, 1 shipping) identifies the pair.
    """
    roles = F.explode(F.array(
        F.struct(F.lit(0).alias("role"), F.col("billing_address_id").alias("address_id")),
        F.struct(F.lit(1).alias("role"), F.col("shipping_address_id").alias("address_id"))))
    return (src.sales_order.select("order_id", "customer_id", "order_date", roles.alias("r"))
            .select("order_id", "customer_id", "order_date", F.col("r.address_id").alias("address_id"),
                    (F.col("order_id") * 2 + F.col("r.role")).alias("role_row"))
            .where(F.col("address_id").isNotNull()))


def _address_before_order(src: Sources, params: Params) -> DataFrame:
    with_created = join_addresses(order_addresses(src), "address_id", "role_row", src.postal_address,
                                  src.retail_store, ["created_at"], how="inner")
    bad = with_created.where(F.col("created_at") > F.col("order_date"))
    return hits(bad, "address_before_order", "order_id")


def _session_after_signup(src: Sources, params: Params) -> DataFrame:
    cust = src.customer_account.select("customer_id", "created_at")
    # Only the customers are kept in memory; sorting the sessions would gather those of a shared account.
    bad = src.web_session.where(F.col("customer_id").isNotNull()).join(spread(cust, "customer_id").hint("shuffle_hash"), "customer_id") \
        .where(F.col("started_at") < F.col("created_at"))
    return hits(bad, "session_after_signup", "session_id")


def _address_single_owner(src: Sources, params: Params) -> DataFrame:
    owners = (spread(order_addresses(src).where(F.col("address_id") > params.customer_address_min_id), "address_id")
              .select("address_id", "customer_id").distinct()
              .groupBy("address_id").agg(F.count(F.lit(1)).alias("n")))
    return hits(owners.where(F.col("n") > 1), "address_single_owner", "address_id")


TIME_RULES = RuleGroup(
    names=tuple(f"after_snapshot_{t}_{c}" for t, c in SNAPSHOT_COLUMNS) + (
        "order_in_period", "order_after_signup", "address_before_order",
        "session_after_signup", "session_order", "store_hours", "address_single_owner"),
    row_rules=tuple(_snapshot_rule(t, c) for t, c in SNAPSHOT_COLUMNS) + (
        RowRule("order_in_period", "sales_order", lambda p: ~F.col("order_date").between(
            ts(str(p.period_start) + " 00:00:00"), ts(p.snapshot))),
        RowRule("session_order", "web_session",
                lambda p: F.col("ended_at") < F.col("started_at")),
        RowRule("store_hours", "sales_order", _store_hours),
    ),
    plan_rules=(_order_after_signup, _address_before_order, _session_after_signup,
                _address_single_owner),
)


# ---- interval existence: orders inside sessions --------------------------------------
def _order_in_session(src: Sources, params: Params) -> DataFrame:
    """Online orders outside every session of their customer.

    Instead of pairing every order with every session of the customer (a
    shared account could hold millions of sessions), sessions and orders are
    swept in time order.  Time is cut into hourly buckets: per (customer,
    hour) we keep the latest session end; a running maximum over the
    customer's earlier buckets tells whether an older, still-open session
    covers the order, and a running maximum inside the bucket covers
    sessions that started in that hour.  A window therefore holds one
    customer's active hours, or one customer's rows of a single hour - never
    a whole account's history.
    """
    far = ts("9999-12-31 23:59:59")
    epoch = ts("1970-01-01 00:00:00")
    online = distinct_orders(src.sales_order).where(F.col("channel_id") == 1)
    buyers = online.select("customer_id").distinct()
    sessions = src.web_session.join(buyers.hint("shuffle_hash"), "customer_id", "left_semi").select(
        "customer_id", F.col("started_at").alias("t"),
        F.coalesce(F.col("ended_at"), far).alias("end"),
        F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("order_id"))
    orders = online.select(
        "customer_id", F.col("order_date").alias("t"), F.lit(None).cast("timestamp_ntz")
        .alias("end"), F.lit(1).alias("kind"), "order_id")
    events = spread(sessions.unionByName(orders).withColumn(
        "bucket", F.timestamp_diff("HOUR", epoch, F.col("t"))), "customer_id", "bucket")
    bucket_max = events.groupBy("customer_id", "bucket").agg(F.max("end").alias("bucket_end"))
    earlier = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("carried_end", F.max("bucket_end").over(earlier)).select(
        "customer_id", "bucket", "carried_end")
    within = Window.partitionBy("customer_id", "bucket").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("end_so_far", F.max("end").over(within)).where(F.col("kind") == 1)
    judged = swept.join(carried, ["customer_id", "bucket"], "left")
    covered = (F.coalesce(F.col("end_so_far") >= F.col("t"), F.lit(False))
               | F.coalesce(F.col("carried_end") >= F.col("t"), F.lit(False)))
    return hits(judged.where(~covered), "order_in_session", "order_id")


ORDER_IN_SESSION = RuleGroup(names=("order_in_session",), plan_rules=(_order_in_session,))


# ---- survey timing -----------------------------------------------------------------
def _nps_after_purchase(src: Sources, params: Params) -> DataFrame:
    """Identified responses earlier than any purchase of theirs could be surveyed."""
    orders = distinct_orders(src.sales_order).where(
        F.col("status").isin("FULFILLED", "REFUNDED")).select(
        "order_id", "customer_id", "channel_id", "order_date")
    deliveries = src.shipment.groupBy("order_id").agg(
        F.min(F.date_add(F.to_date("delivered_at"), 7)).alias("_by_delivery"),
        F.max(F.lit(True)).alias("_shipped"))
    eligible = orders.join(deliveries, "order_id", "left").select(
        "customer_id", "channel_id",
        F.when(F.col("_shipped").isNotNull(), F.col("_by_delivery"))
        .otherwise(F.date_add(F.to_date("order_date"), 1)).alias("eligible"))
    first = eligible.groupBy("customer_id", "channel_id").agg(F.min("eligible").alias("first"))
    answers = src.nps_response.where(F.col("customer_id").isNotNull())
    judged = answers.join(first, ["customer_id", "channel_id"], "left")
    bad = judged.where(F.col("first").isNull() | (F.col("first") > F.to_date("responded_at")))
    return hits(bad, "nps_after_purchase", "nps_id")


NPS_AFTER_PURCHASE = RuleGroup(names=("nps_after_purchase",), plan_rules=(_nps_after_purchase,))


# ---- dormancy --------------------------------------------------------------------
def _inactive_no_orders(src: Sources, params: Params) -> DataFrame:
    last = src.sales_order.groupBy("customer_id").agg(F.max("order_date").alias("last"))
    cutoff = ts(params.snapshot) - F.expr(f"INTERVAL {params.inactive_lookback_days} DAYS")
    bad = src.customer_account.where(F.col("status") == "I").join(last, "customer_id").where(
        F.col("last") > cutoff)
    return hits(bad, "inactive_no_orders", "customer_id")


INACTIVE_NO_ORDERS = RuleGroup(names=("inactive_no_orders",), plan_rules=(_inactive_no_orders,))


ALL_GROUPS = (PRIMARY_KEYS, FOREIGN_KEY_RULES, DOMAINS, UNIQUE, AMOUNTS, CHANNEL_RULES,
              PAYMENT_RULES, STATE_RULES, SHIPMENT_RULES, TIME_RULES, ORDER_IN_SESSION,
              NPS_AFTER_PURCHASE, INACTIVE_NO_ORDERS)

ALL_RULE_NAMES = tuple(n for g in ALL_GROUPS for n in g.names)


def natural_order(key: Column) -> Column:
    """Sort key: numbers (and number:number pairs) numerically, then text."""
    parts = F.split(key, ":")
    numeric = F.forall(parts, lambda x: x.rlike("^-?[0-9]+$"))

    def magnitude(x: Column) -> Column:
        """Longer numbers are larger, equally long ones compare as text; below zero all of it turns round."""
        digits = F.regexp_replace(x, "^-?0*", "")
        below = x.startswith("-") & (digits != "")
        return F.struct(
            (~below).alias("not_below"), F.when(below, -F.length(digits)).otherwise(F.length(digits)).alias("size"),
            F.when(below, F.translate(digits, "0123456789", "9876543210")).otherwise(digits).alias("digits"))

    return F.struct((~numeric).alias("is_text"), F.when(numeric, F.transform(parts, magnitude)).alias("num"),
                    key.alias("text"))


def validation_report(src: Sources, params: Params, groups=ALL_GROUPS,
                      sample_size: int = 5) -> DataFrame:
    """One row per rule: passed, number of offending keys and the smallest few.

    The sample is a per-rule top-k; Spark limits each rule's rows inside every
    task before the shuffle, so a rule with millions of offenders ships only
    `sample_size` rows per task.
    """
    groups = list(groups)
    spark = src.sales_order.sparkSession
    # Counts and samples both read the violations, which are found once.
    ensure_checkpoint_dir(spark)
    found = evaluate(src, params, groups).checkpoint()
    counts = found.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    w = Window.partitionBy("rule").orderBy(natural_order(F.col("offending_key")))
    smallest = (found.withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") <= sample_size)
                .groupBy("rule")
                .agg(F.array_join(F.transform(
                    F.array_sort(F.collect_list(F.struct("_rn", "offending_key"))),
                    lambda x: x["offending_key"]), ", ").alias("sample")))
    names = [n for g in groups for n in g.names]
    registry = constant_table(spark, [(i, n) for i, n in enumerate(names)], "_pos int, rule string")
    return (registry.join(counts, "rule", "left").join(smallest, "rule", "left")
            .select("rule",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
                    F.coalesce(F.col("sample"), F.lit("")).alias("sample"), "_pos")
            .select("rule", (F.col("violations") == 0).alias("passed"), "violations", "sample",
                    "_pos")
            .orderBy("_pos").drop("_pos"))


class DataQualityError(RuntimeError):
    """Raised after the report is written when any rule failed."""
