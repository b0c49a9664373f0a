"""Products that are bought together.

The different products of an order are cut into slices of bounded length, and
each pair of slices becomes a row.  Equal rows are counted before any pair is
written out, which leaves few, as most orders hold one or two products.  The
slices of a very large order are dealt to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import div_double
from tillstar.functions.keys import ensure_checkpoint_dir
from tillstar.operators.star import Star

SLICE = 32


def pair_counts(items: DataFrame, basket: str, item: str, slice_length: int = SLICE) -> DataFrame:
    """(a, b, n): the baskets that hold both items, where a < b in byte order.

    Rows with a = b count the baskets that hold the item, and a row of NULLs
    counts all baskets.  An item counts once per basket; NULL items are left out.
    """
    whole = items.where(F.col(item).isNotNull()).groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("held"))
    number = F.ceil(F.size("held") / F.lit(slice_length)).cast("int")
    slices = whole.select(F.transform(F.sequence(F.lit(0), number - 1),
                                      lambda n: F.slice("held", n * slice_length + 1, slice_length)).alias("slices"))
    firsts = slices.select("slices", F.posexplode("slices").alias("i", "a"))
    meetings = firsts.select("a", "i", F.posexplode(F.slice("slices", F.col("i") + 1, F.size("slices"))).alias("j", "b"))
    counted = meetings.groupBy("a", "b", (F.col("i") + F.col("j") == 0).alias("first")).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("a", lambda x: F.transform(
        F.filter("b", lambda y: y >= x), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    every = F.when(F.col("first"), F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))))
    return (counted.select("n", F.explode(F.concat(pairs, F.coalesce(every, F.array().cast("array<struct<a:string,b:string>>")))).alias("pair"))
            .groupBy("pair.a", "pair.b").agg(F.sum("n").alias("n")))


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products found in the same sale order, and how much more often than by chance.

    `lift` is 1 for products that are bought independently of each other.
    Products go by name, and one counts once per order.
    """
    ensure_checkpoint_dir(star.spark)
    lines = star.item_view.where(F.col("is_sale") & (F.col("quantity") > 0) & star.in_calendar()).join(
        star.product_names, "product_key")
    # Bounded by the square of the catalogue, and read three times.
    counts = pair_counts(lines, "order_id", "product").checkpoint()
    single = counts.where("a = b")
    total = counts.where("a IS NULL").select(F.col("n").alias("all_orders"))
    return (counts.where("a < b")
            .join(single.select("a", F.col("n").alias("orders_a")), "a")
            .join(single.select("b", F.col("n").alias("orders_b")), "b")
            .withColumn("all_orders", total.scalar())
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("orders"), "orders_a", "orders_b",
                    div_double(F.col("n").cast("double") * F.col("all_orders"), F.col("orders_a").cast("double") * F.col("orders_b")).alias("lift")))
