"""Cubes: every combination of the dashboard filters, totals included.

Additive measures are aggregated to the leaf grain first, so the cube's
expansion multiplies leaf cells rather than fact rows.  Distinct users cannot
be rolled up, so that cube counts each user once for every kind of total
(`kpis.user_cells`) and adds up those counts.  A total is labelled
by `grouping()`, never by a NULL, and a real member spelled like the label
raises an error.  The grand-total cell always exists, even over no rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import div_double, total_or_member
from tillstar.functions.keys import checked_broadcast, ensure_checkpoint_dir
from tillstar.operators.kpis import nps_unrounded, user_cells, users_column
from tillstar.operators.star import Star


def _all_subsets(cols):
    return [list(c) for r in range(len(cols), -1, -1) for c in combinations(cols, r)]


def _labelled(agg: DataFrame, dims, label: str) -> list:
    return [total_or_member(d, f"_g_{d}", label).alias(d) for d in dims]


def _cube(leaf: DataFrame, dims, aggs, label: str, extra=(), zeros=(),
          keep_grand_total: bool = True) -> DataFrame:
    """Grouping sets over all subsets of `dims` (each combined with `extra`).

    The grand-total cell must exist even over no rows, which a plain cube
    does not give.  One marker row with NULL keys (and 0 for `zeros`, NULL
    for other measures) is added to the leaf: it makes the grand total
    appear, adds nothing to any sum or distinct count, and every other cell
    made of the marker alone is dropped.  This keeps the cube a single pass
    over the leaf.
    """
    sets = [s + list(extra) for s in _all_subsets(dims)]
    cols = list(dims) + list(extra)
    if not keep_grand_total:
        return leaf.groupingSets(sets, *cols).agg(
            *aggs, *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    marker_cols = []
    for f in leaf.schema.fields:
        value = F.lit(0) if f.name in zeros else F.lit(None)
        marker_cols.append(value.cast(f.dataType).alias(f.name))
    marker = leaf.sparkSession.range(1).select(*marker_cols, F.lit(1).alias("_marker"))
    with_marker = leaf.withColumn("_marker", F.lit(0)).unionByName(marker)
    grouped = with_marker.groupingSets(sets, *cols).agg(
        *aggs, F.min("_marker").alias("_only_marker"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    grand = F.lit(True)
    for d in dims:
        grand = grand & (F.col(f"_g_{d}") == 1)
    return grouped.where((F.col("_only_marker") == 0) | grand).drop("_only_marker")


def cube_sales(star: Star) -> DataFrame:
    label = star.params.total_label
    dims = ["month", "channel", "province"]
    leaf = star.calendar_sale_orders.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"),
        F.sum("subtotal").alias("net_sales"), F.sum("tax_amount").alias("tax"),
        F.sum("shipping_fee").alias("shipping"))
    aggs = [F.sum("orders").alias("orders"), F.sum("sales").alias("sales"),
            F.sum("net_sales").alias("net_sales"), F.sum("tax").alias("tax"),
            F.sum("shipping").alias("shipping")]
    cube = _cube(leaf, dims, aggs, label, zeros=("orders",))
    return cube.select(
        *_labelled(cube, dims, label),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("sales").cast("double").alias("sales"),
        F.col("net_sales").cast("double").alias("net_sales"),
        F.col("tax").cast("double").alias("tax"),
        F.col("shipping").cast("double").alias("shipping"),
        div_double("sales", "orders").alias("avg_ticket"))


def cube_nps(star: Star) -> DataFrame:
    label = star.params.total_label
    dims = ["month", "channel"]
    cat = F.col("nps_category")
    leaf = star.calendar_nps.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(cat == "PROMOTER").alias("promoters"),
        F.count_if(cat == "PASSIVE").alias("passives"),
        F.count_if(cat == "DETRACTOR").alias("detractors"))
    measures = ["responses", "promoters", "passives", "detractors"]
    aggs = [F.sum(m).alias(m) for m in measures]
    cube = _cube(leaf, dims, aggs, label, zeros=measures)
    counted = cube.select(*_labelled(cube, dims, label),
                          *[F.col(m).cast("bigint").alias(m) for m in measures])
    return counted.withColumn("nps", nps_unrounded())


def cube_active_users(star: Star) -> DataFrame:
    label = star.params.total_label
    dims = ["month", "source"]
    subsets = _all_subsets(dims)
    names = [users_column(subset) for subset in subsets]
    leaf = user_cells(star, dims, subsets)
    cube = _cube(leaf, dims, [F.sum(c).alias(c) for c in [*names, "sessions"]], label, zeros=[*names, "sessions"])
    # Every cell takes the count that was made for its own combination of totals.
    total = F.concat(*(F.col(f"_g_{d}").cast("string") for d in dims))
    users = F.coalesce(*(F.when(total == "".join("0" if d in subset else "1" for d in dims), F.col(name))
                         for subset, name in zip(subsets, names)))
    return cube.select(*_labelled(cube, dims, label), users.cast("bigint").alias("active_users"),
                       F.col("sessions").cast("bigint").alias("sessions"))


def approx_active_users_cube(star: Star, log_registers: int = 14, exact_below: int = 100) -> DataFrame:
    """Active-user cube from mergeable sketches, for very large session volumes.

    Sessions are read into one HyperLogLog sketch per month and source, and all
    totals are unions of those.  The shuffle carries sketches instead of user
    ids.  With 2**14 registers the standard error is below 1%.  Cells with fewer
    than `exact_below` users are exact: they consist of small months and sources
    only, whose sessions are read again.
    """
    label = star.params.total_label
    dims = ["month", "source"]
    sessions = star.calendar_sessions.select("month", "source", "active_user_key")
    leaf = sessions.groupBy(*dims).agg(F.hll_sketch_agg("active_user_key", log_registers).alias("users"),
                                       F.count(F.lit(1)).alias("sessions"))
    # One row per month and source, read for the cube and for the small cells.
    ensure_checkpoint_dir(star.spark)
    leaf = leaf.checkpoint()
    cube = _cube(leaf, dims, [F.hll_union_agg("users").alias("users"), F.sum("sessions").alias("sessions")], label, zeros=("sessions",))
    approx = cube.select(*_labelled(cube, dims, label), F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("approx_users"), "sessions")
    # Far enough above the limit for the error of the estimates.
    limit = exact_below * 1.5 + 10
    rare = leaf.where(F.hll_sketch_estimate("users") < limit).select(*dims)
    if rare.isEmpty():
        exact = None
    else:
        both = lambda c: F.explode(F.array(F.col(c), F.lit(label)))
        users = sessions.join(checked_broadcast(rare), dims, "left_semi").distinct()
        exact = users.withColumn("month", both("month")).withColumn("source", both("source")).groupBy(*dims).agg(
            F.count_distinct("active_user_key").alias("exact_users"))
    users = F.col("approx_users")
    if exact is not None:
        approx = approx.join(checked_broadcast(exact), dims, "left")
        users = F.when(users < limit, F.coalesce("exact_users", users)).otherwise(users)
    return approx.select(*dims, users.cast("bigint").alias("active_users"), F.col("sessions").cast("bigint").alias("sessions"))


def cube_product_rank(star: Star) -> DataFrame:
    """Units and item sales per product in every cell, ranked within the cell.

    A cell's window holds one row per (product, category) - bounded by the
    catalogue - and ranks on exact decimal sums.
    """
    label = star.params.total_label
    dims = ["month", "channel", "province"]
    extra = ["product", "category"]
    leaf = star.calendar_sale_items.groupBy(*dims, *extra).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("_s"))
    aggs = [F.sum("units").alias("units"), F.sum("_s").alias("_s")]
    cube = _cube(leaf, dims, aggs, label, extra=extra, keep_grand_total=False)
    labelled = cube.select(*_labelled(cube, dims, label), *extra, "units", "_s")
    w = Window.partitionBy(*dims).orderBy(F.col("_s").desc())
    return labelled.select(*dims, *extra, F.col("units").cast("bigint").alias("units"),
                           F.col("_s").cast("double").alias("item_sales"),
                           F.rank().over(w).cast("int").alias("rank"))
