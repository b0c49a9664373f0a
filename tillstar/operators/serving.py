"""Dashboard reads re-expressed as table operators over the cubes.

The dashboard looks up one cube cell per card or chart point.  These
operators produce those lookups for every selection at once.  Member lists
come from the filter lists, which are bounded by the calendar and the
catalogue; they are gathered into one row of arrays and exploded into the
selection grid, and cube cells are attached with left joins so that missing
cells become gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import cubes, marts
from tillstar.operators.star import Star


def _member_arrays(star: Star) -> DataFrame:
    """One row: sorted month, channel and province members ('ALL' included)."""
    filters = marts.dashboard_filter_lists(star)

    def members(name):
        return F.sort_array(F.collect_list(F.when(F.col("filter") == name, F.col("member"))))

    return filters.agg(members("month").alias("months"), members("channel").alias("channels"),
                       members("province").alias("provinces"))


def cube_slice(star: Star, sales: DataFrame | None = None, nps: DataFrame | None = None,
               users: DataFrame | None = None) -> DataFrame:
    """KPI cards for every (month, channel, province) selection, totals included.

    NPS ignores the province and active users ignore channel and province,
    because surveys and sessions carry neither.
    """
    label = star.params.total_label
    sales = sales if sales is not None else cubes.cube_sales(star)
    nps = nps if nps is not None else cubes.cube_nps(star)
    users = users if users is not None else cubes.cube_active_users(star)
    grid = (_member_arrays(star)
            .select(F.explode("months").alias("month"), "channels", "provinces")
            .select("month", F.explode("channels").alias("channel"), "provinces")
            .select("month", "channel", F.explode("provinces").alias("province")))
    s = sales.select("month", "channel", "province", "orders", "sales", "avg_ticket")
    n = nps.select("month", "channel", "responses", "nps")
    u = users.where(F.col("source") == label).select("month", "active_users", "sessions")
    out = (grid.join(s, ["month", "channel", "province"], "left")
           .join(n, ["month", "channel"], "left")
           .join(u, ["month"], "left"))
    return out.select(
        "month", "channel", "province",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "sales", "avg_ticket",
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"), "nps",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def cube_series(star: Star, sales: DataFrame | None = None) -> DataFrame:
    """Sales per calendar month for every channel x province selection.

    A missing cell leaves sales NULL (a gap in a line) and orders 0 (an
    empty bar).
    """
    label = star.params.total_label
    sales = sales if sales is not None else cubes.cube_sales(star)
    calendar_months = F.filter("months", lambda m: m != F.lit(label))
    grid = (_member_arrays(star)
            .select(F.explode("channels").alias("channel"), "provinces",
                    calendar_months.alias("cal"))
            .select("channel", F.explode("provinces").alias("province"), "cal")
            .select("channel", "province", F.explode("cal").alias("month")))
    s = sales.select("month", "channel", "province", "sales", "orders")
    return grid.join(s, ["month", "channel", "province"], "left").select(
        "channel", "province", "month", "sales",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def cube_pivot(star: Star, sales: DataFrame | None = None) -> DataFrame:
    """Month x channel sales for all provinces; gaps are 0."""
    label = star.params.total_label
    sales = sales if sales is not None else cubes.cube_sales(star)
    codes = star.dim_channel.select(F.col("name").alias("channel"), F.col("code"))
    cells = (sales.where((F.col("province") == label) & (F.col("month") != label)
                         & (F.col("channel") != label))
             .join(codes, "channel")
             .groupBy("month").pivot("code", ["ONLINE", "OFFLINE"]).agg(F.first("sales")))
    months = star.dim_date.select(F.col("year_month").alias("month")).distinct()
    out = months.join(cells, "month", "left")
    return out.select("month", F.coalesce("ONLINE", F.lit(0.0)).alias("ONLINE"),
                      F.coalesce("OFFLINE", F.lit(0.0)).alias("OFFLINE"))


def cube_breakdown(star: Star, sales: DataFrame | None = None) -> DataFrame:
    """Per month (and the total month), sales by channel and by province."""
    label = star.params.total_label
    sales = sales if sales is not None else cubes.cube_sales(star)
    tagged = F.concat(
        F.transform("channels", lambda c: F.named_struct(F.lit("by"), F.lit("channel"),
                                                         F.lit("member"), c)),
        F.transform("provinces", lambda p: F.named_struct(F.lit("by"), F.lit("province"),
                                                          F.lit("member"), p)))
    grid = (_member_arrays(star)
            .select(F.explode("months").alias("month"), tagged.alias("tagged"))
            .select("month", F.explode("tagged").alias("t"))
            .select("month", F.col("t.by").alias("by"), F.col("t.member").alias("member")))
    by_channel = sales.where(F.col("province") == label).select(
        "month", F.lit("channel").alias("by"), F.col("channel").alias("member"), "orders", "sales")
    by_province = sales.where(F.col("channel") == label).select(
        "month", F.lit("province").alias("by"), F.col("province").alias("member"), "orders",
        "sales")
    cells = by_channel.unionByName(by_province)
    return grid.join(cells, ["month", "by", "member"], "left").select(
        "month", "by", "member", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"))
