"""One entry point per report or table: `job(spark, source_dir) -> DataFrame`.

Each job reads the source extracts under `source_dir` (one Parquet file per
table, named after it) and returns its result lazily; writing or collecting
is up to the caller.  The functions here only wire sources to operators.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.config import DEFAULT
from tillstar.operators import (
    baskets, campaigns, cubes, customers, findings, forecast, fulfilment, hierarchy, kpis, marts, quality, reconcile, rules,
    scorecard, serving,
)
from tillstar.operators.star import Star
from tillstar.plans import exports, incremental, quarantine, warehouse
from tillstar.sources import files, profile, reader
from tillstar.streaming import marts as streaming


def _source_format(spark: SparkSession) -> str:
    """`spark.tillstar.source.format` tells whether the extracts are parquet (the default) or csv."""
    return spark.conf.get("spark.tillstar.source.format", "parquet")


def _source_path(spark: SparkSession, source_dir: str, table: str) -> str:
    return reader.table_path(source_dir, table, _source_format(spark))


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_dir(spark, source_dir, DEFAULT, _source_format(spark))


# ---- dimensions ---------------------------------------------------------------
def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_product


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_date


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_channel


def dim_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_province


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customer


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_store


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_payment_method


def dim_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_order_status


def dim_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_traffic


# ---- facts --------------------------------------------------------------------
def fact_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_sales_order


def fact_sales_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_sales_item


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_payment


def fact_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_shipment


def fact_web_session(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_web_session


def fact_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_nps


# ---- KPI queries --------------------------------------------------------------
def sales_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_total(_star(spark, source_dir))


def sales_by_month_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_by_month_channel(_star(spark, source_dir))


def ticket_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ticket_by_channel(_star(spark, source_dir))


def active_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.active_users_by_month(_star(spark, source_dir))


def nps_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.nps_by_month(_star(spark, source_dir))


def nps_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.nps_by_channel(_star(spark, source_dir))


def nps_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.nps_total(_star(spark, source_dir))


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_by_province(_star(spark, source_dir))


def product_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.product_rank_by_month(_star(spark, source_dir))


def web_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.web_conversion(_star(spark, source_dir))


def cancel_refund_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.cancel_refund_rates(_star(spark, source_dir))


def delivery_time_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delivery_time_by_province(_star(spark, source_dir))


def sales_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_by_payment_method(_star(spark, source_dir))


def tax_breakdown_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.tax_breakdown_total(_star(spark, source_dir))


def tax_breakdown_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.tax_breakdown_by_channel(_star(spark, source_dir))


def tax_breakdown_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.tax_breakdown_by_month(_star(spark, source_dir))


def ticket_gross_net(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ticket_gross_net(_star(spark, source_dir))


def avg_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return kpis.avg_monthly_active_users(marts.mart_active_users_monthly(star),
                                         star.params.total_label)


def latest_product_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.latest_product_ranks(marts.mart_product_rank_monthly(_star(spark, source_dir)))


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.product_catalog(_star(spark, source_dir))


# ---- marts --------------------------------------------------------------------
def mart_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_sales_daily(_star(spark, source_dir))


def mart_sales_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_sales_province(_star(spark, source_dir))


def mart_ticket_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_ticket_monthly(_star(spark, source_dir))


def mart_active_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_active_users_daily(_star(spark, source_dir))


def mart_active_users_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_active_users_monthly(_star(spark, source_dir))


def mart_nps_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_nps_daily(_star(spark, source_dir))


def mart_nps_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_nps_monthly(_star(spark, source_dir))


def mart_product_rank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_product_rank_monthly(_star(spark, source_dir))


def dashboard_filter_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dashboard_filter_lists(_star(spark, source_dir))


# ---- cubes --------------------------------------------------------------------
def cube_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.cube_sales(_star(spark, source_dir))


def cube_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.cube_nps(_star(spark, source_dir))


def cube_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.cube_active_users(_star(spark, source_dir))


def approx_active_users_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.approx_active_users_cube(_star(spark, source_dir))


def cube_product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return cubes.cube_product_rank(_star(spark, source_dir))


# ---- dashboard reads ----------------------------------------------------------
def cube_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.cube_slice(_star(spark, source_dir))


def cube_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.cube_series(_star(spark, source_dir))


def cube_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.cube_pivot(_star(spark, source_dir))


def cube_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.cube_breakdown(_star(spark, source_dir))


# ---- reconciliation -----------------------------------------------------------
def recon_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_row_counts(_star(spark, source_dir))


def recon_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_amounts(_star(spark, source_dir))


def recon_order_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_order_balance(_star(spark, source_dir))


def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.orders_by_status(_star(spark, source_dir))


def recon_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_unknown_members(_star(spark, source_dir))


def recon_mart_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_mart_sales(marts.mart_ticket_monthly(_star(spark, source_dir)))


def recon_mart_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reconcile.recon_mart_nps(marts.mart_nps_monthly(star), star.params.total_label)


def recon_cube_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reconcile.recon_cube_totals(cubes.cube_sales(star), cubes.cube_nps(star),
                                       cubes.cube_active_users(star),
                                       cubes.cube_product_rank(star), star.params.total_label)


def recon_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reconcile.recon_table_diff(cubes.cube_sales(star), marts.mart_ticket_monthly(star),
                                      star.params.total_label)


# ---- findings -----------------------------------------------------------------
def sales_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.sales_yoy(_star(spark, source_dir))


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    monthly_users = marts.mart_active_users_monthly(star)
    return findings.peak_month(star, monthly_users, kpis.avg_monthly_active_users(
        monthly_users, star.params.total_label))


def delivery_vs_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return findings.delivery_vs_nps(star, cubes.cube_nps(star))


def payment_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.payment_failures(_star(spark, source_dir))


def sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.sales_share(_star(spark, source_dir))


def product_months_won(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.product_months_won(_star(spark, source_dir))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.repeat_customer_rate(_star(spark, source_dir))


def traffic_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.traffic_mix(_star(spark, source_dir))


def weekend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.weekend_share(_star(spark, source_dir))


def revenue_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.revenue_composition(_star(spark, source_dir))


def distinct_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return findings.distinct_overcount(marts.mart_active_users_daily(star),
                                       cubes.cube_active_users(star), star.params.total_label)


# ---- source data quality ------------------------------------------------------
def _rules(spark: SparkSession, source_dir: str, *groups) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.evaluate(star.src, star.params, groups)


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.PRIMARY_KEYS)


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.FOREIGN_KEY_RULES)


def dq_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.DOMAINS)


def dq_unique_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.UNIQUE)


def dq_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.AMOUNTS)


def dq_channel_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.CHANNEL_RULES)


def dq_payment_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.PAYMENT_RULES)


def dq_state_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.STATE_RULES)


def dq_shipment_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.SHIPMENT_RULES)


def dq_time_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.TIME_RULES)


def dq_order_in_session(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.ORDER_IN_SESSION)


def dq_nps_after_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.NPS_AFTER_PURCHASE)


def dq_inactive_no_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rules(spark, source_dir, quality.INACTIVE_NO_ORDERS)


def source_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source rule with its violation count and a sample of offending keys."""
    star = _star(spark, source_dir)
    return quality.validation_report(star.src, star.params)


# ---- business rules -----------------------------------------------------------
def commercial_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.commercial_calendar(spark, _star(spark, source_dir).params)


def add_business_days(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return rules.add_business_days(star.src, star.params, n=3)


def price_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return rules.price_orders(star.src, star.params)


def dispatch_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return rules.dispatch_due_date(star.src, star.params)


def order_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses as of the end of June 2025, from the lifecycle timestamps."""
    star = _star(spark, source_dir)
    return rules.order_status_as_of(star.src, dt.datetime(2025, 6, 30, 23, 59, 59))


def survey_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.survey_schedule(_star(spark, source_dir).src)


def dormant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    p = star.params
    return rules.dormant_customers(star.src, p.snapshot, p.dormant_after_days,
                                   p.never_ordered_after_days)


def monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return scorecard.monthly_scorecard(star.src, star.params)


def category_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.category_hierarchy_paths(_star(spark, source_dir).src.product_category)


# ---- loads, exports and reports -----------------------------------------------
# These jobs write.  Output goes to a fresh folder under `spark.tillstar.output.dir`
# (or beside the session's checkpoint folder) so runs never overwrite each other.
def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return reader.source_load(spark, source_dir, _source_format(spark))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.source_profile(_star(spark, source_dir).src)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    target = os.path.join(files.output_root(spark), "warehouse")
    return warehouse.warehouse_build(spark, star.src, target, star.params)


def checked_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return warehouse.checked_load(spark, star.src, files.new_run_folder(spark, "checked"),
                                  star.params)


def quarantined_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quarantine.quarantined_load(spark, star.src, files.new_run_folder(spark, "quarantined"), star.params)


def _built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the warehouse layer by layer into a run folder and open its tables.

    Each layer is read back from Parquet before the next is built, so the 28
    tables are computed once instead of each recomputing the whole star.
    """
    star = _star(spark, source_dir)
    target = files.new_run_folder(spark, "warehouse")
    warehouse.warehouse_build(spark, star.src, target, star.params)
    return warehouse.published_tables(spark, target)


def table_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.table_export(_built_tables(spark, source_dir),
                                files.new_run_folder(spark, "export"))


def _exported(spark: SparkSession, source_dir: str) -> str:
    out = files.new_run_folder(spark, "export")
    exports.table_export(_built_tables(spark, source_dir), out)
    return out


def warehouse_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.warehouse_reload(spark, _exported(spark, source_dir))


def kpi_report_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    export_dir = _exported(spark, source_dir)
    return exports.kpi_report_exports(spark, export_dir, os.path.join(export_dir, "reports"))


# ---- streams ------------------------------------------------------------------
def _stream_folder(spark: SparkSession, name: str, source_dir: str, table: str, lookups: tuple[str, ...] = ()) -> str:
    """Where the stream of one table keeps its results and checkpoint, so that the next run resumes it.

    Streams know the files they have read by path alone.  So a run resumes only
    if all those files are unchanged, and so are the lookup tables that earlier
    results were made with; otherwise it reads everything again in a new folder.
    """
    path = _source_path(spark, source_dir.rstrip("/"), table)
    looked_up = [sorted(map(tuple, files.listing(spark, _source_path(spark, source_dir, t)).collect())) for t in lookups]
    source = hashlib.sha256(repr((path, looked_up)).encode()).hexdigest()[:16]
    root = os.path.join(files.output_root(spark), f"{name}-{source}")
    present = files.listing(spark, path).persist()
    earlier = files.matching(spark, os.path.join(root, "*"))
    run, new = os.path.join(root, f"{len(earlier):06d}"), present
    if earlier:
        read = spark.read.schema(present.schema).parquet(os.path.join(earlier[-1], "files"))
        if read.join(present, present.columns, "left_anti").isEmpty():
            run, new = earlier[-1], present.join(read, present.columns, "left_anti")
    new.coalesce(1).write.mode("append").parquet(os.path.join(run, "files"))
    present.unpersist()
    return run


def stream_active_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _stream_folder(spark, "stream-users", source_dir, "web_session")
    return streaming.stream_active_users_daily(
        spark, _source_path(spark, source_dir, "web_session"), os.path.join(run, "store"),
        os.path.join(run, "checkpoint"))


def stream_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _stream_folder(spark, "stream-sales", source_dir, "sales_order",
                         ("payment", "postal_address", "province", "retail_store"))
    return streaming.stream_sales_daily(
        spark, _source_path(spark, source_dir, "sales_order"), source_dir,
        os.path.join(run, "store"), os.path.join(run, "checkpoint"), fmt=_source_format(spark))


def stream_nps_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _stream_folder(spark, "stream-nps", source_dir, "nps_response")
    return streaming.stream_nps_daily(
        spark, _source_path(spark, source_dir, "nps_response"), os.path.join(run, "store"),
        os.path.join(run, "checkpoint"))


def incremental_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star loaded from the extract as of 2025-01-01, then upserted with the full one."""
    star = _star(spark, source_dir)
    return incremental.incremental_star_load(spark, star.src,
                                             files.new_run_folder(spark, "incremental"),
                                             dt.date(2025, 1, 1), star.params)


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.sales_by_store(_star(spark, source_dir))


def dispatch_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return findings.dispatch_on_time(star, rules.dispatch_due_date(star.src, star.params))


def carrier_delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return findings.carrier_delivery_time(_star(spark, source_dir))


# ---- customers and baskets ------------------------------------------------------
def sales_by_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.sales_by_traffic_source(_star(spark, source_dir))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_profile(_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(_star(spark, source_dir))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.sales_forecast(_star(spark, source_dir))


def nps_by_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.nps_by_experience(_star(spark, source_dir))


# ---- fulfilment and campaigns ---------------------------------------------------
def fulfilment_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment.fulfilment_backlog(_star(spark, source_dir))


def campaign_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.campaign_uplift(_star(spark, source_dir))
