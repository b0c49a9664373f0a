"""CSV exports of the warehouse, their reload, and the KPI report files.

Each table becomes a folder `<table>.csv` of headed CSV part files written
in parallel (one part per task, never funnelled through one task).  Row
counts are observed during the write itself, so counting costs no second
pass.  Reloading binds every file to the table's declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT, Params
from tillstar.operators import kpis
from tillstar.operators.star import Star
from tillstar.plans.warehouse import WarehouseMissing, conform, write_side_by_side
from tillstar.sources import files
from tillstar.sources.csv_format import CSV_READ, CSV_WRITE
from tillstar.sources.schemas import WAREHOUSE_TABLES, warehouse_schema


def csv_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, f"{name}.csv")


def write_csv(df: DataFrame, path: str) -> int:
    """Write a headed CSV folder (replacing an earlier one) and return its data rows."""
    obs = Observation(f"rows_{abs(hash(path))}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .options(**CSV_WRITE).csv(path)
    return int(obs.get["rows"])


def query_export(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Save any query result as a headed CSV and read it back.

    Returns the re-read DataFrame (bound to the result's own schema) and the
    number of data rows in the file, counted from the file itself.
    """
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    back = df.sparkSession.read.options(**CSV_READ).schema(df.schema).csv(path)
    return back, back.count()


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(warehouse_schema(table)).csv(path)


def table_export(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to `out_dir/<table>.csv`; return (table, rows written)."""
    spark = next(iter(tables.values())).sparkSession
    rows = write_side_by_side(tables, lambda name, df: write_csv(conform(df, name), csv_path(out_dir, name)))
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


def reload_tables(spark: SparkSession, export_dir: str,
                  tables=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Every exported table read back with its declared schema; fails when one is missing."""
    missing = [t for t in tables if not files.exists(spark, csv_path(export_dir, t))]
    if missing:
        raise WarehouseMissing(f"warehouse not built: missing {', '.join(missing)}")
    return {t: read_csv(spark, csv_path(export_dir, t), t) for t in tables}


def warehouse_reload(spark: SparkSession, export_dir: str) -> DataFrame:
    """(table, rows read) for every exported table."""
    tables = reload_tables(spark, export_dir)
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Report files: report name -> (file name, mart) pairs.
REPORTS = (
    ("sales_daily", (("sales_daily", "mart_sales_daily"),)),
    ("sales_province", (("sales_province", "mart_sales_province"),)),
    ("ticket_monthly", (("ticket_monthly", "mart_ticket_monthly"),)),
    ("active_users", (("active_users_daily", "mart_active_users_daily"),
                      ("active_users_monthly", "mart_active_users_monthly"))),
    ("nps", (("nps_daily", "mart_nps_daily"), ("nps_monthly", "mart_nps_monthly"))),
    ("product_rank_monthly", (("product_rank_monthly", "mart_product_rank_monthly"),)),
)


def headline_figures(tables: dict[str, DataFrame], params: Params) -> dict[str, DataFrame]:
    """The headline queries, computed from a reloaded warehouse.

    Each is aggregated to totals, provinces or the latest ranks.
    """
    star = Star(tables["fact_sales_order"].sparkSession, None, params, tables=tables)
    return {
        "sales_total": kpis.sales_total(star),
        "sales_by_province": tables["mart_sales_province"].groupBy("province").agg(
            F.sum("sales").alias("sales"), F.sum("orders").alias("orders")),
        "avg_monthly_active_users": kpis.avg_monthly_active_users(
            tables["mart_active_users_monthly"], params.total_label),
        "nps_total": kpis.nps_total(star),
        "latest_product_ranks": kpis.latest_product_ranks(tables["mart_product_rank_monthly"]),
    }


def kpi_report_exports(spark: SparkSession, export_dir: str, report_dir: str,
                       params: Params = DEFAULT, print_headlines: bool = True) -> DataFrame:
    """Reload the warehouse, write the six KPI reports and count them by reading back."""
    tables = reload_tables(spark, export_dir)
    rows = []
    for report, parts in REPORTS:
        total = 0
        for file_name, mart in parts:
            path = csv_path(report_dir, file_name)
            write_csv(tables[mart], path)
            total += read_csv(spark, path, mart).count()
        rows.append((report, total))
    if print_headlines:
        for name, df in headline_figures(tables, params).items():
            print(f"{name}: {[r.asDict() for r in df.collect()]}")
    return spark.createDataFrame(rows, "report string, rows bigint")
