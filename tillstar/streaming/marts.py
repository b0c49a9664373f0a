"""Daily marts maintained from sources read as streams.

The streams read their table file by file, drop repeated ids with
Structured Streaming's own deduplication (ids are kept in the checkpointed
state store, so a copy arriving days later is still recognised), and hand
each micro-batch to `foreachBatch`, which writes that batch's contribution
(a "delta") to a folder named after the batch id.  The mart is the sum of
all deltas.

Restarts: Spark replays an unfinished batch with the same id and the same
rows, and every write of a batch overwrites that batch's own folder, so a
replay neither loses nor double counts.  Late rows simply add to the delta
of their own day; no watermark drops them.

Distinct users cannot be summed across batches, so the users stream also
keeps a store of first-seen (day, source, user) pairs, partitioned by day:
a batch adds a user to a day only if no earlier batch had them on that day,
and the anti join reads only the day partitions the batch touches.  The store
holds customers only: a session without one is a user of its own, which no
other session can repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT, TRAFFIC_SOURCE_LABELS, Params
from tillstar.functions.columns import check_not_label, div_double, map_label, year_month
from tillstar.functions.keys import spread
from tillstar.operators import dimensions as dims
from tillstar.operators.facts import loaded_orders, nps_category
from tillstar.sources import files
from tillstar.sources.csv_format import CSV_READ
from tillstar.sources.reader import read_table
from tillstar.sources.schemas import SOURCE_SCHEMAS

BATCH = "batch"


def _period(params: Params, col: str):
    start = F.lit(f"{params.period_start} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{params.period_end} 00:00:00").cast("timestamp_ntz")
    return (F.col(col) >= start) & (F.col(col) < end)


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not files.exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None):
    """A table read as a stream: a folder of Parquet or CSV files, or one such file."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    as_csv = path.endswith(".csv")
    if path.endswith(".parquet") or as_csv:
        # The file source treats a plain path as a folder; a glob that matches
        # exactly this one file lets it read a single file as the stream.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.options(**CSV_READ).csv(path) if as_csv else reader.parquet(path)


# ---- daily active users ---------------------------------------------------------
def active_users_from_deltas(spark: SparkSession, store: str) -> DataFrame:
    deltas = spark.read.parquet(os.path.join(store, "deltas"))
    return (deltas.groupBy("period", "source")
            .agg(F.sum("new_users").cast("bigint").alias("active_users"),
                 F.sum("sessions").cast("bigint").alias("sessions"))
            .where(F.col("sessions") > 0))


def stream_active_users_daily(spark: SparkSession, sessions_path: str, store: str,
                              checkpoint: str, params: Params = DEFAULT,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Run the sessions stream to the end of its input and return the daily mart."""
    label = params.total_label

    def process(batch: DataFrame, batch_id: int) -> None:
        cells = batch.where(_period(params, "started_at")).groupBy(
            F.to_date("started_at").alias("period"),
            check_not_label(map_label(F.coalesce(F.col("source"), F.lit(dims.UNKNOWN)),
                                      TRAFFIC_SOURCE_LABELS), label).alias("source"),
            "customer_id").agg(F.count(F.lit(1)).alias("sessions"))
        # Written once, so that the batch is read and its repeated ids are dropped only once.
        cells_path = os.path.join(store, "cells", f"{BATCH}={batch_id}")
        cells.write.mode("overwrite").parquet(cells_path)
        rows = batch.sparkSession.read.schema(cells.schema).parquet(cells_path)
        both = rows.withColumn("source", F.explode(F.array("source", F.lit(label))))
        known = F.col("customer_id").isNotNull()
        pairs = both.where(known).select(
            "period", "source", F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("user")).distinct()
        seen = _earlier_batches(spark, os.path.join(store, "users"), batch_id)
        if seen is not None:
            # The days a batch touches are bounded by the calendar; naming
            # them prunes the store to those day partitions.
            days = [r.period for r in rows.select("period").distinct().collect()]
            seen = seen.where(F.col("period").isin(days))
            pairs = pairs.join(seen.select("period", "source", "user"),
                               ["period", "source", "user"], "left_anti")
        pairs_path = os.path.join(store, "users", f"{BATCH}={batch_id}")
        # One task writes all pairs of a day, so a batch adds one file a day.  Streams
        # ignore the rebalance hint, and every task would write a file for every day.
        spread(pairs, "period").write.mode("overwrite").partitionBy("period").parquet(pairs_path)
        new_users = spark.read.schema(pairs.schema).parquet(pairs_path).groupBy("period", "source").agg(
            F.count(F.lit(1)).alias("new_customers"))
        sessions = both.groupBy("period", "source").agg(
            F.sum("sessions").alias("sessions"), F.sum(F.when(~known, F.col("sessions")).otherwise(0)).alias("visitors"))
        delta = sessions.join(new_users, ["period", "source"], "left").select(
            "period", "source", (F.coalesce("new_customers", F.lit(0)) + F.col("visitors")).alias("new_users"), "sessions")
        delta.write.mode("overwrite").parquet(os.path.join(store, "deltas", f"{BATCH}={batch_id}"))

    stream = read_stream(spark, sessions_path, "web_session", files_per_trigger).select(
        "session_id", "customer_id", "started_at", "source")
    _run(stream.dropDuplicates(["session_id"]), process, checkpoint)
    return active_users_from_deltas(spark, store)


# ---- daily sales --------------------------------------------------------------------
def sales_from_deltas(spark: SparkSession, store: str) -> DataFrame:
    deltas = spark.read.parquet(os.path.join(store, "deltas"))
    return (deltas.groupBy("date", "month", "channel", "province")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("sales").cast("double").alias("sales")))


def stream_sales_daily(spark: SparkSession, orders_path: str, source_dir: str, store: str,
                       checkpoint: str, params: Params = DEFAULT,
                       files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the orders stream to the end of its input and return the daily sales mart.

    Payments, addresses and provinces are static lookups read from `source_dir`.
    """
    payment = read_table(spark, source_dir, "payment", fmt)
    address = read_table(spark, source_dir, "postal_address", fmt)
    province = read_table(spark, source_dir, "province", fmt)
    stores = read_table(spark, source_dir, "retail_store", fmt)
    dim_province = dims.dim_province(province)
    dim_channel = dims.dim_channel(spark)
    dim_status = dims.dim_order_status(spark)
    names_channel = dim_channel.select("channel_key", F.col("name").alias("channel"))
    names_province = dim_province.select("province_key", F.col("name").alias("province"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only the batch's own payments matter.
        paid = payment.join(batch.select("order_id"), "order_id", "left_semi")
        orders = loaded_orders(batch, paid, address, dim_province, dim_channel, dim_status, retail_store=stores)
        sale = (orders.where(F.col("is_sale") & _period(params, "order_date"))
                .join(names_channel, "channel_key").join(names_province, "province_key"))
        delta = sale.groupBy(F.to_date("order_date").alias("date"),
                             year_month("order_date").alias("month"), "channel", "province").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"))
        delta.write.mode("overwrite").parquet(os.path.join(store, "deltas", f"{BATCH}={batch_id}"))

    stream = read_stream(spark, orders_path, "sales_order", files_per_trigger)
    _run(stream.dropDuplicates(["order_id"]), process, checkpoint)
    return sales_from_deltas(spark, store)


# ---- daily survey scores ------------------------------------------------------------
def nps_from_deltas(spark: SparkSession, store: str, params: Params = DEFAULT) -> DataFrame:
    """Scores per day and channel, and per day over all channels."""
    deltas = spark.read.parquet(os.path.join(store, "deltas"))
    label = params.total_label
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("promoters", "passives", "detractors", "responses")]
    cells = deltas.withColumn("channel", F.explode(F.array(check_not_label("channel", label), F.lit(label))))
    score = (F.col("promoters") - F.col("detractors")) * 100
    return cells.groupBy("period", "channel").agg(*sums).select(
        "period", "channel", "responses", "promoters", "passives", "detractors",
        div_double(score, "responses").alias("nps"))


def stream_nps_daily(spark: SparkSession, answers_path: str, store: str, checkpoint: str,
                     params: Params = DEFAULT, files_per_trigger: int | None = None) -> DataFrame:
    """Run the survey answers to the end of their input and return the daily mart."""
    channels = F.broadcast(dims.dim_channel(spark).select("channel_id", F.col("name").alias("channel")))

    def process(batch: DataFrame, batch_id: int) -> None:
        category = nps_category()
        delta = (batch.where(_period(params, "responded_at")).join(channels, "channel_id")
                 .groupBy(F.to_date("responded_at").alias("period"), "channel").agg(
                     F.count(F.lit(1)).alias("responses"),
                     F.count_if(category == "PROMOTER").alias("promoters"),
                     F.count_if(category == "PASSIVE").alias("passives"),
                     F.count_if(category == "DETRACTOR").alias("detractors")))
        delta.write.mode("overwrite").parquet(os.path.join(store, "deltas", f"{BATCH}={batch_id}"))

    stream = read_stream(spark, answers_path, "nps_response", files_per_trigger)
    _run(stream.dropDuplicates(["nps_id"]), process, checkpoint)
    return nps_from_deltas(spark, store, params)
