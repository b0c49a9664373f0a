"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.keys import ensure_checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table, a Parquet file or folder, by any path Spark can read."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once into the shared checkpoint folder and read it back.

    Later stages then start from files that outlive a lost executor, and
    several of them can read the rows without computing them again.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
