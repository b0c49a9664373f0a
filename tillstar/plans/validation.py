"""Source validation as a run: write the rule report, then fail if any rule failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT, Params
from tillstar.operators import quality
from tillstar.sources.reader import read_sources


def run_source_validation(spark: SparkSession, source_dir: str, report_path: str,
                          params: Params = DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Evaluate every source rule, write the report, and raise if any rule failed.

    The report (one row per rule) is written as Parquet before the check, so a
    failing run still leaves its report behind.
    """
    report = quality.validation_report(read_sources(spark, source_dir, fmt), params)
    report.write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    failed = [r.rule for r in written.where(~F.col("passed")).select("rule").collect()]
    if failed:
        raise quality.DataQualityError(
            f"{len(failed)} source rules failed: {', '.join(sorted(failed))}")
    return written
