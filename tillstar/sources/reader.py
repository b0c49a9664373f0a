"""Read the twelve source extracts with their declared schemas.

Columns are bound by name, never by position, and cast to the declared type
under ANSI rules, so a value that does not fit fails the read instead of
turning silently into NULL.  Values are passed through unchanged otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.csv_format import CSV_READ
from tillstar.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

class SourceError(RuntimeError):
    """A source table is missing or a column cannot be read as declared."""


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{table}.{fmt}")


def _bind(df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"{table}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema.

    The reader binds Parquet columns by name to the declared schema, so no
    schema-inference job runs; a stored type that cannot be read as the
    declared one fails at scan time.  `source_load` additionally checks each
    stored schema (missing and extra columns) before anything is built.
    """
    schema = schema or SOURCE_SCHEMAS[table]
    path = table_path(source_dir, table, fmt)
    try:
        if fmt == "csv":
            raw = spark.read.options(**CSV_READ).schema(schema).csv(path)
        else:
            raw = spark.read.format(fmt).schema(schema).load(path)
    except Exception as exc:  # surfaces missing paths with the table name
        raise SourceError(f"{table}: cannot read {path}: {exc}") from exc
    return raw


def schema_matches(actual: T.StructType, declared: T.StructType) -> bool:
    """True when every declared column is present with its type and nothing else is."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    return got == want


class Sources:
    """The twelve source tables as DataFrames, addressable by table name.

    Tables given by name are used as they are; the others are read by the
    loader the first time a job asks for them, so a job that needs three
    tables opens three.
    """

    def __init__(self, _loader=None, **tables: DataFrame):
        unknown = set(tables) - set(SOURCE_TABLES)
        if unknown:
            raise ValueError(f"unknown source tables: {sorted(unknown)}")
        self._tables = dict(tables)
        self._loader = _loader

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_TABLES:
            raise AttributeError(table)
        if table not in self._tables:
            if self._loader is None:
                raise SourceError(f"source table {table} is not available")
            self._tables[table] = self._loader(table)
        return self._tables[table]

    def __getitem__(self, table: str) -> DataFrame:
        return getattr(self, table)

    def items(self):
        return ((t, self[t]) for t in SOURCE_TABLES)

    def replace(self, **tables: DataFrame) -> "Sources":
        current = {t: self[t] for t in SOURCE_TABLES}
        current.update(tables)
        return Sources(**current)

    def register(self) -> None:
        """Expose each source as a temporary view named after its table."""
        for table, df in self.items():
            df.createOrReplaceTempView(table)


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 tables=SOURCE_TABLES) -> Sources:
    """Read every source table from `source_dir` (one `<table>.<fmt>` each)."""
    if set(tables) != set(SOURCE_TABLES):
        return Sources(**{t: read_table(spark, source_dir, t, fmt) for t in tables})
    return Sources(_loader=lambda t: read_table(spark, source_dir, t, fmt))


def source_load(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read all sources, register them as views and report rows and schema fit.

    One row per table: rows read (repeats included), declared column count and
    whether the stored schema equals the declared one.  A missing table or an
    unreadable column raises instead of returning rows.
    """
    rows = []
    sources = {}
    for table in SOURCE_TABLES:
        declared = SOURCE_SCHEMAS[table]
        path = table_path(source_dir, table, fmt)
        try:
            if fmt == "csv":
                raw = spark.read.options(**CSV_READ).schema(declared).csv(path)
            else:
                raw = spark.read.format(fmt).load(path)
        except Exception as exc:
            raise SourceError(f"{table}: cannot read {path}: {exc}") from exc
        ok = schema_matches(raw.schema, declared)
        bound = _bind(raw, table, declared)
        sources[table] = bound
        bound.createOrReplaceTempView(table)
        rows.append((table, len(declared.fields), ok))
    # One aggregate per table, unioned: every cast is evaluated, so a value
    # that cannot be read as its declared type fails the job here.
    counts = None
    for table, ncols, ok in rows:
        df = sources[table]
        checked = df.agg(
            F.count(F.lit(1)).alias("rows"),
            # Touch every column so unreadable values surface now.
            *[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)],
        ).select(
            F.lit(table).alias("table"), F.col("rows").cast("bigint").alias("rows"),
            F.lit(ncols).cast("int").alias("columns"), F.lit(ok).alias("schema_ok"),
        )
        counts = checked if counts is None else counts.unionByName(checked)
    return counts
