"""Removal of lines that repeat across documents.

Navigation bars, licence lines and other boilerplate recur in many documents
and teach a model nothing.  Lines are compared by a normalised key; a key
held by enough documents is removed from all of them but one, the document
with the largest id, so the passage itself is not lost.

Everything runs in the JVM.  Documents first reduce to the distinct key
digests they hold, which are counted with map-side aggregation.  The frequent
digests are written and joined back to line positions only, and the texts are
shuffled once, when each meets its own list of dropped positions.  A line that
a third of all documents hold makes a skewed join key.  Adaptive execution
splits it, which it can because both sides of that join are plain tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, written

# The six ASCII white-space characters.
_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII case and white space at the ends are ignored."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`docs` with repeated lines removed from `text`, plus `n_lines` and `n_dropped`.

    Keys of at least `min_chars` code points that at least `min_docs` different
    `doc_id`s hold lose every line except those in the largest of them.  Rows
    that share a `doc_id` count as one document, and each keeps its own lines.  A
    null text counts as one empty line and becomes an empty text, and an empty
    table stays empty.  Other columns pass through whatever their names,
    except that `n_lines` and `n_dropped` are replaced.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    # A short line gets no digest, so it can never be counted or dropped.
    digest = lambda key: F.when(F.length(key) >= min_chars, F.unhex(F.md5(key)))
    # Rows that repeat an id with another text have other lines at a position.
    version = F.xxhash64("text").alias("version")
    digests = docs.select("doc_id", version, F.transform(F.transform(lines, line_key), digest).alias("digests"))

    frequent = written(
        digests.select("doc_id", F.explode(F.array_distinct("digests")).alias("digest"))
        .where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs)
        .select("digest", "keeper"), "repeated-lines")
    dropped = (
        digests.select("doc_id", "version", F.posexplode("digests").alias("position", "digest"))
        .where(F.col("digest").isNotNull())
        .join(frequent, "digest")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("dropped_from"), F.col("version").alias("dropped_version"))
        .agg(F.collect_set("position").alias("dropped"))
    )

    # A row travels as one struct, so its columns cannot clash with the join's.
    rows = docs.drop("n_lines", "n_dropped").select(F.struct("*").alias("row"))
    lines = F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = (F.when(F.col("dropped").isNull(), F.coalesce(F.col("row.text"), F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")))
    return (
        rows.join(dropped, (F.col("row.doc_id") == F.col("dropped_from")) & (F.xxhash64("row.text") == F.col("dropped_version")), "left")
        .withColumn("lines", lines)
        .select(F.col("row").withField("text", text).alias("row"),
                F.size("lines").cast("long").alias("n_lines"),
                F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
        .select("row.*", "n_lines", "n_dropped")
    )


def line_dedup_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
