"""From raw documents to training sequences.

Each stage takes the documents that the stage before it kept.  All stages but
the last return the columns of `documents`; the last returns packed sequences.
Stages are written as Parquet in between, so none repeats another's work and a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.near_dedup import one_of_each_group
from tillstar.llm.packing import pack_documents
from tillstar.llm.personal_data import learn_cells, redact
from tillstar.llm.pretokens import tokenizer_file
from tillstar.llm.tables import read_table, written
from tillstar.llm.toxicity import document_chain, without_category


def _with_new_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of `documents`, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return without_category(docs, document_chain(spark, docs, sf_dir), "toxic")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share from all of them but one."""
    return _with_new_text(drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_new_text(redact(docs, learn_cells(docs)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
