"""The stages one after another on the smallest tables."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tillstar.llm.tables import read_table, written


def test_stages_hand_on_documents_and_take_effect(spark):
    docs = raw = read_table(spark, data_dir("sf0.001"), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir("sf0.001")), "stage")
        assert docs.dtypes == raw.dtypes
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    before = {r.doc_id: r.text for r in raw.collect()}
    assert kept["toxicity"].items() <= before.items()
    assert kept["line dedup"].keys() == kept["toxicity"].keys()
    assert kept["near dedup"].items() <= kept["line dedup"].items()
    texts = [t for t in kept["near dedup"].values() if t.strip()]
    assert len(texts) == len(set(texts))
    assert kept["personal data"].keys() == kept["near dedup"].keys()
    assert not any(re.search(r"[a-z0-9]@[a-z0-9]+\.com", t) for t in kept["personal data"].values())
    assert docs.where(F.col("n_chars") != F.length("text")).isEmpty()

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.001"))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["personal data"])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
