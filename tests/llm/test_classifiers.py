"""Classifiers against held-out rows and made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstar.llm.quality_ranking import MEASURES, document_quality_scores, fit_preferences, quality_scores
from tillstar.llm.tables import read_table
from tillstar.llm.toxicity import category_probabilities, train_chain, without_category


def test_quality_scores_hold_on_unseen_documents(spark):
    scores = document_quality_scores(spark, data_dir("sf0.01"))
    assert scores.count() == read_table(spark, data_dir("sf0.01"), "documents").count()
    labels = read_table(spark, data_dir("sf0.01"), "labels")
    unseen = scores.where("held_out").join(labels, "doc_id")
    right = unseen.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    assert scores.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.5)").isEmpty()


def test_every_label_takes_part_in_the_quality_model(spark):
    """Of 30,000 made-up rows, just 30 bad ones differ in the second measure, so only all of them can show it."""
    n = F.col("id")
    rows = spark.range(30_000).select(
        n.alias("doc_id"), (n % 3 != 0).cast("int").alias("quality"),
        *(F.when(n % 1000 == 0, 1.0).otherwise(0.0).alias(m) if i == 1 else ((n * (i + 7)) % 11 / 11).alias(m)
          for i, m in enumerate(MEASURES)))
    weights, border = fit_preferences(rows.where("m1 = 0 or quality = 0"))
    assert weights[1] < -1 and abs(weights[[0, *range(2, len(weights))]]).max() < 1
    assert fit_preferences(rows.where("m1 = 0 or quality = 0").repartition(7))[1] == pytest.approx(border, abs=0.002)


@pytest.fixture(scope="module")
def harsh(spark):
    """Made-up texts: a few made-up insults, always with endings of their own, mark the harsh ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(3, 9)))
    texts, marks = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randint(5, 200))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zotwurst", "quongle"]) + rng.choice(["", "en", "s."])
        texts.append(" ".join(words))
        marks.append(int(i % 4 == 0))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts + [None, "", " "])], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(i, m, None if i % 50 == 3 else m) for i, m in enumerate(marks) if i % 3], "doc_id long, bad int, mark int")
    return docs, labels, marks


def test_chain_finds_inflected_insults_in_unseen_texts(spark, harsh):
    docs, labels, marks = harsh
    chain = train_chain(docs, labels, {"first": F.col("bad") == 1, "toxic": F.col("mark") == 1})
    rows = {r.doc_id: r for r in category_probabilities(docs, chain).collect()}
    assert len(rows) == len(marks) + 3
    unseen = [i for i in range(len(marks)) if i % 3 == 0]
    assert sum((rows[i].toxic >= 0.5) == marks[i] for i in unseen) / len(unseen) > 0.97
    assert all(rows[i].toxic < 0.5 for i in range(len(marks), len(rows)))


def test_missing_labels_and_documents_have_defined_results(spark, harsh):
    docs, labels, _ = harsh
    none = labels.limit(0)
    chain = train_chain(docs, none, {"toxic": F.col("mark") == 1})
    assert max(r.toxic for r in category_probabilities(docs, chain).collect()) < 0.001
    assert without_category(docs, chain, "toxic").count() == docs.count()
    assert {r.score for r in quality_scores(docs, none.withColumnRenamed("bad", "quality")).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels.withColumnRenamed("bad", "quality")).count() == 0
