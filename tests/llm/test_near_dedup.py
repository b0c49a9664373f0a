"""Near-duplicate groups against all pairs compared one by one."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm.components import connected
from tillstar.llm.near_dedup import near_duplicate_groups, one_of_each_group, shingle_frequencies, spanning_forest
from tillstar.llm.shingles import Shingles, sample


def components_of(pairs, nodes):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up prose: families of edited copies, exact copies, shared boilerplate and texts without words."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    boilerplate = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", None, "two words", "Two  words", "other two"]
    for family in range(60):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 60]) * len(base) // 120):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + (f"\n{boilerplate}" if family % 7 == 0 and len(base) == 400 else ""))
    rng.shuffle(texts)
    bags = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    similar = {(a, b): len(bags[a] & bags[b]) / max(1, len(bags[a] | bags[b])) for a, b in combinations(range(len(texts)), 2)
               if bags[a] & bags[b]}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert found.keys() == set(range(len(texts)))
    assert all(found[g] == g and g <= i for i, g in found.items())
    # Weights move a similarity a little, so only pairs clear of the limit are certain.
    surely = components_of([p for p, s in similar.items() if s >= 0.84], found)
    perhaps = components_of([p for p, s in similar.items() if s >= 0.74], found)
    assert [i for i in found if found[surely[i]] != found[i]] == []
    assert [i for i in found if perhaps[found[i]] != perhaps[i]] == []


def test_near_copies_that_are_half_a_shared_passage(spark):
    """Made-up prose: a passage in a third of the texts makes up just over and just under half of two near copies."""
    rng = random.Random(3)
    prose = lambda words: ["".join(rng.choices("abcdefghij", k=7)) for _ in range(words)]
    own, passage = prose(196), prose(208)
    texts = [own + passage, own + passage[:200] + prose(8)]
    texts += [prose(196) + passage for _ in range(60)] + [prose(30) for _ in range(120)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert found == {**{i: i for i in range(len(texts))}, 1: 0}


def test_repeated_ids_lose_copies_only(spark):
    copied, own, edited = "a text that is there twice", "words of its own in here", " ".join(f"w{i}" for i in range(200))
    rows = [(0, copied), (1, copied), (1, own), (2, "a whole row that repeats"), (2, "a whole row that repeats"),
            (3, None), (3, None), (4, edited), (4, edited + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in one_of_each_group(docs).collect()]
    assert sorted(r for r in found if r[0] not in (3, 4)) == [(0, copied), (1, own), (2, "a whole row that repeats")]
    assert sorted(r[0] for r in found) == [0, 1, 2, 3, 4]


def test_document_frequencies_do_not_depend_on_batches(spark):
    """A phrase in 21 of the first 1,000 texts and in one of the next 1,000 is in 1.1% of all."""
    texts = [f"text number {i} of them all" for i in range(2000)]
    for i in [*range(0, 210, 10), 1500]:
        texts[i] = "five words in many texts"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    try:
        assert shingle_frequencies(docs, 2000).documents.tolist() == [22]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_empty_table_and_table_without_duplicates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    two = spark.createDataFrame([(7, "a b c d e f"), (9, "g h i j k l")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(two).collect()} == {(7, 7), (9, 9)}


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    shingles = Shingles(np.zeros(500, int), np.sort(rng.choice(1 << 40, 500, False)).astype(np.uint64), np.ones(500))
    left = rng.uniform(1, 5, 500)
    right = left * rng.choice([1, 1, 1, 0.3], 500)
    same = np.mean(sample(shingles, left, 3000)[1] == sample(shingles, right, 3000)[1])
    assert abs(same - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_spanning_forest_connects_the_same_groups_by_fewer_links():
    rng = np.random.default_rng(5)
    i, j = rng.integers(0, 300, (2, 400))
    kept = spanning_forest(i, j, rng.integers(0, 9, 400), np.arange(300))
    every, few = (components_of(zip(i[k].tolist(), j[k].tolist()), range(300)) for k in (slice(None), kept))
    assert every == few
    assert len(kept) == 300 - len(set(every.values()))


def test_long_chains_become_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(900, 901)], "a long, b long"))
    assert {r.node: r.component for r in connected(links).collect()} == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}
