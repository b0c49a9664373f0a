"""Repeated-line removal and repetition rules against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import made_up_texts
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.quality_rules import repetition_quality

SCHEMA = "doc_id long, text string, digest int, row string, n_lines string"


@pytest.fixture(scope="module")
def rows():
    return [(i, t, 1, "r", "n") for i, t in enumerate(made_up_texts())]


def test_lines_drop_like_the_plain_version(spark, rows):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(
        str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    drop = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    expected = {}
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if drop.get(key(x), i) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    out = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "digest", "row", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()} == expected
    assert any(n for _, _, n in expected.values())


def test_repeated_ids_are_one_document_and_keep_their_own_lines(spark):
    shared, rare, own = "this line is in all documents", "this line is in two documents", "this line is in one document only"
    docs = [(1, f"{shared}\n{rare}"), (1, f"{own}\n{shared}"), (1, f"{own}\n{shared}"), (2, f"{shared}\n{rare}"), (3, shared), (4, None)]
    got = sorted((r.doc_id, r.text, r.n_dropped) for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == [(1, own, 1), (1, own, 1), (1, rare, 1), (2, rare, 1), (3, shared, 0), (4, "", 0)]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed


def test_repetition_measures_match_the_plain_version(spark, rows):
    out = repetition_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in out:
        assert tuple(r)[1:7] == plain_measures(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_longer_repeats_fail_a_text_and_fresh_prose_passes(spark):
    rng = random.Random(5)
    fresh = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400))
    passage = " ".join(fresh.split()[:40])
    out = repetition_quality(spark.createDataFrame([(1, fresh), (2, f"{fresh} {passage}\n{passage}")], "doc_id long, text string"))
    assert {r.doc_id: (r.base_failed, r.kept) for r in out.collect()} == {1: (False, True), 2: (False, False)}


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(none).count() == 0
    assert repetition_quality(none).count() == 0


def test_kept_text_is_hashed_as_utf8(spark):
    from pyspark.sql import functions as F
    row = drop_repeated_lines(spark.createDataFrame([(1, "é\nb", 1, "r", "n")], SCHEMA)).select(F.sha2("text", 256)).first()
    assert row[0] == hashlib.sha256("é\nb".encode()).hexdigest()
