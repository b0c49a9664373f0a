"""Personal data against Python patterns; all names and numbers are made up for the test."""

import random
import re

import pytest

from tillstar.llm.personal_data import KINDS, find_personal_data, learn_cells, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                  "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if ok:
                found.append((kind, m.start(), m.end()))
    return found


def card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    make = [
        lambda: f"{rng.choice('abc')}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
        lambda: ".".join(str(rng.randint(0, 290)) for _ in range(rng.choice([4, 4, 4, 5, 8]))),
        lambda: card(rng), lambda: "-".join(re.findall("....", card(rng))),
        lambda: f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}",
        lambda: "".join(rng.choices("0123456789 -.+()@a%é😀﷐﷑", k=rng.randint(1, 60))),
        lambda: "prose about nothing", lambda: "".join(rng.choices("ab.@%", k=30)),
    ]
    texts = [rng.choice(["", " ", ", ", "\n"]).join(rng.choice(make)() for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", "a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "x" * 900, "1" * 900, "a.b@" * 300, "+1" * 300, "1.2." * 300]
    texts += ["tail " + texts[0]] * 2
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")


def test_strict_spans_equal_the_python_patterns(docs):
    for r in find_personal_data(docs, []).collect():
        assert [tuple(s) for s in r.strict] == plain(r.text), r.text[:200]
        assert r.spans == r.strict


def test_long_runs_take_linear_time(spark):
    """Python's patterns would need hours for these."""
    texts = ["x" * 300_000, "1" * 300_000, "+1" * 100_000, "1.2.3.4 " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.strict) for r in find_personal_data(docs, []).collect()} == {0: 0, 1: 0, 2: 0, 3: 3_000}


def test_texts_with_very_many_finds(spark):
    """Server logs hold an address on every line; these are made up for the test."""
    address = lambda i: f"10.{i // 65536}.{i // 256 % 256}.{i % 256}"
    texts = ["\n".join(f"é {address(i)} ok" for i in range(100_000)), "no address"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learn_cells(docs)
    every_cell = list(range(4 * 21 * 6 * 2 * 2 * 2 * 2))
    found = find_personal_data(docs, every_cell).where("doc_id = 0").first()
    assert [tuple(s) for s in found.strict] == plain(texts[0]) and len(found.strict) == 100_000
    assert set(found.strict) <= set(found.spans)
    assert [r.text for r in redact(docs, []).orderBy("doc_id").collect()] == [
        "\n".join(["é [ip] ok"] * 100_000), "no address"]


def test_learned_spans_extend_the_strict_ones(spark):
    rng = random.Random(9)
    numbers = [card(rng) for _ in range(400)]
    typo = numbers[0][:-1] + str((int(numbers[0][-1]) + 1) % 10)
    texts = [f"Pay by card {n} today, order {rng.randint(10**7, 10**8)}." for n in numbers] + [f"Pay by card {typo} today."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cells = learn_cells(docs)
    last = find_personal_data(docs, cells).where(f"doc_id = {len(numbers)}").first()
    assert last.strict == [] and [tuple(s) for s in last.spans] == [("card", 12, 28)]
    assert {r.text for r in redact(docs, cells).where("doc_id >= 399").collect()} == {
        re.sub(r"\d{16}", "[card]", texts[399]), "Pay by card [card] today."}


def test_redaction_leaves_no_strict_find_and_other_text_alone(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = redact(docs, [])
    assert out.columns == docs.columns
    for r in out.collect():
        expected, at, text = "", 0, texts[r.doc_id]
        for start, end, kind in sorted((s, e, k) for k, s, e in plain(text)):
            if start >= at:
                expected += text[at:start] + f"[{kind}]"
            at = max(at, end)
        assert r.text == (None if text is None else expected + text[at:])


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert learn_cells(none) == []
    assert find_personal_data(none, []).count() == 0 and len(KINDS) == 4
