"""Conversation repair against a search through all edits.  All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tillstar.llm import conversation_repair as repair
from tillstar.llm.conversation_repair import Edit, Repair, repair_audits, repair_edits, sorts_first

SCHEMA = "conv_id long, turn long, role string, text string, step string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", " ": " "}
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(rows):
    """(cost, audit, roles) of every repair with at most two insertions in a row; rows are (initial, fault)."""
    inserted = ["", *(p for n in (1, 2) for p in map("".join, itertools.product("ua", repeat=n)))]
    options = []
    for initial, fault in rows:
        extra = 3 if fault == "truncated" else 0
        own = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options += [[(3 * len(i), "I" * len(i), i) for i in inserted], own]
    options.append([(3 * len(i), "I" * len(i), i) for i in inserted])
    for choice in itertools.product(*options):
        roles = "".join(r for _, _, r in choice)
        if SOUND.fullmatch(roles):
            yield sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), roles


@pytest.mark.parametrize("settle", [False, True])
def test_cheapest_first_sorting_repair(settle):
    rng = random.Random(4)
    for _ in range(120):
        rows = [(rng.choice("suauat "), rng.choice([None, None, None, "blank", "truncated", "duplicate"])) for _ in range(rng.randint(0, 3))]
        found, done = Repair(), []
        for initial, fault in rows:
            found.read((0, ROLES[initial], ROLES[initial], "", fault), initial, fault)
            if settle:
                done += found.settled()
        done += found.finish()
        got = sum(e.cost for e in done), "".join(e.letter for e in done), "".join(e.role[:1] for e in done)
        assert got == min(all_repairs(rows)), rows


def test_long_audits_compare_like_strings_even_when_hashes_collide():
    rng = random.Random(5)
    for modulus in (2**61 - 1, 2):
        nodes = {"": Edit(None)}
        for _ in range(400):
            start = rng.choice(list(nodes))
            for letter in rng.choices("DIKR", k=rng.randint(1, 40)):
                nodes.setdefault(start + letter, Edit(nodes[start], letter, modulus=modulus))
                start += letter
        for a, b in (rng.choices(list(nodes), k=2) for _ in range(3000)):
            assert sorts_first(nodes[a], nodes[b]) == (a < b)


def test_open_repairs_of_a_long_conversation_stay_few():
    rng, found, longest = random.Random(6), Repair(), 0
    for n in range(5000):
        initial = rng.choice("uuaas")
        found.read((n, ROLES[initial], ROLES[initial], "Yes.", None), initial, rng.choice([None, None, "blank", "truncated"]))
        if n % 100 == 99:
            found.settled()
            longest = max([longest, *(e.depth for _, e in found.best.values())])
    assert longest < 60


def test_repaired_rows_and_audits(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."), (1, 5, "user", "No end"),
            (2, 0, "assistant", "   "), (3, None, None, None), (3, 2, "system", "Be kind."), (3, 3, "user", "Why?"),
            (4, 0, "user", "One."), (4, 1, "user", "Two.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    edits = repair_edits(df)
    got = {r.conv_id: tuple(r)[1:] for r in repair_audits(edits).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1] == (3, 0, 1, 1, 1, 8, "KKDD", sha("user:Hello there.\nassistant:Good day."))
    assert got[2] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert got[3] == (0, 1, 0, 0, 1, 7, "DKKI", sha("system:Be kind.\nuser:Why?\nassistant:"))
    assert got[4] == (0, 0, 0, 0, 1, 3, "KR", sha("user:One.\nassistant:Two."))
    kept = [(r.conv_id, r.role, r.text) for r in edits.where("edit <> 'D'").orderBy("conv_id", "step").collect()]
    assert kept[:2] == [(1, "user", "Hello there."), (1, "assistant", "Good day.")]
    assert kept[-2:] == [(4, "user", "One."), (4, "assistant", "Two.")]
    assert repair_audits(repair_edits(df.where("false"))).count() == 0


def test_result_does_not_depend_on_when_rows_settle(spark, monkeypatch):
    rng = random.Random(7)
    texts = ["Yes.", "No", "Maybe so!", "", " \n", "What?", "äöü."]
    rows = [(c, t, rng.choice(list(ROLES.values())), rng.choice(texts) + "." * rng.choice([0, t]), "") for c in range(3) for t in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = repair_audits(repair_edits(df)).orderBy("conv_id").collect()
    for conversation in expected:
        found, seen = Repair(), set()
        for c, t, role, text, _ in rows:
            if c == conversation.conv_id:
                fault = repair.fault_of(role, text, seen)
                found.read((t, role, role, text, fault), role[:1], fault)
        assert "".join(e.letter for e in found.finish()) == conversation.audit
