"""Repair of the turn structure of chat conversations by the cheapest edits.

A sound conversation is empty or alternates between user and assistant,
starting with the user and ending with the assistant, after at most one system
message.  Rows may be kept, given another role or deleted, and empty messages
may be inserted; blank and repeated rows have to go.  Of the cheapest repairs
the one whose audit, the string of edit letters, sorts first is chosen.

The search reads a conversation row by row and keeps the best audit for each
state that the repaired text can be in.  Audits share their beginnings: each is
a node linked to its parent, with links to its 2nd, 4th, 8th, ... ancestor and
a rolling hash.  To compare two audits of equal cost, the ancestor links find
their longest common prefix by its hash, and the letter after it decides.  A
hash only points to the place; that both continue the same node is checked.

Once all audits that are still in the race share a beginning, it is final and
leaves as rows.  So the texts of a long conversation are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_HASH_BASE, _HASH_MODULUS = 1_000_003, 2**61 - 1
# Rows after which the common beginning of all audits is looked for.
_SETTLE_AFTER = 128

# What the repaired conversation ends with so far, and the role that may follow.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_COMPLETE = (_NOTHING, _ASSISTANT)
_FOLLOWS = {"su", "ua", "au"}
# Two insertions lead to any state but the first, and one deletion makes up for
# the system message that only the first still allows.  What costs more than
# that above the cheapest audit cannot win.
_HOPELESS = 2 * INSERT_COST + DELETE_COST


class Edit:
    """One edit, linked to the edits before it."""

    __slots__ = ("ancestors", "cost", "depth", "hash", "letter", "role", "row")

    def __init__(self, parent: Edit | None, letter: str = "", role: str = "", cost: int = 0, row: tuple | None = None,
                 modulus: int = _HASH_MODULUS):
        self.letter, self.role, self.cost, self.row = letter, role, cost, row
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * _HASH_BASE + ord(letter)) % modulus if parent else 0
        self.ancestors = []
        step = parent
        while step is not None:  # the ancestor 2**k edits up has the next one 2**k further up
            self.ancestors.append(step)
            k = len(self.ancestors) - 1
            step = step.ancestors[k] if k < len(step.ancestors) else None

    @property
    def parent(self) -> Edit | None:
        return self.ancestors[0] if self.ancestors else None

    def up_to(self, depth: int) -> Edit:
        """The ancestor at a depth, or this edit itself."""
        edit = self
        while edit.depth > depth:
            edit = edit.ancestors[(edit.depth - depth).bit_length() - 1]
        return edit


def parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two audits differ; twice the same if one begins with the other."""
    depth = min(a.depth, b.depth)
    a, b = a.up_to(depth), b.up_to(depth)
    if a is b:
        return a, b
    for k in reversed(range(len(a.ancestors))):
        if k < len(a.ancestors) and a.ancestors[k].hash != b.ancestors[k].hash:
            a, b = a.ancestors[k], b.ancestors[k]
    while a.parent is not b.parent:  # equal hashes of different audits
        a, b = a.parent, b.parent
    return a, b


def sorts_first(a: Edit, b: Edit) -> bool:
    """Whether audit `a` comes before audit `b`."""
    x, y = parting(a, b)
    return x.letter < y.letter if x is not y else a.depth < b.depth


class Repair:
    """The cheapest audits of one conversation, one for each state it may be in."""

    def __init__(self):
        self.best: dict[int, tuple[int, Edit]] = {_NOTHING: (0, Edit(None))}
        self._insert()

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edit]], state: int, before: tuple[int, Edit], letter: str, role: str, cost: int,
               row: tuple | None) -> None:
        total = before[0] + cost
        known = best.get(state)
        if known is None or total <= known[0]:
            edit = Edit(before[1], letter, role, cost, row)
            if known is None or total < known[0] or sorts_first(edit, known[1]):
                best[state] = total, edit

    def _insert(self) -> None:
        """Offer empty messages after the audits so far, the cheapest audit first."""
        done = set()
        while len(done) < len(self.best):
            state = min(self.best.keys() - done, key=lambda s: self.best[s][0])
            done.add(state)
            role = _NEXT_ROLE[state]
            if _AFTER[role[0]] not in done:
                self._offer(self.best, _AFTER[role[0]], self.best[state], INSERT, role, INSERT_COST, None)
        least = min(cost for cost, _ in self.best.values())
        self.best = {s: found for s, found in self.best.items() if found[0] <= least + _HOPELESS}

    def read(self, row: tuple, initial: str, fault: str | None) -> None:
        """Take the next row of the conversation into account."""
        after: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, before in self.best.items():
            self._offer(after, state, before, DELETE, "", DELETE_COST, row)
            if fault in ("blank", "duplicate"):
                continue
            wanted = _NEXT_ROLE[state]
            if initial == wanted[0] or (initial == "s" and state == _NOTHING):
                self._offer(after, _AFTER[initial], before, KEEP, row[2], extra, row)
            self._offer(after, _AFTER[wanted[0]], before, REROLE, wanted, REROLE_COST + extra, row)
        self.best = after
        self._insert()

    def settled(self) -> list[Edit]:
        """The edits that all audits share, which are forgotten from then on."""
        tips = [edit for _, edit in self.best.values()]
        shared = tips[0]
        for tip in tips[1:]:
            x, y = parting(shared, tip)
            shared = x if x is y else x.parent
        copies = {id(shared): Edit(None)}
        for state, (cost, tip) in self.best.items():
            path = _edits(tip, shared)
            copy = copies[id(shared)]
            for edit in path:
                copy = copies.setdefault(id(edit), None) or Edit(copy, edit.letter, edit.role, edit.cost, edit.row)
                copies[id(edit)] = copy
            self.best[state] = cost, copy
        return _edits(shared)

    def finish(self) -> list[Edit]:
        """The rest of the best complete audit."""
        complete = [self.best[s] for s in _COMPLETE if s in self.best]
        cost, chosen = complete[0]
        for other, edit in complete[1:]:
            if other < cost or (other == cost and sorts_first(edit, chosen)):
                cost, chosen = other, edit
        return _edits(chosen)


def _edits(tip: Edit, after: Edit | None = None) -> list[Edit]:
    """The edits of an audit in order, without its root, or those after one of them."""
    path = []
    while tip is not after and tip.parent is not None:
        path.append(tip)
        tip = tip.parent
    return path[::-1]


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a row: blank, duplicate or truncated.  Notes the row in `seen`."""
    words = text.strip(WHITE)
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    if not words:
        return "blank"
    if repeated:
        return "duplicate"
    return None if words[-1] in SENTENCE_ENDS else "truncated"


_EDIT_FIELDS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                          ("old_role", pa.string()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string()),
                          ("cost", pa.int64())])
_EDIT_COLUMNS = ("conv_id long, step long, edit string, turn long, old_role string, fault string, role string, text string, "
                 "cost long")
_AUDIT_FIELDS = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                           ("audit", pa.string()), ("repaired_sha256", pa.string())])
_AUDIT_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired_sha256 string")


def _repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose rows arrive in order."""
    ready, current = [], None  # current: [conversation, its repair, rows seen, steps given out, rows not settled]

    def give(edits: list[Edit]) -> None:
        for e in edits:
            turn, old_role, _, text, fault = e.row or (None, None, None, "", None)
            ready.append((current[0], current[3], e.letter, turn, old_role, fault, *((None, None) if e.letter == DELETE else (e.role, text)), e.cost))
            current[3] += 1

    def flush() -> pa.RecordBatch:
        columns = list(zip(*ready, strict=True)) or [()] * len(_EDIT_FIELDS)
        ready.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDIT_FIELDS, strict=True)], schema=_EDIT_FIELDS)

    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if current is None or current[0] != conv_id:
                if current is not None:
                    give(current[1].finish())
                current = [conv_id, Repair(), set(), 0, 0]
            fault = fault_of(role, text, current[2])
            current[1].read((turn, role, role, text, fault), role[:1], fault)
            current[4] += 1
            if current[4] == _SETTLE_AFTER:
                current[4] = 0
                give(current[1].settled())
        yield flush()
    if current is not None:
        give(current[1].finish())
        yield flush()


def _audit_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation whose edits arrive in order."""
    class Audit:
        def __init__(self):
            self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            self.letters, self.digest, self.kept = [], hashlib.sha256(), 0
            self.cost = self.illegal = self.turns = 0
            self.first = self.last = self.initial = None

        def read(self, edit, turn, old_role, fault, role, text, cost):
            self.letters.append(edit)
            self.cost += cost
            if edit != INSERT:
                if fault:
                    self.faults[fault] += 1
                if self.initial is not None and self.initial + old_role[:1] not in _FOLLOWS:
                    self.illegal += 1
                self.initial = old_role[:1]
                if turn is not None and turn != self.last:
                    self.first = turn if self.first is None else self.first
                    self.last = turn
                    self.turns += 1
            if edit != DELETE:
                self.digest.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                self.kept += 1

        def row(self, conv_id):
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(_AUDIT_FIELDS)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _AUDIT_FIELDS, strict=True)], schema=_AUDIT_FIELDS)

    current, audit = None, None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "old_role", "fault", "role", "text", "cost")), strict=True):
            if audit is None or conv_id != current:
                if audit is not None:
                    done.append(audit.row(current))
                current, audit = conv_id, Audit()
            audit.read(*edit)
        yield batch_of(done)
    if audit is not None:
        yield batch_of([audit.row(current)])


def repair_edits(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    Reads `conv_id`, `turn`, `role` and `text`; a null role or text counts as
    one blank, and other columns are not read.  Rows are taken by turn, those
    without one first, and equal turns by role and text.  A role is known by its
    initial (s, u, a); any other has to be changed or deleted.

    One row per edit: `step` counts from 0, `edit` is K (kept), R (other role), D
    (deleted) or I (inserted), `turn`, `old_role` and `fault` describe the row
    before the edit and are null for insertions, and `role` and `text` are those
    of the repaired row, null for deletions.  The rows that are not deleted are
    the repaired conversation.  An empty table gives an empty result.

    A conversation is read by one task as a stream.  Besides the rows whose
    repair is still open, the task remembers 16 bytes for each different row of
    the conversation.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair_stream, _EDIT_COLUMNS)


def repair_audits(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of `repair_edits`, used as it comes.

    `gaps` counts missing turn numbers, `blank`, `duplicate` and `truncated` rows
    by their first fault, and `illegal` neighbours whose roles may not follow
    each other, all before the repair.  `cost` and `audit` describe the edits.
    `repaired_sha256` is the digest of the repaired rows as lines `role:text`.
    """
    return edits.mapInArrow(_audit_stream, _AUDIT_COLUMNS)
