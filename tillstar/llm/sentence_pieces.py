"""Encoding and decoding texts with a SentencePiece byte-pair model, in numpy.

Words are cut into pieces by a Viterbi pass.  Words of equal length advance
together, one character at a time.  At each position the hashes of all
substrings that end there are looked up among the sorted hashes of the pieces,
the best allowed piece is taken, and its start is kept as the way back.

A byte-pair model does not look for the best sum of scores: it merges the best
pair of neighbours again and again.  What it returns is the one segmentation
in which no two neighbours would have been merged across their border.  So
the pass allows a piece only after a last piece that it can stand next to, and
the result equals the library's.  Whether two pieces can be neighbours follows
from undoing their merges, latest first.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tillstar.llm.tables import read_table

_SPACE = "▁"
# No piece holds a space after another character, or a line break.
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")
_NEVER = np.int64(1 << 40)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Words that advance together, and distinct words a worker process remembers.
_TOGETHER, _VOCABULARY_SIZE = 4096, 1_000_000
# Bytes of text whose new words are collected before they are cut.
_TEXT_BYTES = 8_000_000


def _value(code_points: np.ndarray) -> np.ndarray:
    x = (code_points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _last_merge(text: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge makes `text` a single piece, if merging does."""
    parts, last = list(text), None
    while len(parts) > 1:
        pairs = [(rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(pairs)
        if best == _NEVER:
            return None
        last = parts[i], parts[i + 1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return last


class PieceModel:
    """The pieces of a model, made once and sent to the tasks.

    Each piece has a hash, a length, a rank (the order in which merges are
    done, -1 for single characters) and the two pieces it is merged from.  The
    entry after the last piece stands for any character without a piece.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        usual = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i)
                                                or processor.is_unknown(i) or processor.is_unused(i))]
        order = {names[i]: r for r, i in enumerate(sorted(usual, key=lambda i: (-processor.get_score(i), i)))}
        ids = {names[i]: i for i in usual}
        self.bytes = [names[i].replace(_SPACE, " ").encode() for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            if processor.is_byte(i):
                value = int(names[i][1:-1], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
            elif processor.is_control(i):
                self.bytes[i] = b""
        self.unknown = size
        self.length, self.rank = np.ones(size + 1, np.int64), np.full(size + 1, -1, np.int64)
        self.left, self.right = np.full(size + 1, -1, np.int64), np.full(size + 1, -1, np.int64)
        self.hash = np.zeros(size + 1, np.uint64)
        found = []
        for i in usual:
            name = names[i]
            merged = _last_merge(name, order) if len(name) > 1 else None
            if len(name) > 1 and (merged is None or any(len(part) > 1 and part not in ids for part in merged)):
                continue  # merging never makes this piece
            found.append(i)
            self.length[i] = len(name)
            self.hash[i] = self.hashes(np.array([[ord(c) for c in name]]))[0, -1]
            if merged:
                self.rank[i] = order[name]
                self.left[i], self.right[i] = (ids.get(part, size) for part in merged)
        self.ids = np.array(sorted(found, key=lambda i: self.hash[i]), np.int64)
        self.keys = self.hash[self.ids]
        self.longest = int(self.length.max())
        self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * self.longest, _BASE)]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.known: dict[str, bytes] = {}

    def hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hashes of the beginnings of equally long words, from empty to whole."""
        values = _value(code_points)
        found = np.zeros((len(values), values.shape[1] + 1), np.uint64)
        for i in range(values.shape[1]):
            found[:, i + 1] = found[:, i] * _BASE + values[:, i]
        return found

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        near = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, hashes[near]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[near]
        found[near[hit]] = self.ids[place[hit]]
        return found

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model would leave the border between two pieces open."""
        pairs, back = np.unique(left * (self.unknown + 1) + right, return_inverse=True)
        x, y = pairs // (self.unknown + 1), pairs % (self.unknown + 1)
        open_ = np.ones(len(pairs), bool)
        until_x, until_y = np.full(len(pairs), _NEVER), np.full(len(pairs), _NEVER)
        at = np.arange(len(pairs))
        while len(at):
            # x and y touch until one of them is merged away from the border.
            joint = self.find(self.hash[x] * self.powers[self.length[y]] + self.hash[y])
            joint[(x == self.unknown) | (y == self.unknown)] = -1
            when = np.where(joint < 0, _NEVER, self.rank[joint])
            merged = (when < until_x) & (when <= until_y)  # of equal merges the leftmost is done first
            open_[at[merged]] = False
            go_on = ~merged & ((self.left[x] >= 0) | (self.left[y] >= 0))
            at, x, y, until_x, until_y = at[go_on], x[go_on], y[go_on], until_x[go_on], until_y[go_on]
            undo_y = self.rank[y] >= self.rank[x]
            until_y, y = np.where(undo_y, self.rank[y], until_y), np.where(undo_y, self.left[y], y)
            until_x, x = np.where(undo_y, until_x, self.rank[x]), np.where(undo_y, x, self.right[x])
        return open_[back]

    def cut(self, code_points: np.ndarray) -> np.ndarray:
        """Pieces of equally long words, one row each, filled up with -1 at the front."""
        count, length = code_points.shape
        hashes = self.hashes(code_points)
        last, start = np.full((count, length + 1), -1, np.int64), np.zeros((count, length + 1), np.int64)
        for i in range(1, length + 1):
            sizes = range(1, min(i, self.longest) + 1)
            pieces = np.stack([self.find(hashes[:, i] - hashes[:, i - n] * self.powers[n]) for n in sizes], 1)
            pieces[pieces[:, 0] < 0, 0] = self.unknown
            word, size = np.nonzero(pieces >= 0)
            piece, begin = pieces[word, size], i - 1 - size
            allowed = begin == 0
            allowed[~allowed] = self.neighbours(last[word[~allowed], begin[~allowed]], piece[~allowed])
            score = np.full(pieces.shape, -1)
            score[word[allowed], size[allowed]] = size[allowed]
            best = score.argmax(1)
            last[:, i], start[:, i] = pieces[np.arange(count), best], i - 1 - best
        found = np.full((count, length), -1, np.int64)
        at, rows = np.full(count, length), np.arange(count)
        for column in range(length - 1, -1, -1):
            going = at > 0
            found[going, column] = last[rows[going], at[going]]
            at[going] = start[rows[going], at[going]]
        return found

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words, as 32-bit numbers."""
        if len(self.known) > _VOCABULARY_SIZE:
            self.known.clear()
        words.sort(key=len)
        first = 0
        while first < len(words):
            size = len(words[first])
            end = first + 1
            while end < len(words) and len(words[end]) == size and end - first < _TOGETHER:
                end += 1
            own = words[first:end]
            pieces = self.cut(np.frombuffer("".join(own).encode("utf-32-le"), np.uint32).reshape(len(own), size))
            used = pieces >= 0
            ids, ends = pieces[used].astype("<i4").tobytes(), np.cumsum(4 * used.sum(1)).tolist()
            self.known.update(zip(own, map(ids.__getitem__, map(slice, [0, *ends], ends))))
            for i in np.flatnonzero((pieces == self.unknown).any(1)).tolist():
                self.known[own[i]] = self._with_bytes(own[i], pieces[i, used[i]]).astype("<i4").tobytes()
            first = end

    def _with_bytes(self, word: str, row: np.ndarray) -> np.ndarray:
        """Replace each character without a piece by its bytes' pieces."""
        found, at = [], 0
        for piece in row.tolist():
            found += self.byte_ids[list(word[at].encode())].tolist() if piece == self.unknown else [piece]
            at += int(self.length[piece])
        return np.array(found)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end marks."""
        words = [_WORD.findall(f"{_SPACE}{t.replace(' ', _SPACE)}") if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            self.learn(new)
            # Clearing the memory may have dropped words that these texts need too.
            if missing := set().union(*words).difference(self.known):
                self.learn(list(missing))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4") for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


# The model that a worker process has used, by the digest of its file.
_MODELS: dict[str, PieceModel] = {}


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id`, the `ids` of each text, their number `n_pieces`, and whether they decode to the text again.

    A null text counts as empty and has no pieces.  Only a text that holds the
    model's own mark for a space comes back changed.  Repeated rows are
    encoded row by row, an empty table gives an empty result, and columns
    other than `doc_id` and `text` are not read.
    """
    prepared, digest = PieceModel(model), hashlib.sha256(model).hexdigest()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the words it has met for its next task.
        own = _MODELS.setdefault(digest, prepared)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // _TEXT_BYTES
            firsts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for first, end in zip(firsts, [*firsts[1:], len(batch)]):
                part = texts[first:end].to_pylist()
                ids = own.encode(part)
                sizes = [len(x) for x in ids]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:end],
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids))),
                    pa.array(sizes, pa.int64()), pa.array([own.decode(x) == t for x, t in zip(ids, part)]),
                ], names=["doc_id", "ids", "n_pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_pieces long, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """`doc_id` and the `text` of each row's `ids`; null ids give an empty text."""
    prepared = PieceModel(model)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [prepared.decode(np.array(ids or [], np.int64)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's piece ids by the byte-pair model that TOKENIZER_DIR holds."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return encode_documents(read_table(spark, source_dir, "documents"), f.read())
