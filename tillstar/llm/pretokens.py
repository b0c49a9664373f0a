"""Splitting texts into pre-tokens exactly as a tokenizer file does, but faster.

A byte-pair tokenizer first cuts a text into pre-tokens (words, numbers,
punctuation, blanks) and then encodes each of them alone.  So a pre-token's
ids depend on nothing else, and work done once for it serves every place
where it occurs.

Texts of common Latin characters are cut by a standard-library pattern, which
is several times faster than the tokenizer's own pass.  Any other text is cut
by the tokenizer itself, so the result is the same for every text.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_LINE_WORDS = 200

# The tokenizers' split patterns for plain text, where Python's classes agree with Unicode's.
_PLAIN_PATTERNS = {
    "ByteLevel": r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+",
    "Sequence": r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+",
}
# Anything but ASCII, Latin letters and common punctuation.  Left out on purpose:
# separators U+001C-U+001F, superscripts and fractions, and the dotted capital I.
_NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ſ‐-‧€]")


class PreTokenizer:
    """Cuts texts into pre-tokens and encodes single pre-tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = re.compile(_PLAIN_PATTERNS[spec["pre_tokenizer"]["type"]])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, bytes] = {}  # ids of pre-tokens met by this process
        self.recurring: set[str] = set()  # those of them that were met again
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def split(self, text: str) -> list[str]:
        """The text's pre-tokens in order; a special token inside it is one of them."""
        if any(s in text for s in self.special):
            return [w for part in self.cut_special.split(text) if part
                    for w in ([part] if part in self.special else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        if not _NOT_PLAIN.search(text):
            return self.plain.findall(text.lower() if normalizer else text)
        if normalizer:
            text = normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pretokens, add_special_tokens=False)]

    def encode_words(self, pretokens: list[str]) -> list[bytes]:
        """Ids of each pre-token as little-endian 32-bit numbers, for a tokenizer that drops white space.

        Such pre-tokens can be encoded as lines of words, at half the cost of
        encoding each by itself.  Lines in which one is special or comes out
        as several are encoded singly.
        """
        found = []
        for first in range(0, len(pretokens), _LINE_WORDS):
            own = pretokens[first:first + _LINE_WORDS]
            line = self.tokenizer.encode(" ".join(own), add_special_tokens=False)
            place = line.word_ids
            if place.count(None) or not place or place[-1] != len(own) - 1 or not set(self.special).isdisjoint(own):
                found += [np.array(ids, "<u4").tobytes() for ids in self.encode(own)]
                continue
            data = np.array(line.ids, "<u4").tobytes()
            heads = [0, *(4 * (np.flatnonzero(np.diff(place)) + 1)).tolist(), len(data)]
            found += [data[a:b] for a, b in zip(heads, heads[1:])]
        return found

    def keep_recurring(self) -> None:
        """Forget the pre-tokens that were met only once, as most are, and give their memory back.

        The others are copied, so that they lie together; left in place, each
        would hold on to the memory around it.
        """
        kept = pickle.dumps({w: self.known[w] for w in self.recurring})
        self.known.clear()
        self.recurring.clear()
        self.known.update(pickle.loads(kept))

    def count(self, pretokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pretokens, add_special_tokens=False)]


@lru_cache(maxsize=2)
def pretokenizer(tokenizer_json: str) -> PreTokenizer:
    """One instance per worker process and tokenizer."""
    return PreTokenizer(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, read where the job starts and sent to the tasks.

    The folder defaults to the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
