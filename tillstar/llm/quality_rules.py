"""Rule-based quality filter that measures how much of a text repeats itself.

Machine-made and scraped junk says the same thing again and again.  For
several n-gram lengths, the share of characters that lie inside n-grams found
more than once in the text is measured, and the share inside repeated lines.
A text fails when any share passes its limit, when it has too few words, or
when most of its words lie in repeated three-word windows.

Each text is judged alone, so the job is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.hashing import Words, blocks, find_words, mix, ngram_hashes, prefix_sums, substring_hashes
from tillstar.llm.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_WINDOW_PERCENT = 50
# Largest share of a text's word characters inside repeated n-grams, by n-gram length.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
    "ngram_share": pa.float64(), "line_share": pa.float64(),
}
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ngram_share double, line_share double")


def _found_again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[place] == keys


def _in_repeated_ngrams(words: Words, text: np.ndarray, n: int, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(words inside an n-gram that its text repeats, first words of those n-grams).

    A repeated n-gram starts with a repeated shorter one, so only starts in
    `among`, found for a shorter length, need a look.
    """
    first, keys = ngram_hashes(words, n)
    if among is not None:
        near = among[first]
        first, keys = first[near], keys[near]
    again = _found_again(mix(keys + text[first].astype(np.uint64)))
    starts = np.zeros(len(words.hash), bool)
    starts[first[again]] = True
    so_far = prefix_sums(starts.astype(np.int64))
    here = np.arange(len(starts))
    return so_far[1:] > so_far[np.maximum(here + 1 - n, 0)], starts


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of SCHEMA for the texts of one block."""
    words = find_words(data, offsets)
    text, count = words.text, len(offsets) - 1
    per_text = lambda values: np.bincount(text, values, count)
    chars_before = prefix_sums(((data & 0xC0) != 0x80).astype(np.int64))
    word_chars = chars_before[words.end] - chars_before[words.start]
    total_chars = per_text(word_chars)
    n_words = np.diff(words.bounds)

    # Lines end at a newline or with their text; only those with a word count.
    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    ends_with_break = data[line_end - 1] == 0x0A if len(line_end) else np.zeros(0, bool)
    line_end = line_end - ends_with_break
    word_at = np.searchsorted(words.start, line_start), np.searchsorted(words.start, line_end)
    full = word_at[1] > word_at[0]
    line_start, line_end, word_at = line_start[full], line_end[full], (word_at[0][full], word_at[1][full])
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    line_keys = mix(substring_hashes(words.prefix, line_start, line_end) + line_text.astype(np.uint64))
    copies = np.ones(len(line_keys), bool)
    copies[np.unique(line_keys, return_index=True)[1]] = False
    chars_to = prefix_sums(word_chars)
    line_chars = chars_to[word_at[1]] - chars_to[word_at[0]]

    in_windows, starts = _in_repeated_ngrams(words, text, 3, None)
    n_repeat = per_text(in_windows).astype(np.int64)
    safe_total = np.maximum(total_chars, 1)
    ngram_share, too_much = np.zeros(count), np.zeros(count, bool)
    for n, limit in MAX_NGRAM_SHARE.items():
        inside, starts = _in_repeated_ngrams(words, text, n, starts)
        share = per_text(word_chars * inside) / safe_total
        ngram_share = np.maximum(ngram_share, share)
        too_much |= share > limit
    line_share = np.bincount(line_text, line_chars * copies, count) / safe_total
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_WINDOW_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": total_chars.astype(np.int64),
        "n_symbols": np.diff(prefix_sums(_SYMBOL[data].astype(np.int64))[offsets]),
        "n_dup_lines": np.bincount(line_text, copies, count).astype(np.int64),
        "n_repeat_words": n_repeat, "base_failed": base_failed,
        "kept": ~(base_failed | too_much | (line_share > MAX_LINE_SHARE)),
        "ngram_share": ngram_share, "line_share": line_share,
    }


def repetition_quality(docs: DataFrame) -> DataFrame:
    """`doc_id` and the measures and verdict of each text.

    A null or empty text has no words and fails for that reason.  Repeated
    rows are judged row by row, an empty table gives an empty result, and
    columns other than `doc_id` and `text` are not read.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch["text"]):
                found = measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], *(pa.array(found[k], t) for k, t in _FIELDS.items())],
                    names=["doc_id", *_FIELDS])

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures and the keep-or-drop verdict of every document."""
    return repetition_quality(read_table(spark, source_dir, "documents"))
