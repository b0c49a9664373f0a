"""Token counts and packed pieces against the tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import made_up_texts
from tillstar.llm.packing import best_fit, evolve, pack_documents
from tillstar.llm.pretokens import PreTokenizer, tokenizer_file
from tillstar.llm.token_counts import token_counts

ODD_TEXTS = ["<|endoftext|>", "a <|endoftext|>\n b<|startoftext|>", "I'll we've DON'T 'S", "ΣΑΣ İstanbul ŉ",
             "x² ½ ٣٤ 漢字かな混じり文", "é å     z", "\x1c\x1d a\x85b", "👩‍👩‍👧 🇩🇪", "_a__b_ 12345 3.14", " x"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts() + ODD_TEXTS + ["word " * 9000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_is_cut_like_the_tokenizer_cuts_it(name):
    tokenizer, cutter = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), PreTokenizer(tokenizer_file(name))
    chars = [chr(c) for c in range(0x2100) if not 0x300 <= c < 0x370] + list("漢Ａ𝟗🙂")
    texts = [f"a{c} {c}{c}1{c}. 's" for c in chars]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    got = [[i for ids in cutter.encode(cutter.split(t)) for i in ids] for t in texts]
    assert [t for t, a, b in zip(texts, expected, got) if a != b] == []
    if name == "word_bpe_49k.json":
        words = [w for t in texts + ODD_TEXTS for w in cutter.split(t)]
        assert cutter.encode_words(words) == [np.array(ids, "<u4").tobytes() for ids in cutter.encode(words)]


def test_token_counts_equal_the_library(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in token_counts(docs, tokenizer_file("byte_bpe_50k.json")).join(docs, "doc_id").collect():
        text = r.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_packed_pieces_hold_every_token_once(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    texts, places, total = {r.doc_id: r.text for r in docs.collect()}, defaultdict(list), 0
    by_doc = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    assert by_doc.keys() == texts.keys()
    for i, pieces in by_doc.items():
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            part = np.array(ids[2048 * k:2048 * (k + 1)], "<u4")
            assert (r.piece, r.start, r.length, r.ids_crc32) == (k, 2048 * k, len(part), zlib.crc32(part.tobytes()))
        assert len(pieces) == -(-len(ids) // 2048)
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= -(-total // 2048) + 1


def test_empty_table_packs_to_nothing(spark, docs):
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
    assert token_counts(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_evolution_keeps_packings_valid_and_never_worse_than_best_fit():
    lengths = np.random.default_rng(4).integers(300, 1300, 900)
    first = best_fit(lengths, np.arange(900), np.full(900, -1), 2048)
    best = evolve(lengths, [], 1, 2048)
    assert np.bincount(best, lengths).max() <= 2048 and np.bincount(best).min() > 0
    assert best.max() <= first.max()


def test_evolution_goes_on_until_it_beats_best_fit():
    lengths = np.random.default_rng(4).integers(300, 1300, 900)
    first = best_fit(lengths, np.arange(900), np.full(900, -1), 2048)
    assert evolve(lengths, [], 1, 2048).max() < first.max()


def test_only_recurring_words_stay_in_memory_after_packing():
    words = PreTokenizer(tokenizer_file("word_bpe_49k.json"))
    words.known.update(zip(["often", "once"], words.encode_words(["often", "once"])))
    words.recurring.add("often")
    words.keep_recurring()
    assert words.known == {"often": words.encode_words(["often"])[0]} and not words.recurring
