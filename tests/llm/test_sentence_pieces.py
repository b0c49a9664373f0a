"""Piece ids against the SentencePiece library, and texts restored from them."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.conftest import data_dir
from tests.llm.texts import made_up_texts
from tillstar.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from tillstar.llm.tables import read_table


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_equal_the_library_and_decode_to_the_texts(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = made_up_texts() + [
        "a" * 41, "aaaaaaaaaaa " * 9, "    def f(x):\n        return x+1  ", "漢字かな混じり文 Привет мир", " ", "<s></s><0x0A>",
        "1000000000 !!!!!!!!!! ......", "http://www.example.com/index.html?q=1&b=2", "\t\tx\r\n", "👩‍👩‍👧", "x" * 5000]
    texts += [r.text for r in read_table(spark, data_dir("sf0.001"), "documents").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = encode_documents(docs, model)
    for r in encoded.collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.n_pieces == len(r.ids) and r.restored
    assert {r.doc_id: r.text for r in decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_single_pieces_and_the_space_mark(model):
    library, own = SentencePieceProcessor(model_proto=model), PieceModel(model)
    texts = [library.id_to_piece(i) for i in range(3, library.get_piece_size())] + ["▁▁a", "a▁b"]
    assert [x.tolist() for x in own.encode(texts)] == library.encode(texts)


def test_broken_bytes_decode_like_the_library(model):
    library, own = SentencePieceProcessor(model_proto=model), PieceModel(model)
    ids = [[3 + 0xE9, 3 + 0x41], [3 + 0xF0, 3 + 0x9F, 3 + 0x98, 3 + 0x80]]
    assert [own.decode(np.array(x)) for x in ids] == library.decode(ids)


def test_no_documents(spark, model):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
