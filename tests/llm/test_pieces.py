"""SentencePiece ids and texts against the library itself."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sheaf.llm import pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def coder():
    with open(pieces.default_model(), "rb") as f:
        return pieces.PieceCoder(f.read())


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


ODD = [
    "", " ", "  ", "\n", "a", "  two  spaces   three ", "tab\tand\r\nline\n\n end", "1234567890", "<s> </s> <unk> <0x41>", "▁ ▁▁x", "\x00", "🦢🦢 schön ﬁ",
    " " * 40, "-" * 77, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "http://example.org/a_b?c=d&e=f", "中文字符 текст עברית", "don't", "x" + " " * 19 + "y", " é é", "=" * 3000,
]


def test_ids_and_texts_equal_the_library(library, coder):
    rng = random.Random(5)
    letters = ["a", "b", "e", "er", "the", "in", "ing", " ", " ", "  ", "\n", "1", ".", ",", "--", "é", "ß", "▁", "д", "🦢"]
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)]
    for text in ODD + made:
        want = library.encode(text, add_bos=True, add_eos=True)
        assert ids_of(coder.encode(text)) == want, repr(text)
        assert coder.decode(np.array(want)) == library.decode(want), repr(text)


def test_pieces_equal_plain_merging(coder):
    rng = random.Random(6)
    for _ in range(2000):
        word = "▁" + "".join(rng.choices("abeinorst", k=rng.randrange(1, 25)))
        assert coder.split(word) == coder.merged(word)


def test_documents_with_odd_rows(spark, library):
    rows = [(1, None, 3), (2, "", 3), (3, "word " * 50_000, 3), (3, "word " * 50_000, None), (None, "Hello\nworld", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = pieces.encode_pieces(docs).collect()
    for (doc_id, text, _), r in zip(rows, got, strict=True):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert (r["doc_id"], r["n_tokens"], ids_of(r["ids"]), r["decoded"]) == (doc_id, len(want), want, text or "")
    assert pieces.encode_pieces(docs.limit(0)).count() == 0
