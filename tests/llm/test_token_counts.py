"""Token counts against the tokenizer libraries, and use of the digest cache."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexatlas.llm.token_counts import count_tokens, token_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "  a   b  ", "one two  three\n four\tfive", "<s> x </s> <unk>",
         "ß é ñ 漢字　x", "x" * 3000, " \n ", "▁ a▁b", "\u0000 b", "a   b", None, "one two"]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return token_counter(MODEL, file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(" ab\n　é▁<s>/.,1漢"), max_size=30))
def test_counts_as_the_library_does(counter, processor, text):
    assert counter([text]) == [len(processor.encode(text))]


def test_cache_is_filled_once(spark, scratch, processor):
    cache = os.path.join(scratch, "cache")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest int")
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, MODEL, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(processor.encode(t or ""))) for i, t in enumerate(TEXTS)}
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_json_tokenizer_and_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "Hello <|endoftext|> world"), (2, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path, scratch + "/json").collect()}
    assert got == {1: len(tokenizer.encode(docs.first().text, add_special_tokens=False)), 2: 0}
    assert count_tokens(docs.limit(0), path, scratch + "/none").count() == 0
