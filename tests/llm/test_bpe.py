"""Token ids and decoded texts equal those of the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logweave.llm import bpe
from logweave.llm.packing import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of odd characters and white space, very long runs, and common words."""
    rng = random.Random(3)
    odd = [*"ab'st .,!?19 \t\n\r\x0b\x0c\x1c\x1f\x00\x85\xa0 　​́é中😀٣", *" " * 8, "<|endoftext|>"]
    found = ["".join(rng.choice(odd) for _ in range(rng.randrange(40))) for _ in range(3000)]
    found += ["the cat sat on the mat\n" * 50] * 5
    return found + [" " * 1_000_000, "\n" * 1_000_000, "x" * 1_000_000, "", None]


@pytest.mark.parametrize("table_words", [bpe.TABLE_WORDS, 2])
def test_ids_and_texts_equal_the_tokenizer(spark, texts, table_words):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = bpe.encode_texts(docs, PATH, table_words=table_words)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    known = Tokenizer.from_file(PATH)
    want = [known.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [got[i] for i in range(len(texts))] == want
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(encoded, PATH).collect()}
    assert [decoded[i] for i in range(len(texts))] == [known.decode(ids, skip_special_tokens=False) for ids in want]


def test_only_frequent_words_are_in_the_table(spark, texts):
    docs = spark.createDataFrame([("a a a a b c",)], "text string")
    assert {r.word for r in bpe.word_table(docs, PATH, table_words=2).collect()} == {" a"}


def test_ids_that_mean_nothing(spark):
    half = Tokenizer.from_file(PATH).token_to_id("Ã")  # the first byte of two
    lists = [None, [], [None, 64], [-1, 64, 10**6], [half]]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "n int, ids array<int>")
    assert [r.text for r in bpe.decode_ids(rows, PATH).orderBy("n").collect()] == ["", "", "a", "a", "\ufffd"]


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert bpe.decode_ids(bpe.encode_texts(docs, PATH), PATH).isEmpty()


def test_packing_encodes_the_same_ids(texts):
    known = Tokenizer.from_file(PATH)
    got = WordTokenizer(PATH).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in got] == [known.encode(t or "", add_special_tokens=False).ids for t in texts]
