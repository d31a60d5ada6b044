"""Texts to byte-level BPE token ids and back, through a table of distinct words.

A word ends where white space begins; byte-level BPE never merges across that
edge, so a text's ids are its words' ids in order. Spark splits the texts and
counts the words. Those frequent enough to matter are encoded once, into a word
table, and every text takes its ids from there by position. Words too rare for
the table are encoded where they stand.

Only the word table travels to the texts, never the texts: a word is in it if it
makes up at least one in ``TABLE_WORDS`` of all words, so it cannot hold more
than ``TABLE_WORDS`` rows however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.packing import WordTokenizer
from logweave.llm.tables import written

TABLE_WORDS = 1 << 21
#: Between a character that is not white space and white space.
WORD_END = r"(?<=[^\s\x85\p{Z}])(?=\s)"
_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
        if _tokenizers[path].coder is None:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without a normalizer")
    return _tokenizers[path]


def split_words(text: Column) -> Column:
    """A text as words that give it back when joined; each but the first begins with white space."""
    return F.split(F.coalesce(text, F.lit("")), WORD_END)


def _id_lists(words: list[str], tokenizer: str) -> pa.ListArray:
    found = [_tokenizer(tokenizer).word_ids(w) for w in words]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array([i for ids in found for i in ids], pa.int32()))


def word_table(texts: DataFrame, tokenizer: str, text_col: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """``word, ids`` of each distinct word that makes up at least one in ``table_words`` of all words."""
    counted = written(texts.select(F.explode(split_words(F.col(text_col))).alias("word")).groupBy("word").count(), "words")
    total = counted.agg(F.sum("count")).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            yield pa.RecordBatch.from_arrays([words, _id_lists(words.to_pylist(), tokenizer)], ["word", "ids"])

    return (counted.filter(F.col("count") * table_words >= total).select("word")
            .mapInArrow(encode, "word string, ids array<int>"))


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids",
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with the token ids of each whole text, ``ids_col``, in place of the text.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, to be found under that
    path by every executor. Ids equal those of the ``tokenizers`` library without
    added special tokens; one that stands in a text gets its own id. Null and empty
    texts have no ids, repeated rows stay, an empty table gives an empty one, and
    another column named ``ids_col`` is replaced. A text's length is bounded only
    by what a row can hold.
    """
    table = word_table(docs, tokenizer, text_col, table_words).toArrow().combine_chunks()
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        known_words = known.column("word").combine_chunks()
        known_ids = known.column("ids").combine_chunks()
        for batch in batches:
            lists = batch.column("_words")
            words = lists.flatten()
            row = pc.index_in(words, value_set=known_words)
            rare = words.filter(pc.is_null(row)).dictionary_encode()
            ids = pa.concat_arrays([known_ids, _id_lists(rare.dictionary.to_pylist(), tokenizer)])
            row = pc.replace_with_mask(row, pc.is_null(row), pc.add(rare.indices, len(known_words)).cast(pa.int32()))
            by_word = ids.take(row)
            # A text's ids begin where those of its first word do.
            first_word = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(by_word).to_numpy())))[first_word]
            found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), by_word.flatten())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, ids_col])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, split_words(F.col(text_col)).alias("_words")).mapInArrow(encode, schema)


def _pieces(tokenizer: str) -> pa.LargeBinaryArray:
    """The bytes of every id's piece; an id that the vocabulary lacks has none."""
    coder = _tokenizer(tokenizer)
    pieces = {i: piece for piece, i in coder.ranks.items()}
    pieces |= {i: t.content.encode() for i, t in coder.tokenizer.get_added_tokens_decoder().items()}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 2)], pa.large_binary())


def decode_ids(tokens: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that each list of ids stands for, ``text_col``, in place of the ids.

    Every id is joined to its piece of the vocabulary, and the pieces of a row make
    its text. Special tokens give their own text, null and unknown ids nothing, and
    bytes that are not UTF-8 give U+FFFD. A null list is an empty text.
    """
    kept = [c for c in tokens.columns if c not in (text_col, ids_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer)
        for batch in batches:
            lists = batch.column("_ids")
            ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
            none = len(pieces) - 1
            joined = pieces.take(pa.array(np.where((ids < 0) | (ids > none), none, ids)))
            first_id = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
            _, offsets, data = joined.buffers()
            ends = np.frombuffer(offsets, np.int64)[first_id].tolist()
            data = memoryview(data or b"")
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text_col])

    schema = T.StructType([*(tokens.schema[c] for c in kept), T.StructField(text_col, T.StringType())])
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return tokens.select(*kept, ids.alias("_ids")).mapInArrow(decode, schema)
