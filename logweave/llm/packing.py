"""Packing tokenised documents into sequences of fixed length.

Only lengths decide how pieces fit together, so the plan is made for the
histogram of piece lengths, which has as many entries as a sequence has tokens,
however many documents there are. The plan is a short list of patterns, each
the lengths that fill one sequence and how often it is used. Pieces then find
their places by their rank among those of equal length.

A pattern is found by best-two-fit: fill greedily with the longest pieces that
fit, then replace the smallest piece by two unpacked ones that together fill
the gap it leaves more tightly.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import written
from logweave.llm.words import run_hashes, text_slices, utf8

#: Distinct words whose ids a task keeps; beyond them it starts anew.
KNOWN_WORDS = 1_500_000
#: Bytes from which on a word goes through the slower library, which takes runs of any length.
LONG_WORD = 4096
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_tokenizers: dict[str, "WordTokenizer"] = {}


def _byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings, if it is byte-level BPE with ids in the order of its merges."""
    model, split = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    if (tokenizer.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or model.get("ignore_merges") or merged != sorted(set(merged))):
        return None
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(map(shown.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


class WordTokenizer:
    """Ids of whole texts, with every distinct word encoded once.

    Byte-level BPE never joins a space that stands between two other characters
    with what comes before it, so a text can be cut there, and equal pieces have
    equal ids. Texts that hold a special token, and all texts of other kinds of
    tokenizers, are encoded in one go.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            ranks = _byte_ranks(json.load(file))
        self.coder = ranks and tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, which may hold special tokens or be very long."""
        if self.coder is None or len(word) >= LONG_WORD or any(s in word for s in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.coder.encode_ordinary(word)

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        encode = self.coder.encode_ordinary
        found = [encode(w.decode()) if len(w) < LONG_WORD else self.word_ids(w.decode()) for w in new]
        place = np.arange(len(self.known), len(self.known) + len(new))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(list(map(len, found)))))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], np.concatenate((self.place, place))[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null texts have none."""
        data, at = utf8(texts)
        raw = data.tobytes()
        whole = range(len(texts)) if self.coder is None else {
            int(np.searchsorted(at, m.start(), "right")) - 1
            for s in self.special for m in re.finditer(re.escape(s.encode()), raw)}
        starts = _cuts(data, at)
        lengths = np.diff(starts, append=len(data))
        if self.coder is None or not len(starts):
            ids, ends, first = self.ids[:0], np.zeros(1, np.int64), np.zeros(len(at), np.int64)
        else:
            hashes = run_hashes(data, starts, lengths)
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            where = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), bool)
            if len(self.known):
                new = self.known[np.minimum(where, len(self.known) - 1)] != hashes
            if new.any():
                once, one = np.unique(hashes[new], return_index=True)
                one = np.flatnonzero(new)[one]
                self._learn(once, [raw[a:a + n] for a, n in zip(starts[one].tolist(), lengths[one].tolist())])
                where = np.searchsorted(self.known, hashes)
            codes = self.place[where]
            begin = self.ends[codes]
            sizes = self.ends[codes + 1] - begin
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
            first = ends[np.searchsorted(starts, at)]
        return [ids[first[i]:first[i + 1]] if i not in whole else np.array(self.tokenizer.encode(
            raw[at[i]:at[i + 1]].decode(), add_special_tokens=False).ids, np.uint32) for i in range(len(texts))]


def _cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where words begin: at each text's start, and at each space with no white space on either side.

    White space beyond ASCII begins with one of four bytes. After any character
    that begins with one of them, or before it, no cut is made.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    wide = np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
    solid = data > 0x20
    start = np.zeros(len(data), bool)
    start[1:-1] = (data[1:-1] == 0x20) & solid[:-2] & solid[2:] & ~wide[2:]
    start[2:] &= ~wide[:-2]
    start[3:] &= ~wide[:-3]
    start[at[:-1][at[:-1] < len(data)]] = True
    return np.flatnonzero(start)


def pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, id_col: str = "doc_id",
           text_col: str = "text", ids: bool = False) -> DataFrame:
    """The documents' token ids, each with ``end`` after it, cut into pieces of at most ``length``.

    Only longer documents are cut; their first piece takes what is over, so all
    others are full. Null and empty texts are the end token alone. Returns the
    id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked
    for, the ``ids`` themselves.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        for part in text_slices(batches, "text", 1 << 21):
            rows, found = [], []
            for row, tokens in enumerate(_tokenizers[tokenizer].encode(part.column("text"))):
                tokens = np.append(tokens, np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                for k, (low, high) in enumerate(zip(cuts, cuts[1:] if len(cuts) > 1 else [len(tokens)])):
                    rows.append((row, k, low, high - low, zlib.crc32(tokens[low:high].tobytes())))
                    found.append(tokens[low:high])
            table = np.array(rows, np.int64)
            columns = [part.column("id").take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                       *(pa.array(np.ascontiguousarray(table[:, c])) for c in (2, 3, 4))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if ids:
                at = np.concatenate(([0], np.cumsum(table[:, 3]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(found).view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, "
                                   "length long, ids_crc32 long" + ", ids array<int>" * ids).withColumnRenamed("id", id_col)


def plan(counts: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill one sequence each, and how many sequences use them."""
    left = np.zeros(room + 1, np.int64)
    left[list(counts)] = list(counts.values())
    patterns = []
    while left.any():
        pattern, gap = [], room
        while gap and len(fit := np.flatnonzero(left[:gap + 1])):
            pattern.append(int(fit[-1]))
            left[fit[-1]] -= 1
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            # Best two fit: the smallest piece makes room for two that fill more of it.
            wide = gap + pattern[-1]
            low = np.arange(1, wide // 2 + 1)
            for size in range(wide, pattern[-1], -1):
                a = low[:size // 2]
                ok = (left[a] > 0) & (left[size - a] > (a == size - a))
                if ok.any():
                    two = int(a[ok.argmax()])
                    left[pattern.pop()] += 1
                    pattern += [size - two, two]
                    left[pattern[-2:-1]] -= 1
                    left[two] -= 1
                    break
        # The same pattern serves as many sequences as its scarcest length allows.
        sizes, each = np.unique(pattern, return_counts=True)
        times = int((left[sizes] // each).min())
        left[sizes] -= times * each
        patterns.append((pattern, times + 1))
    return patterns


def pack(cut: DataFrame, room: int = 1024) -> DataFrame:
    """``cut`` (rows with a ``length`` of 1 to ``room``) with ``sequence_id`` and ``offset``.

    Every row gets a place, gapless from offset 0 of its sequence. Repeated rows
    are placed one by one, an empty table gives an empty one, and columns named
    like the outputs are replaced. ``cut`` is read twice and must not change.
    """
    cut = cut.drop("sequence_id", "offset")
    keys = [c for c, kind in cut.dtypes if not kind.startswith(("array", "map", "struct"))]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(1024))
    counts = written(cut.groupBy("length", bucket.alias("_bucket")).agg(F.count("*").alias("_n")), "lengths")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # room rows
    used, slots, first = dict.fromkeys(total, 0), [], 0
    for pattern, times in plan(total, room):
        offset = 0
        for size in pattern:
            slots.append((size, used[size], used[size] + times, first - used[size], offset))
            used[size] += times
            offset += size
        first += times
    # A length's ranks are looked up by their position among the plan's steps for it.
    by_size: dict[int, list] = {}
    for size, low, high, shift, offset in slots:
        by_size.setdefault(size, []).append({"low": low, "high": high, "shift": shift, "offset": offset})
    table = cut.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([{"length": k, "_slots": v} for k, v in by_size.items()])),
        "array<struct<length: bigint, _slots: array<struct<low: bigint, high: bigint, shift: bigint, offset: bigint>>>>")))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = cut.withColumn("_bucket", bucket).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*keys)) - 1)
    rank = F.col("_start") + F.col("_rank")
    return (ranked.join(F.broadcast(starts), ["length", "_bucket"]).join(F.broadcast(table), "length")
            .withColumn("_slot", F.get(F.filter("_slots", lambda s: (s.low <= rank) & (rank < s.high)), F.lit(0)))
            .select(*cut.columns, (F.col("_slot.shift") + rank).alias("sequence_id"), F.col("_slot.offset").alias("offset")))


def measured(placed: DataFrame) -> DataFrame:
    """``placed`` with ``length`` and ``ids_crc32`` taken from its ``ids``, which are left out."""
    kept = [c for c in placed.columns if c != "ids"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, at = ids.values.to_numpy(), ids.offsets.to_numpy()
            found = {"length": np.diff(at).astype(np.int64),
                     "ids_crc32": np.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], np.int64)}
            yield pa.RecordBatch.from_arrays([pa.array(found[c]) if c in found else batch.column(c) for c in kept], kept)

    return placed.mapInArrow(measure, placed.select(*kept).schema)
