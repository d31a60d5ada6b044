"""A log-bilinear language model that scores whole texts.

Frequent words and groups of rarer words with like endings form a small set of
units. The units before a word, each weighed by its place, predict the next
unit's vector. Every task trains a copy on its own share of the text by
noise-contrastive estimation, the copies are averaged, and the next pass starts
from there. Words are looked up once: the passes and the scoring read the texts' units,
a byte each. Scoring needs no noise: with few units, one matrix product gives the
normalised probability of each, for many positions at a time. Within a group, a
word's probability follows from its count plus one; all words never seen count as
one more word, so that none of them is likelier than a word seen once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import written
from logweave.llm.words import text_slices, words

#: Words that are units of their own, and groups of all others by their last two bytes.
FREQUENT, ENDINGS = 192, 64
#: Words whose counts every task holds; counts of rarer ones are joined.
LISTED = 1 << 20
PLACES, SIZE, PASSES = 6, 32, 2
BATCH, NOISE, RATE = 1024, 64, 0.1
#: Positions scored together: few enough for the scores of all units to stay in the processor's cache.
SCORED = 256
#: Positions in a row that a training step takes together; a batch holds many such runs from all over the text.
RUN = 64
COUNTED = 1 << 21
#: Units that a task reads at once; a longer text comes alone.
UNITS_AT_ONCE = 1 << 20
END = np.uint64(1 << 40)
_UNITS = FREQUENT + ENDINGS
_lower = np.arange(256, dtype=np.uint64)
_lower[ord("A"):ord("Z") + 1] += 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text followed by one end token, and where each text begins.

    A word is its hash with the number of its group in the lowest bits.
    """
    found = words(texts)
    last, previous = (_lower[found.data[x]] if len(x) else np.zeros(0, np.uint64) for x in (
        found.ends - 1, np.maximum(found.ends - 2, found.starts)))
    group = ((last * np.uint64(37) + previous) * np.uint64(0x9E3779B1) >> np.uint64(12)) & np.uint64(ENDINGS - 1)
    at = found.bounds + np.arange(len(found.bounds))
    all_words = np.full(at[-1], END, np.uint64)
    is_word = np.ones(at[-1], bool)
    is_word[at[1:] - 1] = False
    all_words[is_word] = (found.hashes & ~np.uint64(ENDINGS - 1)) | group
    return all_words.view(np.int64), at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def report() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)],
                                          ["word", "n"])
    held, size = [], 0
    for part in text_slices(batches, "text"):
        held.append(tokens(part.column("text"))[0])
        size += len(held[-1])
        if size >= COUNTED:
            yield report()
            held, size = [], 0
    if held:
        yield report()


@dataclass
class Vocabulary:
    """Counts of the listed words (sorted by word), their units, and what the groups hold."""
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    noise: np.ndarray
    group_tokens: np.ndarray
    group_words: np.ndarray
    n_tokens: int
    n_words: int

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's unit, and its count (0 if it isn't listed)."""
        group = FREQUENT + (found & (ENDINGS - 1))
        if not len(self.words):
            return group, np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        listed = self.words[at] == found
        return np.where(listed, self.units[at], group), np.where(listed, self.counts[at], 0)


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()  # at most LISTED rows
    found, n = top["word"].to_numpy(), top["n"].to_numpy()
    units = np.where(np.arange(len(found)) < FREQUENT, np.arange(len(found)), FREQUENT + (found & (ENDINGS - 1)))
    tokens_in, words_in = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("g")).agg(
            F.sum("n").alias("n"), F.count("*").alias("v")).collect():  # one row a group
        tokens_in[row["g"]], words_in[row["g"]] = row["n"], row["v"]
    total, distinct = int(tokens_in.sum()), int(words_in.sum())
    own = found[:FREQUENT] & (ENDINGS - 1)
    np.subtract.at(tokens_in, own, n[:FREQUENT])
    np.subtract.at(words_in, own, 1)
    noise = np.concatenate((np.pad(n[:FREQUENT], (0, FREQUENT - len(own))), tokens_in)) + 1.0
    order = np.argsort(found)
    return Vocabulary(found[order], n[order], units[order], noise / noise.sum(), tokens_in, words_in, total, distinct)


class LogBilinear:
    """Vectors of units as context and as prediction, a weight per place, and a bias per unit."""

    def __init__(self, noise: np.ndarray, flat: np.ndarray | None = None):
        self.noise = noise.astype(np.float32)
        shapes = [(_UNITS + 1, SIZE), (_UNITS, SIZE), (PLACES, SIZE), (_UNITS,)]
        if flat is None:
            rng = np.random.default_rng(3)
            flat = np.concatenate([
                rng.normal(0, 0.1, (2 * _UNITS + 1) * SIZE),
                np.repeat(1 / np.arange(1, PLACES + 1), SIZE), np.log(noise)])
        self.flat = flat.astype(np.float32)
        ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        self.context, self.target, self.place, self.bias = (
            self.flat[a:b].reshape(s) for a, b, s in zip(ends, ends[1:], shapes))

    @staticmethod
    def spaced(units: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units with ``PLACES`` times "none" before each text, and where each unit is now."""
        where = np.arange(len(units)) + np.repeat(np.arange(1, len(at)) * PLACES, np.diff(at))
        row = np.full(len(units) + (len(at) - 1) * PLACES, _UNITS)
        row[where] = units
        return row, where

    def log_probabilities(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        row, where = self.spaced(units, at)
        by_place = [self.context * w for w in self.place]
        found, table = np.zeros(len(row)), np.empty((SCORED, _UNITS), np.float32)
        for low in range(PLACES, len(row), SCORED):
            own = row[low:low + SCORED]
            ahead = sum(t.take(row[low - k:low - k + len(own)], axis=0) for k, t in enumerate(by_place, 1))
            scores = np.matmul(ahead, self.target.T, out=table[:len(own)])
            scores += self.bias
            mine = scores[np.arange(len(own)), np.minimum(own, _UNITS - 1)]
            top = scores.max(axis=1)
            scores -= top[:, None]
            found[low:low + SCORED] = mine - top - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found[where]

    def train(self, units: np.ndarray, at: np.ndarray, squares: np.ndarray, rng: np.random.Generator) -> None:
        """Steps of noise-contrastive estimation over every position; ``squares`` sums those so far (Adagrad)."""
        row = self.spaced(units, at)[0]
        row = np.pad(row, (0, -(len(row) - PLACES) % RUN), constant_values=_UNITS)
        runs = rng.permutation(np.arange(0, len(row) - PLACES, RUN))
        odds, noise = np.log(NOISE * self.noise), np.cumsum(self.noise, dtype=np.float64)
        # A run's vectors lie in one row, so that numpy handles each place of a run in one go.
        before = [slice((PLACES - k) * SIZE, (PLACES - k + RUN) * SIZE) for k in range(1, PLACES + 1)]
        # Made once: new memory for each step costs more than the sums.
        table, product = np.empty((BATCH, NOISE), np.float32), np.empty((BATCH // RUN, RUN * SIZE), np.float32)
        for low in range(0, len(runs), BATCH // RUN):
            here = row[runs[low:low + BATCH // RUN, None] + np.arange(PLACES + RUN)]
            drawn = np.minimum(np.searchsorted(noise, rng.random(NOISE) * noise[-1]), _UNITS - 1)
            context = self.context[here].reshape(len(here), -1)
            weights = np.tile(self.place, RUN)
            ahead, spare = np.zeros((len(here), RUN * SIZE), np.float32), product[:len(here)]
            for s, w in zip(before, weights):
                ahead += np.multiply(context[:, s], w, out=spare)
            ahead = ahead.reshape(-1, SIZE)
            real = here[:, PLACES:].ravel()
            counts = (real < _UNITS).astype(np.float32)  # the gaps between texts predict nothing
            real = np.minimum(real, _UNITS - 1)
            own, others = self.target[real], self.target[drawn]
            # How far the true unit is from certainly real, and each drawn one from certainly noise.
            miss = counts / (1 + np.exp(np.einsum("ij,ij->i", ahead, own) + self.bias[real] - odds[real]))
            false = np.matmul(ahead, others.T, out=table[:len(ahead)])
            np.subtract(odds[drawn] - self.bias[drawn], false, out=false)
            np.exp(false, out=false)
            false += 1
            np.divide(-counts[:, None], false, out=false)
            pull = (miss[:, None] * own + false @ others).reshape(len(here), -1)
            target = _summed(np.concatenate((real, drawn)), np.concatenate((miss[:, None] * ahead, false.T @ ahead)), _UNITS)
            pulled = np.zeros_like(context)
            for s, w in zip(before, weights):
                pulled[:, s] += np.multiply(pull, w, out=spare)
            place = [np.einsum("ij,ij->j", pull, context[:, s]).reshape(RUN, SIZE).sum(axis=0) for s in before]
            bias = np.bincount(real, miss, _UNITS) + np.bincount(drawn, false.sum(axis=0), _UNITS)
            step = np.concatenate([_summed(here.ravel(), pulled.reshape(-1, SIZE), _UNITS + 1).ravel(), target.ravel(),
                                   *place, bias]).astype(np.float32) / max(1, counts.sum())
            squares += step * step
            self.flat += RATE * step / np.sqrt(squares)


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A table whose row r is the sum of the values at r."""
    cells = (rows[:, None] * SIZE + np.arange(SIZE)).ravel()
    return np.bincount(cells, values.ravel(), size * SIZE).reshape(size, SIZE)


def _looked_up(shared):
    """Each text's units, a byte each, and all that its scores need of the words themselves."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = shared.value
        in_group = np.log10(known.group_tokens + known.group_words + 1)
        for part in text_slices(batches, "text"):
            found, at = tokens(part.column("text"))
            units, counts = known.look_up(found)
            logs = np.log10(counts + 1.0)
            within = np.where(units >= FREQUENT, logs - in_group[np.maximum(units - FREQUENT, 0)], 0)
            rest = np.flatnonzero(counts == 0)
            ends = np.searchsorted(rest, at).astype(np.int32)
            total = lambda x: np.add.reduceat(x, at[:-1])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "held_out")), pa.array(np.diff(at)), pa.array(total((counts > 0).astype(np.int64))),
                 pa.array(total(logs) - np.diff(at) * np.log10(known.n_tokens + known.n_words + 1)), pa.array(total(within)),
                 pa.Array.from_buffers(pa.binary(), part.num_rows, [
                     None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(units.astype(np.uint8))]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found[rest]))],
                ["id", "held_out", "n_tokens", "n_known", "base_score", "within", "units", "rest"])
    return look_up


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' units, and where each text begins."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]].astype(np.int64), at - at[0]


def _trained(noise: np.ndarray, start: np.ndarray | None):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = LogBilinear(noise, start), 0
        squares, rng = np.full_like(model.flat, 1e-4), np.random.default_rng(5)
        for part in text_slices(batches, "units", UNITS_AT_ONCE):
            units, at = _units(part.column("units"))
            model.train(units, at, squares, rng)
            seen += len(units)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(model.flat))), pa.array(model.flat.astype(np.float64) * seen),
                 pa.array(np.full(len(model.flat), seen))], ["k", "value", "seen"])
    return train


def _scored(noise: np.ndarray, parameters: np.ndarray | None):
    """Adds the units' log10 probabilities to the score that a text has within their groups."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(noise, parameters)
        for part in text_slices(batches, "units", UNITS_AT_ONCE):
            units, at = _units(part.column("units"))
            exact = np.add.reduceat(model.log_probabilities(units, at), at[:-1]) / np.log(10)
            kept = part.drop_columns(["units", "score"])
            yield kept.append_column("score", pa.array(part.column("score").to_numpy() + exact))
    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's log10 probability under a model of the texts that aren't held out.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training), ``train_tokens``, ``base_score`` (word counts
    with one added, and one more word for all unseen) and ``score`` (the model).
    Null and empty texts are an end token alone. Repeated rows are texts of their
    own. With nothing to learn from, all words are equally unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    learned = rows.filter("not held_out").select("text")
    counts = written(learned.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    known = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    id_type = rows.schema["id"].dataType.simpleString()
    looked_up = written(
        rows.mapInArrow(_looked_up(shared), f"id {id_type}, held_out boolean, n_tokens long, n_known long, "
                        "base_score double, within double, units binary, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "units")
    parameters = None
    for _ in range(PASSES):
        mean = (looked_up.filter("not held_out").select("units")
                .mapInArrow(_trained(known.noise, parameters), "k long, value double, seen long")
                .groupBy("k").agg((F.sum("value") / F.sum("seen")).alias("value")).orderBy("k").toArrow())
        parameters = mean["value"].to_numpy() if len(mean) else None  # as many rows as the model has parameters
    partial = written(
        looked_up.drop("rest").withColumnRenamed("within", "score").mapInArrow(
            _scored(known.noise, parameters),
            f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, row long, score double"),
        "partial-scores")
    more = (looked_up.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return partial.join(more, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", plus("n_known", "more_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"), plus("base_score", "more"), plus("score", "more"))
