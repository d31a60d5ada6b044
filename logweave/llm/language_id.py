"""Language identification by cross-parsing.

A suffix automaton of a language's sample text knows every string that occurs
in the sample. A new text is cut greedily into the longest phrases that each
automaton knows; the fewer phrases a language needs, the closer the text is to
it. A phrase counts as much as it takes to name its place in the sample, so
that samples of any length compare. The automata are learned from a bounded sample of labelled texts and sent
to the tasks as dense transition tables, which follow many texts at once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import rows_with_ids
from logweave.llm.words import text_slices

UNDETERMINED = "und"
#: Labelled documents per language that the sample is taken from.
SAMPLE_DOCUMENTS = 400
#: Symbols of sample text over all languages, and of one at most. What small samples leave goes to the others.
SAMPLE_SYMBOLS, LANGUAGE_SYMBOLS = 240_000, 50_000
#: Symbols: 0 ends a window, 1 is any run of non-letters. Frequent letters have one of their own each; every other
#: letter is spelled with ``SPELLING`` of the last ``DIGITS``, which is enough for all letters of Unicode.
ALPHABET, DIGITS, SPELLING = 64, 21, 4
#: Symbols parsed together. A phrase never crosses into the next window.
WINDOW = 256


def _letters() -> np.ndarray:
    """1 for every code point that is a letter (Unicode category L)."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _symbols(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' symbols with non-letter runs as one, and where each text begins."""
    parts = [table[np.frombuffer((t or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)] for t in texts]
    flat = np.concatenate([np.zeros(0, np.int32), *parts])
    at = np.cumsum([0, *map(len, parts)])
    spelled = flat >= ALPHABET
    if spelled.any():
        sizes = np.where(spelled, SPELLING, 1)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        letter, first = flat[spelled] - ALPHABET, ends[:-1][spelled]
        flat, at = np.repeat(flat, sizes), ends[at]
        for k in range(SPELLING):
            flat[first + k] = ALPHABET - DIGITS + letter // DIGITS ** (SPELLING - 1 - k) % DIGITS
    flat = flat.astype(np.uint8)
    keep = np.ones(len(flat), bool)
    keep[1:] = (flat[1:] != 1) | (flat[:-1] != 1)
    keep[at[:-1][at[:-1] < len(flat)]] = True
    return flat[keep], np.concatenate(([0], np.cumsum(keep)))[at]


def automaton(text: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``text`` as one row of transitions per state.

    An entry holds twice the next row's offset. Where the text so far ends with
    no longer match, the entry goes on from the symbol alone and its lowest bit is set.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = twin
                    state = link[state]
                link[target] = link[new] = twin
        last = new
    table = np.zeros((len(moves), ALPHABET), np.int32)
    for symbol, target in moves[0].items():
        table[0, symbol] = target * ALPHABET * 2
    table[1:] = table[0] | 1
    absent = np.setdiff1d(np.arange(1, ALPHABET), list(moves[0]))
    table[:, absent] = 1  # an unknown symbol is a phrase of its own
    rows = np.repeat(np.arange(1, len(moves)), [len(m) for m in moves[1:]])
    table[rows, [s for m in moves[1:] for s in m]] = [t * ALPHABET * 2 for m in moves[1:] for t in m.values()]
    table[:, 0] = 0
    return table.ravel()


#: The automata of the model that this process used last.
_automata: dict[str, list[np.ndarray]] = {}


@dataclass
class LanguageModel:
    """What the tasks need to know: the languages' samples, which are far smaller than their automata."""
    languages: list[str]
    symbols: np.ndarray
    samples: list[np.ndarray]
    costs: np.ndarray

    def __post_init__(self):
        self.key = hashlib.sha256(b"|".join(s.tobytes() for s in self.samples)).hexdigest()

    @property
    def automata(self) -> list[np.ndarray]:
        """Each sample's automaton, built once in every process that predicts."""
        if self.key not in _automata:
            _automata.clear()
            _automata[self.key] = [automaton(s) for s in self.samples]
        return _automata[self.key]

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text and language the number of phrases; per text its symbols, and whether it has a letter."""
        flat, at = _symbols(texts, self.symbols)
        sizes = np.diff(at)
        windows = -(-sizes // WINDOW)
        first = np.concatenate(([0], np.cumsum(windows)))
        lanes = np.zeros(first[-1] * WINDOW, np.uint8)
        lanes[np.arange(len(flat)) + np.repeat(first[:-1] * WINDOW - at[:-1], sizes)] = flat
        steps = np.ascontiguousarray(lanes.reshape(-1, WINDOW).T)
        found = np.zeros((len(texts), len(self.automata)))
        for k, table in enumerate(self.automata):
            state = np.zeros(first[-1], np.int32)
            count = np.ones(first[-1], np.int32)
            for symbols in steps:
                step = table[state + symbols]
                count += step & 1
                state = step >> 1
            found[:, k] = np.diff(np.concatenate(([0], np.cumsum(count)))[first])
        letters = np.diff(np.concatenate(([0], np.cumsum(flat > 1)))[at]) > 0
        return found, sizes, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found, _, letters = self.phrases(texts)
        found = found * self.costs
        best = found.argmin(axis=1)
        share = 1 / np.exp(np.maximum(found.min(axis=1, keepdims=True) - found, -50)).sum(axis=1)
        return ([self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)],
                np.where(letters, share, 0.0))


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Automata of all languages that label a text in ``labelled``.

    The sample is the same at every run: documents in the order of a hash of
    their id, ``SAMPLE_DOCUMENTS`` a language, until the language's share of
    ``SAMPLE_SYMBOLS`` is filled. Null texts and null labels teach nothing, and
    a label whose texts have no letter is no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).filter("lang is not null and text is not null")
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "lang").withColumn("place", F.row_number().over(in_order))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).select("id").distinct())
    sample = rows_with_ids(rows, "id", chosen).orderBy(F.xxhash64("id"), "id", "text").toArrow()
    texts: dict[str, list[str]] = {}
    for lang, text in zip(sample["lang"].to_pylist(), sample["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    letters = _letters()
    seen = Counter(c for many in texts.values() for t in many for c in t.lower() if letters[ord(c)])
    symbols = np.where(letters, ALPHABET - 1 + np.cumsum(letters), 1).astype(np.int32)
    for k, (c, _) in enumerate(seen.most_common(ALPHABET - DIGITS - 2)):
        symbols[ord(c)] = k + 2
    samples = {lang: _symbols(many, symbols)[0] for lang, many in sorted(texts.items())}
    samples = {lang: sample for lang, sample in samples.items() if (sample > 1).any()}
    room = SAMPLE_SYMBOLS
    for k, lang in enumerate(sorted(samples, key=lambda x: len(samples[x]))):
        samples[lang] = samples[lang][:max(1, min(LANGUAGE_SYMBOLS, room // (len(samples) - k)))]
        room -= len(samples[lang])
    costs = np.log([ALPHABET + len(sample) for sample in samples.values()])
    return LanguageModel(list(samples), symbols, [s.astype(np.uint8) for s in samples.values()],
                         costs / costs.max(initial=1))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its share of the evidence (0 to 1) appended.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the first language by
    name. Columns of ``docs`` named like the outputs are replaced.
    """
    kept = [c for c in docs.columns if c not in (lang_out, score_out)]
    if not model.languages:
        return docs.select(*kept, F.lit(UNDETERMINED).alias(lang_out), F.lit(0.0).alias(score_out))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for part in text_slices(batches, text_col):
                found, score = shared.value.predict(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found), pa.array(score)],
                                                 [*kept, lang_out, score_out])
        finally:
            _automata.clear()  # the process lives on and needs its memory for other work

    schema = docs.select(*kept, F.lit("").alias(lang_out), F.lit(0.0).alias(score_out)).schema
    return docs.select(*kept).mapInArrow(label, schema)
