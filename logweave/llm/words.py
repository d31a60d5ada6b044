"""Words of whole texts as 64-bit hashes, many texts at a time.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased. Texts are read straight from Arrow's UTF-8 buffers in windows
of bounded size, so a very long text needs no more memory per byte than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once: few enough for the arrays made of them to stay in the processor's cache.
WINDOW = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_draw = np.random.default_rng(7)
EXACT = _draw.integers(1, 2**63, 256, dtype=np.uint64)
LOWER = EXACT.copy()
LOWER[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEPS = _draw.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = np.multiply.accumulate(np.full(4096, _FACTOR, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``hashes[bounds[i]:bounds[i + 1]]`` are text i's words; word k is ``data[starts[k]:ends[k]]``."""
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, and where each begins (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Hashes of consecutive runs of bytes; ``starts`` are their places in ``data``."""
    global _powers
    if not len(starts):
        return np.zeros(0, np.uint64)
    if (longest := int(lengths.max())) > len(_powers):
        _powers = np.multiply.accumulate(np.full(longest, _FACTOR, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[data] * _powers[place], starts))


def _window_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    at = np.flatnonzero(inside)
    new = np.flatnonzero(first[at])
    lengths = np.diff(new, append=len(at))
    starts = at[new]
    return run_hashes(data[at], new, lengths, LOWER), starts, starts + lengths


def words(texts: pa.Array) -> Words:
    data, at = utf8(texts)
    parts, low = [], 0
    while low < len(data):
        high = min(low + WINDOW, len(data))
        while high < len(data):
            inner = np.flatnonzero(SPACE[data[low + 1:high]])
            text = at[np.searchsorted(at, high, "right") - 1]
            cut = max(low + 1 + inner[-1] if len(inner) else low, text)
            if cut > low:
                high = int(cut)
                break
            high = min(high + WINDOW, len(data))  # a word longer than the window stays whole
        breaks = at[np.searchsorted(at, low):np.searchsorted(at, high)] - low
        hashes, starts, ends = _window_hashes(data[low:high], breaks)
        parts.append((hashes, starts + low, ends + low))
        low = high
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at))


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = lengths[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(lengths, before + size, "right")))
            yield batch.slice(low, high - low)
            low = high


def shingles(found: Words, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``width`` words, hashed and sorted.

    A text with fewer words has one, its whole sequence; a text without words has none.
    """
    h, n = found.hashes, len(found.hashes)
    runs = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        runs += h[k:n - width + 1 + k] * _STEPS[k]
    runs = mix(runs)
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        if high - low >= width:
            got = np.sort(runs[low:high - width + 1])
            yield got[np.concatenate(([True], got[1:] != got[:-1]))]
        elif high > low:
            yield mix((h[low:high] * _STEPS[:high - low]).sum(keepdims=True) + np.uint64(high - low))
        else:
            yield runs[:0]
