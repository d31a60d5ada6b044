"""Licence notices and licence texts inside documents.

Text is normalised to lower-case words without punctuation. Each line, each
paragraph and the whole text is compared with licence templates by the Dice
coefficient of their word pairs. A passage is only compared with templates of a
size that can still reach the wanted similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.words import LOWER, mix, run_hashes, text_slices, utf8

#: Short notices, and the wording of licences that are short themselves, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
     "specific language governing permissions and limitations under the License."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
     "and this permission notice shall be included in all copies or substantial portions of the Software."),
]
_letter = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _pairs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all neighbouring words, and where each word starts and ends."""
    inside = _letter[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    texts = at[:-1][at[:-1] < len(data)]
    first[texts] = inside[texts]
    letters = np.flatnonzero(inside)
    new = np.flatnonzero(first[letters])
    lengths = np.diff(new, append=len(letters))
    hashes = run_hashes(data[letters], new, lengths, LOWER)
    starts = letters[new]
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:]), starts, starts + lengths


def _passages(data: np.ndarray, at: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Three times, for each word the number of its line, paragraph and text."""
    text = np.searchsorted(at, starts, "right")
    ends = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(ends, starts)
    blank = np.zeros(len(ends), bool)
    if len(ends):
        solid = np.searchsorted(np.flatnonzero(data > 0x20), ends)
        blank[1:] = solid[1:] == solid[:-1]
    yield line + text
    yield np.searchsorted(ends[blank], starts) + text
    yield text


def _matches(templates: list[tuple[str, str]], least: float):
    known = []
    for name, text in templates:
        pairs, _, _ = _pairs(*utf8(pa.array([text])))
        known.append((name, Counter(pairs.tolist()), len(pairs)))
    listed = np.unique(np.array([p for _, pairs, _ in known for p in pairs], np.uint64))
    ratio = least / (2 - least)  # sizes further apart than this can't reach the similarity

    def best(pairs: np.ndarray) -> tuple[float, str] | None:
        size, mine, found = len(pairs), Counter(pairs.tolist()), []
        for name, theirs, other in known:
            if ratio * other <= size <= other / ratio:
                dice = 2 * sum(min(n, theirs[p]) for p, n in mine.items() if p in theirs) / (size + other)
                if dice >= least:
                    found.append((-dice, name))
        return min(found, default=None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            data, at = utf8(part.column("text"))
            rows = []
            pairs, starts, ends = _pairs(data, at)
            place = np.minimum(np.searchsorted(listed, pairs), len(listed) - 1)
            hit = listed[place] == pairs
            for passage in _passages(data, at, starts) if hit.any() else ():
                inner = passage[1:] == passage[:-1]
                first = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
                last = np.append(first[1:], len(passage)) - 1
                hits = np.concatenate(([0], np.cumsum(hit & inner)))
                hits = hits[last] - hits[first]
                for k in np.flatnonzero((hits > 0) & (hits >= ratio * (last - first))):
                    a, b = int(first[k]), int(last[k])
                    if found := best(pairs[a:b]):
                        text = int(np.searchsorted(at, starts[a], "right")) - 1
                        rows.append((text, found[1], -found[0], int(starts[a] - at[text]), int(ends[b] - at[text])))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), *(pa.array(c, pa.int64()) for c in columns[3:])],
                ["id", "license", "score", "start", "end"])
    return scan


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that documents state: one row per document and licence.

    Returns ``id_col``, ``license``, ``score`` (the best passage's similarity,
    ``least`` to 1) and that passage's ``start`` and ``end`` in UTF-8 bytes; of
    equal passages the first and shortest. Null, empty and licence-free texts
    have no row. Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_matches(templates, least), f"id {rows.schema['id'].dataType.simpleString()}, license string, "
                                                        "score double, start long, end long")
    best = Window.partitionBy("id", "license").orderBy(F.desc("score"), "start", "end")
    return (found.withColumn("_place", F.row_number().over(best)).filter("_place = 1").drop("_place")
            .withColumnRenamed("id", id_col))
