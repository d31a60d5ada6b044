"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

A vector is cut into two halves, and each half-space has a codebook of its own.
A vector belongs to the cell of its two nearest codewords. No member of a cell
can score higher with an anchor than the sum of both halves' bounds: the
codeword's half-score, and the anchor half's length times the codeword's radius.
A heap visits the cells of both sorted codebooks from the highest bound down,
and stops when every window of wanted scores is certified, that is when no
unvisited cell can reach what the window already holds.

Vectors are dealt to blocks of bounded size, each with an index of its own, so
nothing is trained on, or held by, a single machine. Anchors meet every block
twice: once for their positives, which fix the windows, and once for the
negatives in them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import written
from logweave.llm.vectors import matrix, usable

#: Vectors in a block and anchors that meet them at once, about.
BLOCK_VECTORS, BLOCK_ANCHORS = 8192, 2048
#: Codewords of each half, and rounds that place them.
CODEWORDS, ROUNDS = 32, 6
#: Vectors that are scored at once, at least.
VISIT = 256


class MultiIndex:
    """The cells of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        halves = np.array_split(np.arange(vectors.shape[1]), 2)
        self.halves = [cols for cols in halves if len(cols)]
        self.books = [self._codebook(vectors[:, cols]) for cols in self.halves]
        widths = [len(words) for words, _, _ in self.books]
        cell = self.books[0][2] if len(widths) == 1 else self.books[0][2] * widths[1] + self.books[1][2]
        self.shape = (widths[0], widths[1] if len(widths) > 1 else 1)
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(self.shape[0] * self.shape[1] + 1))

    @staticmethod
    def _codebook(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codewords, the radius of each, and the codeword of every point."""
        words = np.unique(points[:: max(1, len(points) // CODEWORDS)][:CODEWORDS], axis=0)
        for _ in range(ROUNDS):
            near = ((words ** 2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
            sums = np.zeros_like(words)
            np.add.at(sums, near, points)
            counts = np.bincount(near, minlength=len(words))
            words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
        near = ((words ** 2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        radius = np.zeros(len(words))
        np.maximum.at(radius, near, np.sqrt(((points - words[near]) ** 2).sum(axis=1)))
        return words, radius, near

    def visits(self, anchor: np.ndarray):
        """Rows of the cells in falling order of their bounds, each batch with a bound on all that follow."""
        bounds = [words @ anchor[cols] + np.linalg.norm(anchor[cols]) * radius
                  for cols, (words, radius, _) in zip(self.halves, self.books)]
        bounds = (bounds + [np.zeros(1)])[:2]
        ranks = [np.argsort(-b) for b in bounds]
        first, second = (b[r] for b, r in zip(bounds, ranks))
        # Rounding errors must not hide a score that equals its bound.
        slack = 1e-9 * (1 + np.abs(first).max() + np.abs(second).max())
        heap, rows, size = [(-(first[0] + second[0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = ranks[0][i] * self.shape[1] + ranks[1][j]
            low, high = self.starts[cell:cell + 2]
            if low < high:
                rows.append(self.order[low:high])
                size += high - low
            if size >= VISIT or size and not heap:
                yield np.concatenate(rows), -heap[0][0] + slack if heap else -np.inf
                rows, size = [], 0


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first among equal ones."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _search(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
            windows: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score) the ``k`` best allowed rows in it: window, ids, scores."""
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
    for rows, bound in index.visits(anchor):
        rows = rows[allowed[rows]]
        scores = vectors[rows] @ anchor
        certified = True
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                found, names = np.concatenate((best[w][0], scores[inside])), np.concatenate((best[w][1], ids[rows[inside]]))
                top = _best(found, names, k)
                best[w] = found[top], names[top]
            # Rows still to come matter while they can reach the worst row held, or the window's lower edge.
            certified &= bound < (best[w][0][-1] if len(best[w][0]) == k else low)
        if certified:
            break
    return [(w, names, scores) for w, (scores, names) in enumerate(best)]


def _meet(k: int, same_label: bool):
    """Anchors with their windows (``lows``, ``highs``) and a block's vectors: ``anchor, window, id, score``."""
    def block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(anchors) and len(rows):
            vectors, ids = matrix(rows["vector"]), rows["id"].to_numpy()
            labels, codes = np.unique(rows["label"].to_pylist(), return_inverse=True)
            index = MultiIndex(vectors)
            for anchor, name, label, lows, highs in zip(matrix(anchors["vector"]), *(
                    anchors[c].to_pylist() for c in ("id", "label", "lows", "highs"))):
                alike = codes == (np.flatnonzero(labels == label)[0] if label in labels else -1)
                allowed = (alike if same_label else ~alike) & (ids != name)
                for w, names, scores in _search(index, vectors, ids, allowed, anchor, np.array([lows, highs]).T, k):
                    found.append((np.full(len(names), name), np.full(len(names), w), names, scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["anchor", "window", "id", "score"])
    return block


def hard_negatives(vectors: DataFrame, anchors: Column, k: int = 5, least_percent: int = 80, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                   block_vectors: int = BLOCK_VECTORS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """The best negatives for each anchor's best positives.

    ``anchors`` says which rows are anchors. Scores are inner products of the
    vectors ``floor(scale * x)``; higher ones come first, of equal ones the smaller
    id. An anchor's positives are its ``k`` best other rows of the same label. A
    positive's negatives are the ``k`` best rows of other labels whose score is at
    most the positive's and at least ``least_percent`` of it. Returns ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows without an id or label take no part, nor do vectors that are null, empty or
    hold a null or non-finite component; vectors of different lengths never meet. An
    anchor with fewer positives or negatives gets those there are, and a row with an
    anchor's id is neither. Ids should be unique; rows that repeat one are found as
    often as they occur. Other columns are ignored, an empty table gives an empty one.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = written(vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                   .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"),
                           F.size(vector_col).alias("length"), F.coalesce(anchors, F.lit(False)).alias("asks"),
                           F.monotonically_increasing_id().alias("at")), "vectors")
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / block_vectors).alias("blocks"),
                                       F.ceil(F.count_if("asks") / block_anchors).alias("groups"))
    placed = rows.join(sizes, "length").filter("groups > 0")
    cell = ["length", "block", "group"]
    spread = F.xxhash64("at")
    here = (placed.withColumn("block", F.pmod(spread, "blocks"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).select(*cell, "id", "label", "vector"))
    asking = placed.filter("asks").withColumn("group", F.pmod(spread, "groups")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def meet(asked: DataFrame, same_label: bool) -> DataFrame:
        """The ``k`` best rows in each window of each anchor, over all blocks."""
        columns = [*cell, "id", "label", "vector", "lows", "highs"]
        asked = asked.select(*columns).toDF(*columns)  # columns of its own, though both sides come from one table
        found = (asked.groupBy(*cell).cogroup(here.groupBy(*cell))
                 .applyInArrow(_meet(k, same_label), "anchor long, window long, id long, score long"))
        first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)

    any_score = [F.array(F.lit(x)).alias(c) for x, c in ((float("-inf"), "lows"), (float("inf"), "highs"))]
    positives = written(meet(asking.select("*", *any_score), True), "positives")
    # A window's lower edge is the least whole score that is enough.
    edge = -F.floor(-F.col("score") * least_percent / 100)
    windows = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "rank", edge.cast("double").alias("low"), F.col("score").cast("double").alias("high")))).alias("_w"))
    narrowed = asking.join(windows.withColumnRenamed("anchor", "id"), "id").select(
        *asking.columns, F.col("_w.low").alias("lows"), F.col("_w.high").alias("highs"))
    negatives = meet(narrowed, False).withColumnRenamed("rank", "place")
    return (negatives.join(positives.select("anchor", (F.col("rank") - 1).cast("long").alias("window"),
                                            F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                           ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"),
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
