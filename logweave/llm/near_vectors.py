"""Vectors that point almost the same way: an exact cosine self join.

Subspace join. Unit vectors at cosine c are ``2 - 2c`` apart in squared
distance, and their projections onto any subspace are no farther apart. All
pairs are compared in a subspace of few, randomly rotated coordinates; the small
share that is near enough there is verified on the whole vectors.

Distinct vectors are packed into tiles, which are written once. Every two tiles
meet in a cross join that reads them from there, so what is shuffled and written
grows with the vectors, not with their pairs.

No list of pairs is made. A task adds up each vector's links and joins linked
vectors into trees, so a large group of copies costs as many rows as it has
members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.components import components
from logweave.llm.tables import written
from logweave.llm.vectors import usable, vector_key

#: Coordinates of the subspace in which all pairs are compared.
SUBSPACE = 16
#: Vectors in a tile, at most.
TILE = 4096
#: Pairs that a task compares at once, and verifies at once.
PAIRS, VERIFIED = 1 << 20, 1 << 16

_MEMBERS = "members array<struct<id: long, first: long, copies: long, key: struct<a: long, b: long>>>"


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same at every call."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _tiles(batches):
    """One row for the vectors of each length in a batch."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            members = pa.StructArray.from_arrays([rows[c] for c in ("id", "first", "copies", "key")], ["id", "first", "copies", "key"])
            values = rows["vector"].flatten().to_numpy(zero_copy_only=False).tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows["id"][:1], pa.array([length], pa.int32()), pa.ListArray.from_arrays([0, len(rows)], members),
                 pa.array([values], pa.binary())], ["tile", "length", "members", "vectors"])


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Links nodes a and b: afterwards both have the same root, the smallest of their trees."""
    while True:
        while (root != root[root]).any():
            root[:] = root[root]
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])


def _near_pairs(u: np.ndarray, v: np.ndarray, squared: float):
    """Pairs of rows of u and v that may be as near as ``squared``, judged in the subspace; some at a time."""
    turn = rotation(u.shape[1])[:, :SUBSPACE]
    p, q = (m / np.linalg.norm(m, axis=1, keepdims=True) @ turn for m in (u, v))
    ones = lambda m: np.ones((len(m), 1))
    norm = lambda m: (m * m).sum(axis=1, keepdims=True)
    # One product gives |p|^2 + |q|^2 - 2pq; its rounding in single precision stays far below the margin.
    p = np.hstack([-2 * p, norm(p), ones(p)]).astype(np.float32)
    q = np.hstack([q, ones(q), norm(q)]).astype(np.float32).T.copy()
    step = max(1, PAIRS // len(v))
    for low in range(0, len(u), step):
        near = np.flatnonzero(p[low:low + step] @ q <= np.float32(squared + 1e-4))
        for part in range(0, len(near), VERIFIED):
            i, j = np.divmod(near[part:part + VERIFIED], len(v))
            yield i + low, j


def _links(least: float, dtype: type):
    def meet(same: bool, length: int, ids: np.ndarray, copies: np.ndarray, u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        order = np.argsort(ids, kind="stable")  # roots are then smallest ids
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        u, v = (m.reshape(-1, length).astype(np.float64) for m in (u, v))
        u, v = (m / np.abs(m).max(axis=1, keepdims=True) for m in (u, v))
        u_norm, v_norm = np.sqrt((u * u).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
        for i, j in _near_pairs(u, v, 2 - 2 * least):
            if same:
                i, j = i[i < j], j[i < j]
            linked = np.einsum("ij,ij->i", u[i], v[j]) >= least * u_norm[i] * v_norm[j]
            i, j = i[linked], j[linked] + (0 if same else len(u))
            count += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            count += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            _join_trees(root, rank[i], rank[j])
        root = order[root[rank]]
        met = count > 0
        return pa.RecordBatch.from_arrays([ids[met], ids[root[met]], count[met]], ["id", "root", "links"])

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                same = batch["tile"][row].equals(batch["tile_b"][row])
                sides = [""] if same else ["", "_b"]
                ids, copies = (np.concatenate([batch[c + s][row].values.to_numpy() for s in sides]) for c in ("ids", "copies"))
                u, v = (np.frombuffer(batch[c][row].as_buffer(), dtype) for c in ("vectors", "vectors_b"))
                yield meet(same, batch["length"][row].as_py(), ids, copies, u, v)
    return run


def linked_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                   vector_col: str = "embedding", tile: int = TILE) -> DataFrame:
    """Each vector's number of links and its component of linked vectors.

    Vectors are linked when the cosine between them, in double precision, is
    ``least`` or more. Returns ``id_col`` (bigint), ``n_links``, ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (whether
    that is the vector's own id), one row per row of ``vectors``, which is read twice.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths with each other. Rows
    that repeat an id are vectors of their own in one component. A task compares
    ``tile`` vectors with as many others.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType)
    size = F.aggregate(F.col(vector_col), F.lit(0.0), lambda had, x: had + F.abs(x.cast("double")))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(
        usable(F.col(vector_col)) & (size > 0), F.col(vector_col)).alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull() & F.col("id").isNotNull(), vector_key(F.col("vector"))))
    rows = written(given.select("id", "key"), "vectors")
    equal = written(rows.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "equal-vectors")
    # Vectors move once, to the task that packs them.
    parts = math.ceil(equal.count() / tile) or 1
    distinct = (given.filter("key is not null").repartition(parts, "id", "key").join(equal, ["id", "key"])
                .dropDuplicates(["id", "key"]).select(
        F.monotonically_increasing_id().alias("id"), F.col("id").alias("first"), "copies", "key",
        F.col("vector").cast("array<float>" if single else "array<double>").alias("vector"), F.size("vector").alias("length")))
    tiles = written(distinct.mapInArrow(_tiles, f"tile long, length int, {_MEMBERS}, vectors binary"), "vector-tiles", tile)

    one = tiles.select("tile", "length", F.col("members.id").alias("ids"), F.col("members.copies").alias("copies"), "vectors")
    other = one.toDF(*(f"{c}_b" for c in one.columns))
    pairs = one.hint("shuffle_replicate_nl").join(other, (F.col("length") == F.col("length_b")) & (F.col("tile") <= F.col("tile_b")))
    links = written(pairs.mapInArrow(_links(least, np.float32 if single else np.float64), "id long, root long, links long"),
                    "links", 1)
    group = components(links.select("id", "root")).withColumnRenamed("component_id", "root")
    named = (tiles.select(F.inline("members")).join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(group, "id", "left").withColumn("root", F.coalesce("root", "id")))
    least_id = named.groupBy("root").agg(F.min("first").alias("component_id"))
    found = written(named.join(least_id, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "linked")
    return (rows.join(found, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
