"""Documents whose word shingles overlap: an exact Jaccard self join.

Grouped prefix join. Every document's shingles stand in one global order, in
which passages that many documents share come last. Two documents can only be
similar if the first few shingles of each (their prefixes) share one. Documents
with equal size and prefix form one group that is compared as a whole; group
pairs are filtered on their prefixes; members of the pairs left are verified on
their whole shingle sets.

The result is each document's component, so pairs inside a component need no
check. Every document is first verified against a few smallest holders of its
prefix shingles, which joins even very large groups of copies through a star;
then only prefix shingles that still span several components are expanded, and
only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.tables import rows_with_ids, written
from logweave.llm.words import mix, shingles, text_slices, words

#: Shingles that stand last in the order, most frequent at the end. Any set gives right results.
FREQUENT = 1 << 18
#: Shingles counted at once in a task; those met once among them are not reported as frequent.
COUNTED = 1 << 21
#: Documents that each document is first compared with: those it shares the most prefix shingles with.
STARS = 3
#: Bits that sum up a document's whole shingle set. Larger sets have another row of at least a bit a shingle.
MARKS = 1024
#: Pairs of shingle lists that a task compares at once.
PAIRS = 256


def _least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    return (percent * n + 99) // 100


def _repeated_shingles(id_col: str, text_col: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            values = np.concatenate(held)
            held.clear()
            values.sort()
            # Where a value equals the one before it; runs of such places are the repeated shingles.
            again = np.concatenate(([False], values[1:] == values[:-1], [False]))
            first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
            return pa.RecordBatch.from_arrays(
                [pa.array(values[first].view(np.int64)), pa.array(last - first + 1)], ["shingle", "n"])

        held, size = [], 0
        for part in text_slices(batches, text_col):
            for s in shingles(words(part.column(text_col))):
                held.append(s)
                size += len(s)
            if size >= COUNTED:
                yield report()
                size = 0
        if held:
            yield report()
    return count


def _marks(s: np.ndarray, size: int) -> np.ndarray:
    """``size`` bits, each flipped by every shingle that falls on it."""
    odd = np.bincount((s % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(marks: np.ndarray, size: int) -> np.ndarray:
    """The same set's marks in ``size`` 64-bit numbers; both sizes are powers of two."""
    while len(marks) > size:
        marks = marks[:len(marks) // 2] ^ marks[len(marks) // 2:]
    return marks


def _prefixes(id_col: str, text_col: str, frequent: np.ndarray, percent: int):
    """frequent: sorted shingles; its second row has their places in the order."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, place = frequent
        for part in text_slices(batches, text_col):
            sizes, keys, prefixes, marks, long_marks, rare = [], [], [], [], [], []
            for s in shingles(words(part.column(text_col))):
                at = np.searchsorted(common, s)
                known = common[np.minimum(at, len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
                length = len(s) - _least_overlap(len(s), percent) + 1 if len(s) else 0
                first = s[~known][:length]
                rare.append(len(first))
                if len(first) < length:
                    last = np.flatnonzero(known)
                    last = last[np.argsort(place[at[last]])][:length - len(first)]
                    first = np.concatenate((first, s[last]))
                sizes.append(len(s))
                prefixes.append(first.view(np.int64))
                long_marks.append(_marks(s, max(MARKS, 1 << (len(s) - 1).bit_length()) if len(s) else MARKS))
                marks.append(_folded(long_marks[-1], MARKS // 64))
                keys.append([int(x) for x in (
                    mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(),
                    mix(mix(first) + np.arange(len(first), dtype=np.uint64)).sum())])
            keys = np.array(keys, np.uint64).reshape(-1, 3).view(np.int64)
            ends, long_ends = (np.cumsum([0, *map(len, x)]).astype(np.int32) for x in (prefixes, long_marks))
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col).cast(pa.int64()), pa.array(np.array(sizes, np.int64)),
                 *(pa.array(np.ascontiguousarray(keys[:, k])) for k in range(3)),
                 pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(marks)), MARKS // 64).cast(pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(long_ends), pa.array(np.concatenate(long_marks))),
                 pa.array(np.array(rare, np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))],
                ["id", "n", "set_a", "set_b", "prefix_key", "marks", "long_marks", "rare", "prefix"])
    return describe


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether two sets' marks differ in no more places than similar sets of their sizes may.

    Each shingle flips one of ``MARKS`` bits, so the bits that differ are never
    more than the shingles that only one of both sets has.
    """
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    apart = sum(F.bit_count(F.col(f"{x}.marks")[k].bitwiseXOR(F.col(f"{y}.marks")[k])) for k in range(MARKS // 64))
    return apart <= total - 2 * F.ceil(percent * total / (100 + percent))


def _long_marks_allow(percent: int):
    """As ``_may_be_similar``, by marks whose number grows with the sets, so that they tell long texts apart too."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (u, at), (v, to) = ((x.values.to_numpy(), x.offsets.to_numpy())
                                for x in (batch.column("marks_a"), batch.column("marks_b")))
            size = np.minimum(np.diff(at), np.diff(to))
            apart = np.array([np.bitwise_count((_folded(u[at[i]:at[i + 1]], size[i]) ^ _folded(v[to[i]:to[i + 1]], size[i]))
                                               .view(np.uint64)).sum(dtype=np.int64) for i in range(batch.num_rows)], np.int64)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(apart <= total - 2 * -(-percent * total // (100 + percent))))
    return keep


def _prefixes_allow(percent: int):
    """Keeps pairs whose prefixes don't already differ in more shingles than similar sets may.

    Of the rare shingles up to the smaller of both prefixes' last ones, each
    document's prefix holds all it has, so those in one prefix only differ for certain.
    Shingles come as their upper halves, which keep their order; equal halves of
    different shingles can only hide a difference.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_a", "n_b", "rare_a", "rare_b")}
            lists = [(x := batch.column(c), x.values.to_numpy().view(np.uint32), x.offsets.to_numpy())
                     for c in ("prefix_a", "prefix_b")]
            ok = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                seen, limit = [], np.uint32(2**32 - 1)
                for (_, values, at), rare in zip(lists, (rows["rare_a"][i], rows["rare_b"][i])):
                    seen.append(values[at[i]:at[i] + rare])
                    if rare == at[i + 1] - at[i]:
                        limit = min(limit, seen[-1][-1])
                x, y = (s[:np.searchsorted(s, limit)] for s in seen)
                both = np.sort(np.concatenate((x, y)))
                apart = len(both) - 2 * int((both[1:] == both[:-1]).sum())
                total = int(rows["n_a"][i] + rows["n_b"][i])
                ok[i] = apart <= total - 2 * -(-percent * total // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(ok))
    return keep


def _sets(id_col: str, text_col: str):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            sets = list(shingles(words(part.column(text_col))))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col).cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                ["id", "shingles"])
    return make


def _similar(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (u, at), (v, to) = ((x.values.to_numpy(), x.offsets.to_numpy())
                                for x in (batch.column("set_a"), batch.column("set_b")))
            ok = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = np.sort(np.concatenate((u[at[i]:at[i + 1]], v[to[i]:to[i + 1]])))
                shared = int((both[1:] == both[:-1]).sum())
                ok[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(ok))
    return keep


def _spanning(held: DataFrame) -> DataFrame:
    """The shingles whose holders lie in several parts, each with the smallest of these as ``low``.

    A passage that documents share gives many shingles with the same holders. One
    of them finds all their pairs, so the others are left out. ``held`` has a row
    ``shingle, id, part`` for each holder.
    """
    holders = [F.count("*").alias("holders"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("digest")]
    return (held.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), *holders)
            .filter("low < high").groupBy("low", "high", "holders", "digest").agg(F.min("shingle").alias("shingle"))
            .select("shingle", "low"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80) -> DataFrame:
    """Each document's shingle count and component of similar documents.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct 5-word shingles (a shorter text's whole word sequence is its
    one shingle). Returns ``id_col`` (bigint), ``n_shingles`` and ``component_id``,
    the smallest id reachable by links, itself included.

    Null, empty and white-space texts have no shingles and link with nothing.
    Rows that repeat an id with several texts join all of that id's links and
    come back once each; rows with a null id are not documents and are left out.
    Other columns of ``docs`` are ignored, and an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    counts = (docs.mapInArrow(_repeated_shingles("id", "text"), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
              .toArrow())  # at most FREQUENT rows
    common = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    frequent = np.stack([common[order], (len(common) - order).astype(np.uint64)])
    described = written(docs.mapInArrow(
        _prefixes("id", "text", frequent, percent),
        "id long, n long, set_a long, set_b long, prefix_key long, marks array<long>, "
        "long_marks array<long>, rare int, prefix array<long>"), "prefixes")

    # Equal sets need no comparison: the smallest id stands for them.
    filled = described.filter("n > 0")
    sets = ["n", "set_a", "set_b"]
    first = filled.groupBy(*sets).agg(F.min("id").alias("rep"))
    copies = filled.select("id", *sets).join(first, sets).filter("id != rep").select("id", "rep")
    # One group for equal sizes and prefixes; its smallest member is its leader.
    groups = (filled.select("id", *sets, "prefix_key").join(first, sets).filter("id = rep")
              .select("id", "n", "prefix_key").distinct())
    leaders = groups.groupBy("n", "prefix_key").agg(F.min("id").alias("leader"))
    members = written(groups.join(leaders, ["n", "prefix_key"]).select("id", "leader", "n"), "members")
    marked = filled.select("id", "n", "marks")

    def plausible(pairs: DataFrame, name: str) -> DataFrame:
        """Of distinct pairs a, b those whose marks allow them to be similar."""
        pairs = written(pairs, f"{name}-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sides = written(rows_with_ids(marked, "id", ids), f"{name}-marks")
        return (pairs.join(sides.alias("x"), F.col("a") == F.col("x.id"))
                .join(sides.alias("y"), (F.col("b") == F.col("y.id")) & _may_be_similar("x", "y", percent))
                .select("a", "b").distinct())

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Of distinct pairs a, b those whose whole sets are similar."""
        def ids(pairs: DataFrame) -> DataFrame:
            return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

        upper = F.transform("prefix", lambda x: F.shiftright(x, 32).cast("int")).alias("prefix")
        pairs = written(pairs, f"{name}-plausible")
        marks = written(rows_with_ids(filled.select("id", "n", "long_marks"), "id", ids(pairs)), f"{name}-long-marks")
        pairs = written(pairs.join(marks.toDF("a", "n_a", "marks_a"), "a").join(marks.toDF("b", "n_b", "marks_b"), "b")
                        .mapInArrow(_long_marks_allow(percent), "a long, b long").distinct(), f"{name}-marked", PAIRS)
        starts = written(rows_with_ids(filled.select("id", "n", "rare", upper), "id", ids(pairs)), f"{name}-prefixes")
        left = written(pairs.join(starts.toDF("a", "n_a", "rare_a", "prefix_a"), "a")
                       .join(starts.toDF("b", "n_b", "rare_b", "prefix_b"), "b")
                       .mapInArrow(_prefixes_allow(percent), "a long, b long").distinct(), f"{name}-candidates", PAIRS)
        whole = written(rows_with_ids(docs, "id", ids(left)).mapInArrow(
            _sets("id", "text"), "id long, shingles array<long>"), f"{name}-sets")
        return written(left.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b")
                       .mapInArrow(_similar(percent), "a long, b long").distinct(), name, PAIRS)

    def postings(leaders: DataFrame) -> DataFrame:
        return rows_with_ids(filled.select("id", "prefix"), "id", leaders).select(
            F.explode("prefix").alias("shingle"), F.col("id").alias("leader"))

    # Counting the holders of a shingle and finding them again share one shuffle.
    holders = postings(members.filter("id = leader").select("id")).repartition("shingle")
    least = (holders.groupBy("shingle").agg(F.min("leader").alias("least"), F.max("leader").alias("most"))
             .filter("least < most").drop("most"))
    shared = written(holders.join(least, "shingle"), "shared")
    best = Window.partitionBy("leader").orderBy(F.desc("count"), "least")
    near = (shared.filter("leader != least").groupBy("leader", "least").count()
            .withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= STARS).select("leader", "least"))
    near = near.union(members.filter("id != leader").select("id", "leader")).distinct().toDF("a", "b")
    stars = verified(plausible(near, "near"), "stars")
    found = components(stars)

    # What is left: prefix shingles whose holders lie in several components.
    placed = members.join(found, "id", "left").select(
        "id", "leader", "n", F.coalesce("component_id", "id").alias("part"))
    placed = written(placed, "placed")
    parted = placed.groupBy("leader").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    # Shingles are never null; saying so keeps both uses of these rows identical, so that Spark shuffles them once.
    held = (shared.select("shingle", "leader").union(postings(parted.select("leader"))).filter("shingle is not null")
            .distinct().join(placed, "leader").select("shingle", "id", "part").repartition("shingle"))
    held = written(held.join(_spanning(held), "shingle"), "held")
    held = written(held.join(rows_with_ids(marked, "id", held.select("id").distinct()).distinct(), "id"), "held-marks")
    x, y = held.filter("part != low").alias("x"), held.alias("y")
    across = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part"))
                     & _may_be_similar("x", "y", percent))
              .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
    rest = verified(across, "across")
    linked = components(stars.union(rest).union(copies))
    return (described.select(F.col("id"), F.col("n").alias("n_shingles")).join(linked, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest id stays.

    Documents with no shingles have no copies and stay. Of rows that repeat an
    id one stays; rows without an id can't be compared and stay as they are.
    """
    found = written(similar_documents(docs, id_col, text_col, percent), "similar")
    kept = rows_with_ids(docs, id_col, found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct(),
                         "left_anti")
    again = written(found.groupBy(id_col).count().filter("count > 1").select(id_col), "repeated")
    if again.isEmpty():
        return kept
    return (rows_with_ids(kept, id_col, again, "left_anti")
            .unionByName(rows_with_ids(kept, id_col, again).dropDuplicates([id_col])))
