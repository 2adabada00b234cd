"""Near-duplicate groups: an exact Jaccard join of word n-gram sets.

Two texts link when the share of common shingles in all their shingles reaches
a threshold.  The join never compares all pairs and loses no link:

* Texts with equal sets are one node from the start.
* Several global token orders, rare tokens first, are fixed by a hashed table
  of document frequencies (fixed size, so it can be broadcast).  Under every
  order, two linked sets must share a token within their first few ones.
* The first order proposes pairs: in each bucket of sets that share such a
  token, every set is first tried against the bucket's leader, and only sets
  not linked with it are compared with the others.  A large group of copies
  thus costs about one comparison a member.
* A pair must also share leading tokens under each of the other orders, and
  counts of its shingles by hash range must leave room for enough common ones,
  before its whole sets are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.hashed_words import hash_words, mix, slices
from sluice.operators.graph import connected_components
from sluice.session import remove_run_dir, run_dir

TABLE_BITS = 22
CHUNKS = 64
ORDERS = 3
MEMBER_BITS = 26


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for sets as small as a text's, sorting is several times faster than hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    words, text, _ = hash_words(column)
    counts = np.bincount(text, minlength=len(column))
    ends = np.cumsum(counts)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        rolled[:len(words) - k] += mix(words[k:] + np.uint64(k + 1))
    rolled = mix(rolled)
    out = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= width:
            out.append(_distinct(rolled[end - n:end - width + 1]))
        elif n:
            own = words[end - n:end] + np.arange(1, n + 1, dtype=np.uint64)
            out.append(mix(mix(own).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def ordered_prefix(shingles: np.ndarray, levels: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The leading tokens of a set under one global order, in that order.

    The order sorts by frequency level, then by a hash that differs by order.
    Sets that reach the threshold with this one share at least one of them.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    keys = levels[_cell(shingles)].astype(np.uint64) << np.uint64(55)
    keys |= mix(shingles ^ np.uint64(order * 0x5851F42D4C957F2D + 1)) >> np.uint64(9)
    n = len(keys)
    k = n - (n * percent + 99) // 100 + 1
    return np.sort(np.partition(keys, k - 1)[:k]).astype(np.int64)


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Level of document frequency for each cell of a hashed table of fixed size.

    Every task counts its own texts; the parts are added up chunk by chunk.
    """
    size = (1 << TABLE_BITS) // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                table += np.bincount(_cell(np.concatenate(shingle_sets(part.column("text"), width))),
                                     minlength=len(table)).astype(np.uint32)
        # beyond 255 in one task a cell is common anyway; any table gives a valid order
        small = np.minimum(table, 255).astype(np.uint8).reshape(CHUNKS, size)
        full = [k for k in range(CHUNKS) if small[k].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array([small[k].tobytes() for k in full], pa.binary())], ["chunk", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = sums.setdefault(k, np.zeros(size, np.int64))
                own += np.frombuffer(cells.as_buffer(), np.uint8)
        levels = [np.minimum(255, 6 * np.log2(v + 1)).astype(np.uint8).tobytes() for v in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())],
                                         ["chunk", "cells"])

    schema = "chunk int, cells binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    levels = np.zeros((CHUNKS, size), np.uint8)
    for row in parts.collect():  # CHUNKS rows, four megabytes in all
        levels[row.chunk] = np.frombuffer(bytes(row.cells), np.uint8)
    return levels.reshape(-1)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << MEMBER_BITS))


def _members(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every id in ``a`` and ``b``; it may seem to hold a few others."""
    slots = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(_slot("node").alias("slot"))
    rows = (slots.groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toPandas())
    bits = np.zeros(1 << (MEMBER_BITS - 6), np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def _among(slots: np.ndarray, members: np.ndarray) -> pa.Array:
    return pa.array(((members[slots >> 6] >> (slots & 63)) & 1).astype(bool))


def _close_enough(a: str, b: str, percent: int):
    """Whether sets of these sizes, first common at these positions, can reach the threshold."""
    return F.expr(f"least({a}.n - {a}.pos, {b}.n - {b}.pos) * {100 + percent} >= {percent} * ({a}.n + {b}.n)"
                  f" and 100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``doc_id, n_shingles, component_id``, one row per input row.

    Words lie between white space, with A-Z in lower case.  Sets link when
    ``100 * common >= percent * all``.  ``component_id`` is the least doc_id
    reachable by links, the document's own if it has none.  A null or empty
    text has no shingles and no links.  A row without doc_id links nothing and
    has a null component; repeated rows are returned each.
    """
    spark = docs.sparkSession
    kept, buckets = run_dir(spark, "near-duplicates"), run_dir(spark, "shingle-buckets")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(frequency_levels(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                prints = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else (0, 0) for s in sets]
                prints = np.array(prints, np.uint64).reshape(-1, 2).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                     pa.array([ordered_prefix(s, levels.value, 0, percent) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n", "h1", "h2", "prefix"])

    described = _written(docs.mapInArrow(
        describe, "doc_id long, n long, h1 long, h2 long, prefix array<long>"), f"{kept}/shingle-sets")
    same_set = ["n", "h1", "h2"]
    linkable = described.filter("n > 0 and doc_id is not null").groupBy(*same_set)
    classes = linkable.agg(F.min("doc_id").alias("node"))
    tokens = (linkable.agg(F.min("doc_id").alias("node"), F.any_value("prefix").alias("prefix"))
              .select("node", "n", F.posexplode("prefix").alias("pos", "token")))
    bucket = Window.partitionBy("token")
    shared = _written(
        tokens.select("*", F.count(F.lit(1)).over(bucket).alias("size"),
                      F.min(F.struct("pos", "n", "node")).over(bucket).alias("leader"))
        .filter("size > 1").drop("size"), f"{buckets}/shared-tokens")
    others = [f"prefix{k}" for k in range(1, ORDERS)]
    placed = docs.filter("doc_id is not null").select("doc_id", "text", _slot("doc_id").alias("slot"))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs ``a, b`` that link."""
        own = run_dir(spark, name)
        pairs = _written(pairs, f"{own}/pairs")
        members = spark.sparkContext.broadcast(_members(pairs))

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column("slot").to_numpy()
                for part in slices(batch.filter(_among(slots, members.value)), "text"):
                    sets = shingle_sets(part.column("text"), width)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("slot"), pa.array([s.tobytes() for s in sets], pa.binary()),
                         pa.array([range_counts(s).tobytes() for s in sets], pa.binary()),
                         *(pa.array([ordered_prefix(s, levels.value, k, percent) for s in sets], pa.list_(pa.int64()))
                           for k in range(1, ORDERS))], ["node", "slot", "shingles", "counts", *others])

        sets = _written(placed.mapInArrow(fetch, "node long, slot long, shingles binary, counts binary, " + ", ".join(
            f"{c} array<long>" for c in others)), f"{own}/sets")
        brief = ["counts", *others]
        both = pairs
        for side in ("a", "b"):
            both = both.join(sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in brief)), side)
        for c in others:
            both = both.filter(F.arrays_overlap(f"a_{c}", f"b_{c}"))
        both = _written(both.select("a", "b", F.col("a_counts").alias("left"), F.col("b_counts").alias("right"))
                        .mapInArrow(_passing(_room, percent), "a long, b long"), f"{own}/candidates")
        left = spark.sparkContext.broadcast(_members(both))
        needed = sets.select("node", "slot", "shingles").mapInArrow(
            lambda batches: (b.filter(_among(b.column("slot").to_numpy(), left.value)) for b in batches),
            "node long, slot long, shingles binary")
        for side, column in (("a", "left"), ("b", "right")):
            both = both.join(needed.select(F.col("node").alias(side), F.col("shingles").alias(column)), side)
        links = _written(both.select("a", "b", "left", "right")
                         .mapInArrow(_passing(_common, percent), "a long, b long"), f"{kept}/{name}")
        remove_run_dir(spark, own)
        return links

    led = shared.select("*", F.expr("leader.node").alias("lead"))
    tried = (led.select(F.struct("node", "n", "pos").alias("x"), F.col("leader").alias("y"))
             .filter("x.node != y.node").filter(_close_enough("x", "y", percent))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    to_leader = verified(tried, "leader-links")
    settled = to_leader.select(F.col("a").alias("node"), F.col("b").alias("lead"), F.lit(True).alias("linked"))
    state = _written(led.join(settled, ["node", "lead"], "left").select(
        "token", F.struct("node", "n", "pos").alias("row"),
        F.expr("linked is not null or node = lead").alias("settled")), f"{buckets}/state")
    x = state.filter("not settled").select("token", F.col("row").alias("x"))
    y = state.select("token", F.col("row").alias("y"), "settled")
    rest = (x.join(y, "token").filter("x.node != y.node and (settled or x.node < y.node)")
            .filter(_close_enough("x", "y", percent))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    known = to_leader.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = to_leader.union(verified(rest.join(known, ["a", "b"], "left_anti"), "other-links"))
    remove_run_dir(spark, buckets)
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = (classes.join(groups.select(F.col("id").alias("node"), "group_id"), "node", "left")
              .select(*same_set, F.coalesce("group_id", "node").alias("component_id")))
    return (described.select("doc_id", *same_set).join(labels, same_set, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.expr("case when doc_id is null then null when n = 0 then doc_id else component_id end")
                    .alias("component_id")))


def range_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of equal hash ranges, about four to eight in each."""
    bits = max(0, (len(shingles) // 4).bit_length() - 1)
    cell = shingles >> np.uint64(64 - bits) if bits else np.zeros(len(shingles), np.uint64)
    return np.bincount(cell.astype(np.int64), minlength=1 << bits).astype(np.uint32)


def _room(left: memoryview, right: memoryview) -> tuple[int, int]:
    """The most shingles two sets can have in common by their range counts, and the sum of their sizes."""
    a, b = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
    size = min(len(a), len(b))
    a, b = a.reshape(size, -1).sum(1), b.reshape(size, -1).sum(1)
    return int(np.minimum(a, b).sum()), int(a.sum() + b.sum())


def _common(left: memoryview, right: memoryview) -> tuple[int, int]:
    """How many shingles two sets have in common, and the sum of their sizes."""
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    return len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)


def _passing(compare, percent: int):
    """Keeps the pairs ``a, b`` whose common share, as ``compare`` sees it, reaches the threshold."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                common, sizes = compare(left.as_buffer(), right.as_buffer())
                keep.append(100 * common >= percent * (sizes - common))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
    return check


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the least doc_id.

    Rows without doc_id belong to no group and stay.  Repeated rows with the
    same doc_id are one document and stay together.
    """
    groups = near_duplicate_groups(docs, width, percent)
    gone = groups.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
