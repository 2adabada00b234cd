"""Exact top-k search by inner product, with KD-trees over and within shards of vectors.

A KD-tree over a sample cuts space into cells, and the vectors of a cell form
one or more shards of bounded size.  Each shard is cut by medians into leaves
with tight bounding boxes.  The greatest inner product a query can have with
anything in a box follows from the box's corners, so a query visits leaves
best first and stops where no box can beat its k-th score so far.

A query first searches the shard it lies in.  The k-th score found there goes
with it to those other shards whose own box can reach it; they return only
what does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 256
SAMPLE_ROWS = 8192  # vectors that decide where space is cut; every vector is searched
AREA_SHARDS = 1024  # shards whose boxes a block of queries is held against at once
NONE = np.iinfo(np.int64).min  # below every score
FOUND = "query_id long, vec_id long, score long"
BOXES = "length int, shard long, low array<double>, high array<double>"


def scaled_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` rounded down.

    Rows without id, without vector or with a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: the widest side is halved at its median until a leaf is small."""
    done, left = [], [np.arange(len(points))]
    while left:
        rows = left.pop()
        own = points[rows]
        side = int(np.argmax(np.ptp(own, axis=0))) if len(rows) > LEAF_ROWS and points.shape[1] else -1
        if side < 0 or np.ptp(own[:, side]) == 0:  # small enough, or equal points only
            done += np.array_split(rows, -(-len(rows) // LEAF_ROWS))
            continue
        order = np.argpartition(own[:, side], len(rows) // 2)
        left += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def greatest_products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, float]:
    """No product of a query (row) with a vector in a box (column) is above the first; no size of one above the second."""
    size = float(max(np.abs(x).max(initial=0) for x in (queries, low, high)))
    most = size * size * queries.shape[1]
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T + most * 1e-12, most  # more than all rounding


def search_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vec_id and score of each query's k best points that reach its ``least`` score.

    Equal scores go to the smaller id.  A point is no match for the query with its own id.
    """
    cells = leaves(points)
    low, high = (np.stack([f(points[c], axis=0) for c in cells]) for f in (np.min, np.max))
    bound, most = greatest_products(queries, low, high)
    if most >= 2 ** 53:  # products of doubles would no longer be exact integers
        points, queries = points.astype(np.int64), queries.astype(np.int64)
    order = np.argsort(-bound, axis=1)
    best = np.full((len(queries), k), NONE)
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(len(cells)):
        kth = np.maximum(best[:, 0], least)
        cell = order[:, step]
        open_ = np.flatnonzero(bound[np.arange(len(queries)), cell] >= kth)
        if not len(open_):
            break
        for c in np.unique(cell[open_]):
            q = open_[cell[open_] == c]
            score = (queries[q] @ points[cells[c]].T).astype(np.int64)
            score[query_ids[q][:, None] == ids[cells[c]]] = NONE
            both = np.concatenate([best[q], score], 1)
            best[q] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
            a, b = np.nonzero((score >= np.maximum(best[q, 0], least[q])[:, None]) & (score != NONE))
            found.append((q[a], ids[cells[c]][b], score[a, b]))
    q, i, s = (np.concatenate(x) for x in zip(*found))
    rank = np.lexsort((i, -s, q))
    q, i, s = q[rank], i[rank], s[rank]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], i[top], s[top]


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def cuts(points: np.ndarray, depth: int) -> tuple[list[int], list[float]]:
    """A KD-tree of ``depth`` levels: side and median at node n, whose children are 2n and 2n + 1 (node 1 is the root)."""
    sides, values, rows = [0] * 2 ** depth, [0.0] * 2 ** depth, {1: np.arange(len(points))}
    for node in range(1, 2 ** depth):
        own = points[rows[node]]
        if own.size:
            sides[node] = int(np.argmax(np.ptp(own, axis=0)))
            values[node] = float(np.median(own[:, sides[node]]))
            above = own[:, sides[node]] > values[node]
        else:
            above = np.zeros(len(own), bool)
        rows[2 * node], rows[2 * node + 1] = rows[node][~above], rows[node][above]
    return sides, values


def space_cells(vectors: DataFrame, shards: int) -> Column:
    """The cell of space that ``vector`` lies in, of about as many cells as ``shards``.

    The tree is fitted on ``SAMPLE_ROWS`` vectors; a cell has 16 of them or more on average.
    """
    depth = min((shards - 1).bit_length(), (SAMPLE_ROWS // 16).bit_length() - 1)
    if not depth:
        return F.lit(1)
    drawn = vectors.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().column("vector").to_pylist()
    points = np.zeros((len(drawn), max(map(len, drawn), default=0)))
    for row, vector in zip(points, drawn):
        row[:len(vector)] = vector
    side, value = (F.split(F.lit(",".join(map(str, x))), ",").cast(t) for x, t in zip(cuts(points, depth), ("array<int>", "array<double>")))
    above = lambda node: F.coalesce(F.get("vector", F.get(side, node)), F.lit(0.0)) > F.get(value, node)
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), lambda node, _: node * 2 + above(node).cast("int"))


def reached_shards(asked: DataFrame, boxes: DataFrame, blocks: int, areas: int) -> DataFrame:
    """``asked`` queries once for every other shard whose box can hold a vector that reaches their ``least`` score.

    ``asked`` has ``asker, query, length, shard, block, least``, and so has the
    result, with the shard to search.  Queries meet boxes in blocks of both.
    """
    columns = ["asker", "query", "length", "shard", "block", "least"]

    def route(wanted: pa.Table, held: pa.Table) -> pa.Table:
        if not wanted.num_rows or not held.num_rows:
            return wanted.select(columns).slice(0, 0)
        bound, _ = greatest_products(_matrix(wanted, "query"), _matrix(held, "low"), _matrix(held, "high"))
        shards = held.column("shard").to_numpy()
        q, box = np.nonzero((bound >= wanted.column("least").to_numpy()[:, None]) & (wanted.column("shard").to_numpy()[:, None] != shards))
        out = wanted.select(columns).take(pa.array(q))
        return out.set_column(columns.index("shard"), "shard", pa.array(shards[box], pa.int64()))

    keys = ["length", "block", "area"]
    spread = asked.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(areas - 1))).alias("area"))
    held = boxes.select("*", F.pmod(F.xxhash64("shard"), F.lit(areas)).cast("int").alias("area"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return spread.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(route, asked.select(*columns).schema)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the greatest inner products for each query.

    Both sides have ``vec_id`` and ``vector`` (see ``scaled_vectors``); queries
    are among the vectors.  Vectors only meet others of their length.  Equal
    scores rank by vec_id.  With fewer than k other vectors all are returned.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    place = [F.size("vector").alias("length"), space_cells(vectors, shards).alias("cell")]
    # a cell with more vectors than a shard may have, such as many equal ones, becomes several shards
    parts = vectors.select(*place).groupBy("length", "cell").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    shard = (F.col("cell").cast("long") * 2 ** 32 + F.pmod(F.xxhash64("vec_id"), "parts")).alias("shard")
    stored, asked = (rows.select("vec_id", "vector", *place).join(parts, ["length", "cell"]).select("vec_id", "vector", "length", shard)
                     for rows in (vectors, queries))
    asked = asked.select(F.col("vec_id").alias("asker"), F.col("vector").alias("query"), "length", "shard",
                         F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    def search(points: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, own = wanted.column("asker").to_numpy(), wanted.column("least").to_numpy()
        if not points.num_rows or not wanted.num_rows:
            q, i, s = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            q, i, s = search_shard(points.column("vec_id").to_numpy(), _matrix(points, "vector"), ids, _matrix(wanted, "query"), own, k)
        return pa.table({"query_id": pa.array(ids[q], pa.int64()), "vec_id": pa.array(i, pa.int64()),
                         "score": pa.array(s, pa.int64())})

    def search_home(key: tuple[pa.Scalar, ...], points: pa.Table, wanted: pa.Table) -> pa.Table:
        """What ``search`` finds, and a row with the shard's box."""
        found, held = search(points, wanted), _matrix(points, "vector")
        box = pa.table({"length": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
                        **{name: pa.array([f(held, axis=0).tolist()], pa.list_(pa.float64())) for name, f in (("low", np.min), ("high", np.max))}})
        return pa.concat_tables([found, box], promote_options="default")

    home = (stored.groupBy("length", "shard")
            .cogroup(asked.withColumn("least", F.lit(int(NONE))).groupBy("length", "shard"))
            .applyInArrow(search_home, f"{FOUND}, {BOXES}")).checkpoint()
    boxes = home.filter("low is not null").select("length", "shard", "low", "high")
    home = home.filter("query_id is not null").select("query_id", "vec_id", "score")
    kth = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    known = asked.join(kth, F.col("asker") == F.col("query_id"), "left").withColumn("least", F.coalesce("least", F.lit(int(NONE))))
    away = reached_shards(known, boxes, blocks, -(-shards // AREA_SHARDS)).checkpoint()
    keys = ["length", "shard", "block"]
    wanted = away.select(*(F.col(c).alias(c) for c in keys)).distinct()
    copies = stored.join(wanted, ["length", "shard"])  # vectors go only where queries ask for them
    others = copies.groupBy(*keys).cogroup(away.groupBy(*keys)).applyInArrow(search, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return home.union(others).select("query_id", place.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
