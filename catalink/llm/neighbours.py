"""Nearest vectors by a forest of random-projection trees.

Each tree halves a bounded sample along random directions down to small leaves; every vector
of the table is then filed under its leaf in each tree. A query walks all trees together: one
priority queue holds the branches not taken, by how far the query lies from their border,
and leaves are opened in that order until enough vectors are in view. These are ranked by
their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from catalink.sinks.scratch import saved


#: Vectors that the trees are grown on at most, about.
SAMPLE = 50_000
TREES = 12
#: Sampled vectors in a leaf at most.
LEAF = 128
#: Vectors that a query is compared with at least, counted once for each tree: this many, and
#: this share of the table. Trees do not grow with the table, but their leaves do, so only a
#: share opens as many leaves at any size. Of vectors scattered in 64 dimensions around few
#: centres, this finds over nine in ten of the nearest, and more the larger the table.
IN_VIEW = 32_000
SHARE_IN_VIEW = 0.64
#: Filed vectors that one task compares at a time, on average.
ROWS_PER_PART = 20_000


class Tree:
    """Inner nodes have a direction, a border and two children; a child below 0 is a leaf."""

    def __init__(self, sample: np.ndarray, rng: np.random.Generator):
        directions, borders, self.children, self.leaves = [], [], [], 0
        waiting = [(np.arange(len(sample)), None, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = -1 - self.leaves
            if len(rows) > LEAF:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                along = sample[rows] @ (a - b)
                border = float(np.median(along))
                left = along < border
                if left.any():
                    node = len(borders)
                    directions.append(a - b)
                    borders.append(border)
                    self.children.append([0, 0])
                    waiting += [(rows[left], node, 0), (rows[~left], node, 1)]
            self.leaves += node < 0
            if parent is not None:
                self.children[parent][side] = node
        self.directions = np.array(directions, dtype=np.float32).reshape(len(borders), -1)
        self.borders = np.array(borders, dtype=np.float32)
        self.lengths = np.linalg.norm(self.directions, axis=1) if borders else self.borders

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.full(len(vectors), 0 if len(self.borders) else -1)
        children = np.array(self.children).reshape(-1, 2)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = (vectors[inner] * self.directions[node]).sum(1) >= self.borders[node]
            at[inner] = children[node, side.astype(int)]
        return -1 - at


def leaves_for(forest: list[Tree], sizes: list[dict[int, int]], query: np.ndarray, in_view: int) -> Iterator[tuple[int, int]]:
    """(tree, leaf) to open for a query, nearest borders first over all trees."""
    margins = [(t.directions @ query - t.borders) / np.maximum(t.lengths, 1e-30) for t in forest]
    queue = [(0.0, i, 0 if len(t.borders) else -1) for i, t in enumerate(forest)]
    seen = 0
    while queue and seen < in_view:
        far, tree, node = heapq.heappop(queue)
        while node >= 0:
            margin = float(margins[tree][node])
            near, other = forest[tree].children[node][:: -1 if margin >= 0 else 1]
            heapq.heappush(queue, (far + margin * margin, tree, other))
            node = near
        seen += sizes[tree].get(-1 - node, 0)
        yield tree, -1 - node


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), flat.dtype)


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, in_view: int = IN_VIEW) -> DataFrame:
    """The k nearest other vectors of each one whose vec_id is divisible by `every`: query_id,
    rank from 1, vec_id and score (Euclidean distance); ties go to the smaller vec_id.

    Vectors that are null, zero, of another length than most, or that hold null or non-finite
    numbers take no part, nor do rows without vec_id; of rows with one vec_id, one counts. Fewer than k others are
    all returned. Other columns are ignored. `in_view` raises the least number of vectors that
    a query is compared with; in large tables SHARE_IN_VIEW asks for more.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), v.cast("array<float>").alias("embedding")).where("vec_id is not null").where(usable)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = saved(rows.where(F.size("embedding") == sizes["n"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    queries = rows.where(F.col("vec_id") % every == 0)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest. A common
    # vector's ids are thinned in parts first.
    rows = rows.withColumn("same", F.xxhash64("embedding")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    for group in (["same", "part"], ["same"]):
        nth = F.row_number().over(Window.partitionBy(*group).orderBy("vec_id"))
        rows = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    rows = saved(rows.select("vec_id", "embedding"))

    n = rows.count()
    in_view = max(in_view, int(SHARE_IN_VIEW * n))
    share = min(1.0, SAMPLE / max(1, n))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toArrow()
    points = _matrix(sample.column(0).combine_chunks())
    forest = [Tree(points, np.random.default_rng(i)) for i in range(TREES)]

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("embedding"))
            for i, tree in enumerate(forest):
                leaf = tree.leaf_of(points) * TREES + i
                yield pa.record_batch({"leaf": leaf, "vec_id": batch.column("vec_id"), "embedding": batch.column("embedding")})

    filed = saved(rows.mapInArrow(file, "leaf long, vec_id long, embedding array<float>"))
    held: list[dict[int, int]] = [{} for _ in forest]
    for leaf, n in filed.groupBy("leaf").count().collect():
        held[leaf % TREES][leaf // TREES] = n

    def open_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(_matrix(batch.column("embedding"))):
                leaves = [leaf * TREES + tree for tree, leaf in leaves_for(forest, held, query, in_view)]
                same = batch.take(pa.array([i] * len(leaves)))
                yield pa.record_batch({"leaf": pa.array(leaves), "query_id": same.column("vec_id"), "query": same.column("embedding")})

    opened = queries.mapInArrow(open_leaves, "leaf long, query_id long, query array<float>")
    part = F.pmod(F.xxhash64("leaf"), F.lit(1 + filed.count() // ROWS_PER_PART)).alias("part")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k nearest of each leaf to each query that opens it."""
        queries, rows = queries.sort_by("leaf"), rows.sort_by("leaf")
        leaves, begins = np.unique(queries.column("leaf").to_numpy(), return_index=True)
        ends = np.append(begins[1:], queries.num_rows)
        low, high = (np.searchsorted(rows.column("leaf").to_numpy(), leaves, side) for side in ("left", "right"))
        asked, points = (_matrix(t.column(c).combine_chunks()).astype(float) for t, c in ((queries, "query"), (rows, "embedding")))
        query_ids, vec_ids = queries.column("query_id").to_numpy(), rows.column("vec_id").to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for begin, end, a, b in zip(begins, ends, low, high):
            for i in range(begin, end):
                score = np.sqrt(((points[a:b] - asked[i]) ** 2).sum(1))
                score[vec_ids[a:b] == query_ids[i]] = np.inf
                best = np.lexsort((vec_ids[a:b], score))[:k]
                best = best[score[best] < np.inf]
                found.append((np.full(len(best), query_ids[i]), vec_ids[a:b][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    by_part = opened.select("*", part).groupBy("part").cogroup(filed.select("*", part).groupBy("part"))
    scored = by_part.applyInArrow(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
