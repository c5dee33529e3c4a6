"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from catalink.sinks.scratch import saved



def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one batch: each node with the least node it reaches."""
    for batch in batches:
        nodes, at = np.unique(np.concatenate([c.to_numpy() for c in batch.columns]), return_inverse=True)
        parent = list(range(len(nodes)))

        def find(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for a, b in at.reshape(2, -1).T.tolist():
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        roots = np.array([find(i) for i in range(len(nodes))], dtype=np.int64)
        yield pa.record_batch({"node": nodes, "root": nodes[roots] if len(nodes) else nodes})


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (two long columns); root is the least node of
    the component. Batches are merged where they lie; a node that several batches gave
    different roots ties these together in the next round, and each node moves on to the root
    of its root, until no tie is left; the rounds grow with the logarithm of the longest path."""
    edges = saved(edges)  # few edges are then read by few tasks, however many found them
    while True:
        roots = edges.mapInArrow(_merge, "node long, root long").groupBy("node").agg(F.collect_set("root").alias("roots"))
        found = saved(roots.select("node", F.array_min("roots").alias("root"), "roots"))
        if found.where(F.size("roots") > 1).isEmpty():
            return found.select("node", "root")
        ties = found.where(F.size("roots") > 1).select(F.explode("roots").alias("node"), "root")
        above = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        edges = found.select("node", "root").join(above, "root").select("node", "top").union(ties)
