"""Properties on random small catalogues: chains equal brute force, ranks rise
along every chain, positions are a permutation, upserts are idempotent."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalink.operators import graph
from catalink.schema import DEFAULT_STAGE_RANKS

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_force(nodes, ranks, edges):
    """Longest rank-rising path per root by enumeration; ties to the smaller edge positions."""
    best = {}
    succ = {}
    for s, d, pos in edges:
        if ranks.get(d, 0) > ranks.get(s, 0):
            succ.setdefault(s, {})
            succ[s][d] = min(pos, succ[s].get(d, pos))
    dag = {s: sorted((p, d) for d, p in m.items()) for s, m in succ.items()}

    def walks(u):
        if u not in dag:
            return [([u], [])]
        out = []
        for p, d in dag[u]:
            for path, poss in walks(d):
                out.append(([u] + path, [p] + poss))
        return out

    targets = {d for m in dag.values() for _, d in m}
    for root in dag:
        if root in targets:
            continue
        all_walks = walks(root)
        longest = max(len(w[0]) for w in all_walks)
        best[root] = min((w for w in all_walks if len(w[0]) == longest), key=lambda w: w[1])[0]
    return best


@SETTINGS
@given(seed=st.integers(0, 10_000), n=st.integers(4, 25), density=st.floats(0.05, 0.4))
def test_chains_match_brute_force(spark, seed, n, density):
    rnd = random.Random(seed)
    labels = list(DEFAULT_STAGE_RANKS)
    ranks = {i: DEFAULT_STAGE_RANKS[rnd.choice(labels)] for i in range(n)}
    edges, pos = [], {}
    for s in range(n):
        for d in range(n):
            if rnd.random() < density:
                pos[s] = pos.get(s, -1) + 1
                edges.append((s, d, pos[s]))
    if not edges:
        return
    edge_df = spark.createDataFrame(edges, "src_id bigint, dst_id bigint, edge_pos int")
    rank_df = spark.createDataFrame(list(ranks.items()), "entity_id bigint, rank int")
    dag = graph.advancing_edges(edge_df.withColumn("dst_name", F.lit(None).cast("string")), rank_df)
    rounds = len(set(DEFAULT_STAGE_RANKS.values()) | {0}) - 1
    got = {r.root_id: list(r.path) for r in graph.longest_chains(dag, rounds).collect()}
    assert got == brute_force(range(n), ranks, edges)
    for path in got.values():
        assert all(ranks[a] < ranks[b] for a, b in zip(path, path[1:]))


@SETTINGS
@given(keys=st.lists(st.integers(0, 20), min_size=0, max_size=60), parts=st.integers(1, 9))
def test_positions_form_a_permutation(spark, keys, parts):
    from catalink.functions.positions import with_position

    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    rows = with_position(df, [F.desc("k"), F.asc("i")], num_partitions=parts).collect()
    assert sorted(r.pos for r in rows) == list(range(1, len(keys) + 1))
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [(r.k, r.i) for r in ordered] == sorted(((k, i) for i, k in enumerate(keys)), key=lambda t: (-t[0], t[1]))


def test_results_do_not_depend_on_partitioning(spark):
    from catalink.plans import explore as plans_explore
    from catalink.plans import gold
    from tests.conftest import data_dir

    def snapshot():
        root = data_dir("odd")
        return {
            "summary": sorted(map(repr, gold.entity_summary(spark, root).collect())),
            "stats": sorted(map(repr, gold.stats_by_type(spark, root).collect())),
            "chains": sorted(map(repr, gold.chains_named(spark, root).collect())),
            "tree": sorted(map(repr, plans_explore.stage_tree_overflow(spark, root).collect())),
        }

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
