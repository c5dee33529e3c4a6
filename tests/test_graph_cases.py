"""The ten-entity graph: ranks, the advancing DAG, chains, neighbours and trees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalink.operators import explore, graph, quality
from catalink.plans.catalogue import Catalogue
from catalink.schema import DEFAULT_STAGE_RANKS
from tests.payloads import raw_frame, ten_entity_graph


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, "", raw=raw_frame(spark, ten_entity_graph()), ladder=DEFAULT_STAGE_RANKS)


def test_edge_rows_and_reciprocity(cat):
    assert cat.fact_edge.count() == 16
    rows = sorted((r.src_id, r.dst_id) for r in cat.edge_reciprocity.collect())
    assert rows == sorted([(1, 6), (3, 99), (9, None)], key=lambda t: (t[0], t[1] or 0))


def test_chain_ranks_use_highest_level(cat):
    ranks = {r.entity_id: r.rank for r in cat.entity_ranks.collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 0, 8: 0, 9: 5, 10: 0}


def test_advancing_pairs(cat):
    pairs = sorted((r.src_id, r.dst_id) for r in cat.dag.collect())
    assert pairs == [(1, 2), (1, 6), (2, 3), (3, 4), (3, 5), (4, 6), (5, 6), (7, 1), (8, 9)]


def test_roots_and_chains(cat):
    assert sorted(r.root_id for r in graph.graph_roots(cat.dag).collect()) == [7, 8]
    chains = {r.root_id: (list(r.path), r.depth, r.leaf_id) for r in cat.chains.collect()}
    assert chains == {7: ([7, 1, 2, 3, 4, 6], 6, 6), 8: ([8, 9], 2, 9)}


def test_longest_from_covers_every_node(cat):
    rows = {r.node_id: (r.hops, r.next_id) for r in graph.longest_from(cat.dag, cat.rounds).collect()}
    assert rows[7] == (5, 1)
    assert rows[3] == (2, 4)
    assert rows[6] == (0, None)
    assert set(rows) == {1, 2, 3, 4, 5, 6, 7, 8, 9}


def test_tie_goes_to_first_listed_successor(spark):
    from tests.payloads import payload

    docs = [
        payload(3, levels=["Child"], nxt=[5, 4]),
        payload(4, levels=["Adult"], nxt=[6]),
        payload(5, levels=["Armor"], nxt=[6]),
        payload(6, levels=["Ultimate"]),
    ]
    c = Catalogue(spark, "", raw=raw_frame(spark, docs), ladder=DEFAULT_STAGE_RANKS)
    assert [list(r.path) for r in c.chains.collect()] == [[3, 5, 6]]


def test_neighbors_both_directions(cat):
    nb = cat.neighbors
    assert nb.where(F.col("direction") == "next").count() == 14
    prior = nb.where(F.col("direction") == "prior")
    assert prior.count() == 16
    owners = [r.owner_id for r in prior.collect()]
    assert 99 in owners and None in owners
    check = quality.contract_check(nb, "neighbors", not_null=("owner_id",)).first()
    assert check.violations == 1


def test_level_stats_and_untagged(cat):
    stats = {r.label: r.entity_count for r in cat.stats("level").collect()}
    assert stats.pop("Child") == 2
    assert len(stats) == 8 and set(stats.values()) == {1}
    assert quality.untagged_count(cat.summary).first().n == 1


def test_display_stage_and_tree(cat):
    stages = {r.entity_id: (r.stage, r.stage_rank) for r in explore.display_stage(cat.summary, cat.ranks).collect()}
    assert stages[5] == ("Child", 3)
    assert stages[7] == ("?", 99)
    assert stages[8] == ("Unknown", 0)
    assert stages[10] == ("Unlisted", 99)
    forward = explore.forward_neighbors(cat.neighbors, cat.summary, cat.ranks)
    tree = explore.stage_tree(forward).orderBy("owner_id", "stage_pos", "slot").collect()
    by_owner = {}
    for r in tree:
        by_owner.setdefault(r.owner_id, []).append((r.stage, r.related_id))
    assert by_owner[3] == [("Adult", 4), ("Adult", 4)]
    assert by_owner[5] == [("Ultimate", 6), ("?", 7)]
    assert 7 not in by_owner


def test_summary_successor_counts(cat):
    counts = {r.entity_id: r.next_count for r in cat.summary.collect()}
    assert counts == {1: 2, 2: 1, 3: 3, 4: 2, 5: 2, 6: 2, 7: 1, 8: 1, 9: 0, 10: 0}
