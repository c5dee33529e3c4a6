"""Physical plans: no cartesian or nested-loop joins and no Python UDFs; top-k
reports are top-k sorts; the tree cap is a per-group limit; lookups reach the scan."""

from __future__ import annotations

import os
import uuid

import pytest

from catalink.operators import explore as ops
from catalink.plans import explore, gold, ingest, silver
from catalink.sinks.lake import Lake
from tests.conftest import data_dir

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    silver.fact_edge, silver.edge_reciprocity, silver.dim_skill, gold.entity_summary, gold.edge_neighbors,
    gold.stats_by_level, gold.advancing_edges, gold.graph_roots, gold.chains_named, explore.top_chains,
    explore.filtered_listing_page, explore.neighbors_of, explore.stage_tree, explore.stage_tree_overflow,
    explore.display_labels, explore.entity_detail_view, ingest.listing_flatten, ingest.bronze_upsert,
    ingest.ingest_failure_gate,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_banned_operators(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.01")))
    assert not [b for b in BANNED if b in plan]


def test_top_chains_is_a_top_k_sort(spark):
    plan = plan_of(explore.top_chains(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_tree_cap_is_a_group_limit(spark):
    df = explore.stage_tree(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_reaches_the_scan(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, f"lookup-{uuid.uuid4().hex[:8]}"))
    lake.write_table(gold.entity_summary(spark, data_dir("sf0.01")), "serving", "summary")
    df = ops.entity_by_id(lake.read_table("serving", "summary"), 2)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(entity_id), EqualTo(entity_id,2)]" in plan
    assert df.count() == 1
