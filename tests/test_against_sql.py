"""Each query with a DuckDB restatement returns the same multiset of rows."""

from __future__ import annotations

import pytest

from catalink.plans import explore, gold, ingest, silver
from catalink.plans.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

PLANS = {
    **{n: getattr(silver, n) for n in (
        "dim_entity", "dim_level", "dim_type", "dim_attribute", "dim_field", "dim_skill",
        "bridge_level", "bridge_type", "bridge_attribute", "bridge_field", "bridge_skill",
        "fact_edge", "edge_reciprocity")},
    **{n: getattr(gold, n) for n in (
        "entity_tag_sets", "entity_summary", "stats_by_level", "stats_by_type", "stats_by_attribute",
        "stats_by_skill", "top_level_combinations", "flagged_by_type", "variant_label", "untagged_count",
        "out_degree_profile", "stage_rank", "advancing_edges", "graph_roots", "longest_from",
        "longest_chains", "chains_named")},
    **{n: getattr(ingest, n) for n in (
        "listing_flatten", "payload_required_keys", "fetch_rejections", "bronze_envelope",
        "bronze_upsert", "ingest_failure_gate")},
    **{n: getattr(explore, n) for n in (
        "display_stage", "forward_neighbors", "stage_tree", "stage_tree_overflow", "display_labels",
        "filter_by_tags", "search_by_name", "filter_by_flag", "filtered_total", "page_entities",
        "entity_by_id", "top_chains", "stat_listing", "filtered_listing_page")},
    "edge_neighbors": gold.edge_neighbors,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = PLANS[name](spark, root)
    cols, expected = rows_of_sql(duck(root), oracle_queries()[name])
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
