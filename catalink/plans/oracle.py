"""DuckDB SQL that restates some queries' results independently of Spark.

Each statement reads the landed tables registered as views under their own
names (raw_entities, detail_fetches, listing_pages, ingest_runs,
stage_ranks). The statements live beside the queries they restate; this
module only gathers them by query name.
"""

from __future__ import annotations

from catalink.plans import explore, gold, ingest, silver


def oracle_queries() -> dict[str, str]:
    return {
        "dim_entity": silver.DIM_ENTITY_SQL,
        "dim_level": silver.DIM_LEVEL_SQL,
        "dim_type": silver.DIM_TYPE_SQL,
        "dim_attribute": silver.DIM_ATTRIBUTE_SQL,
        "dim_field": silver.DIM_FIELD_SQL,
        "dim_skill": silver.DIM_SKILL_SQL,
        "bridge_level": silver.BRIDGE_LEVEL_SQL,
        "bridge_type": silver.BRIDGE_TYPE_SQL,
        "bridge_attribute": silver.BRIDGE_ATTRIBUTE_SQL,
        "bridge_field": silver.BRIDGE_FIELD_SQL,
        "bridge_skill": silver.BRIDGE_SKILL_SQL,
        "fact_edge": silver.FACT_EDGE_SQL,
        "edge_reciprocity": silver.EDGE_RECIPROCITY_SQL,
        "entity_tag_sets": gold.ENTITY_TAG_SETS_SQL,
        "entity_summary": gold.ENTITY_SUMMARY_SQL,
        "stats_by_level": gold.STATS_BY_LEVEL_SQL,
        "stats_by_type": gold.STATS_BY_TYPE_SQL,
        "stats_by_attribute": gold.STATS_BY_ATTRIBUTE_SQL,
        "stats_by_skill": gold.STATS_BY_SKILL_SQL,
        "top_level_combinations": gold.TOP_LEVEL_COMBINATIONS_SQL,
        "flagged_by_type": gold.FLAGGED_BY_TYPE_SQL,
        "variant_label": gold.VARIANT_LABEL_SQL,
        "untagged_count": gold.UNTAGGED_COUNT_SQL,
        "out_degree_profile": gold.OUT_DEGREE_PROFILE_SQL,
        "stage_rank": gold.STAGE_RANK_SQL,
        "advancing_edges": gold.ADVANCING_EDGES_SQL,
        "graph_roots": gold.GRAPH_ROOTS_SQL,
        "longest_from": gold.LONGEST_FROM_SQL,
        "longest_chains": gold.LONGEST_CHAINS_SQL,
        "chains_named": gold.CHAINS_NAMED_SQL,
        "listing_flatten": ingest.LISTING_FLATTEN_SQL,
        "payload_required_keys": ingest.PAYLOAD_REQUIRED_KEYS_SQL,
        "fetch_rejections": ingest.FETCH_REJECTIONS_SQL,
        "bronze_envelope": ingest.BRONZE_ENVELOPE_SQL,
        "bronze_upsert": ingest.BRONZE_UPSERT_SQL,
        "ingest_failure_gate": ingest.INGEST_FAILURE_GATE_SQL,
        "edge_neighbors": explore.EDGE_NEIGHBORS_SQL,
        "display_stage": explore.DISPLAY_STAGE_SQL,
        "forward_neighbors": explore.FORWARD_NEIGHBORS_SQL,
        "stage_tree": explore.STAGE_TREE_SQL,
        "stage_tree_overflow": explore.STAGE_TREE_OVERFLOW_SQL,
        "display_labels": explore.DISPLAY_LABELS_SQL,
        "filter_by_tags": explore.FILTER_BY_TAGS_SQL,
        "search_by_name": explore.SEARCH_BY_NAME_SQL,
        "filter_by_flag": explore.FILTER_BY_FLAG_SQL,
        "filtered_total": explore.FILTERED_TOTAL_SQL,
        "page_entities": explore.PAGE_ENTITIES_SQL,
        "entity_by_id": explore.ENTITY_BY_ID_SQL,
        "top_chains": explore.TOP_CHAINS_SQL,
        "stat_listing": explore.STAT_LISTING_SQL,
        "filtered_listing_page": explore.FILTERED_LISTING_PAGE_SQL,
    }
