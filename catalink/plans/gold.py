"""Gold marts, statistics and chain tables over the landed raw table and ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import graph, marts, quality
from catalink.plans.catalogue import Catalogue
from catalink.plans.sql_parts import DAG, EDGES, PARSED, SUMMARY, family
from catalink.schema import TYPE


def entity_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, its sorted distinct level labels."""
    return Catalogue(spark, root).tag_sets("level")


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised entity mart."""
    return Catalogue(spark, root).summary


def edge_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each edge from both ends with the other end's card."""
    return Catalogue(spark, root).neighbors


def stats_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities per level label, largest first."""
    return Catalogue(spark, root).stats("level")


def stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities per type label, largest first."""
    return Catalogue(spark, root).stats("type")


def stats_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities per attribute label, largest first."""
    return Catalogue(spark, root).stats("attribute")


def stats_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities per skill name, largest first."""
    return Catalogue(spark, root).stats("skill")


def top_level_combinations(spark: SparkSession, root: str) -> DataFrame:
    """The five commonest whole level arrays."""
    return marts.top_level_combinations(Catalogue(spark, root).summary, k=5)


def flagged_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Type bridge rows of flagged entities per type label."""
    c = Catalogue(spark, root)
    return marts.flagged_by_type(c.dim_entity, c.bridge("type"), c.dim("type"), TYPE)


def variant_label(spark: SparkSession, root: str) -> DataFrame:
    """Two-way display label from the flag."""
    return marts.variant_label(Catalogue(spark, root).summary)


def untagged_count(spark: SparkSession, root: str) -> DataFrame:
    """Entities without any level label."""
    return quality.untagged_count(Catalogue(spark, root).summary)


def out_degree_profile(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing edge rows per source, to expose hubs."""
    return marts.out_degree_profile(Catalogue(spark, root).fact_edge)


def stage_rank(spark: SparkSession, root: str) -> DataFrame:
    """Chain rank of each entity: the highest ladder rank of its labels."""
    return Catalogue(spark, root).entity_ranks


def advancing_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rank-rising edge pairs: the advancing DAG."""
    return Catalogue(spark, root).dag


def graph_roots(spark: SparkSession, root: str) -> DataFrame:
    """Roots of the advancing DAG."""
    return graph.graph_roots(Catalogue(spark, root).dag)


def longest_from(spark: SparkSession, root: str) -> DataFrame:
    """Per DAG node, the most hops reachable and the successor starting such a path."""
    c = Catalogue(spark, root)
    return graph.longest_from(c.dag, c.rounds)


def longest_chains(spark: SparkSession, root: str) -> DataFrame:
    """One longest stage-advancing chain per root."""
    return Catalogue(spark, root).chains


def chains_named(spark: SparkSession, root: str) -> DataFrame:
    """Longest chains with root and leaf names, deepest first."""
    return Catalogue(spark, root).chains_named


# ---- DuckDB statements of the same results, used by the tests -------------


def _stats_sql(alias: str) -> str:
    return f"""WITH {SUMMARY}
SELECT label, entity_count, CAST(row_number() OVER (ORDER BY entity_count DESC, label) AS INTEGER) AS pos
FROM (SELECT d.label, count(DISTINCT b.entity_id) AS entity_count
      FROM {alias}_b b JOIN {alias}_d d ON b.tag_id = d.tag_id
      GROUP BY d.label)"""


ENTITY_TAG_SETS_SQL = f"WITH {SUMMARY}\nSELECT entity_id, labels FROM lv_s"
ENTITY_SUMMARY_SQL = f"WITH {SUMMARY}\nSELECT * FROM summary"
STATS_BY_LEVEL_SQL = _stats_sql("lv")
STATS_BY_TYPE_SQL = _stats_sql("ty")
STATS_BY_ATTRIBUTE_SQL = _stats_sql("at")
STATS_BY_SKILL_SQL = f"""WITH {PARSED},{family('sk', 'skills', 'skill')}
SELECT label, entity_count, CAST(row_number() OVER (ORDER BY entity_count DESC, label) AS INTEGER) AS pos
FROM (SELECT d.label, count(DISTINCT b.entity_id) AS entity_count
      FROM sk_b b JOIN sk_d d ON b.tag_id = d.tag_id
      GROUP BY d.label)"""
TOP_LEVEL_COMBINATIONS_SQL = f"""WITH {SUMMARY}
SELECT levels, n, CAST(row_number() OVER (ORDER BY n DESC, levels) AS INTEGER) AS pos
FROM (SELECT levels, count(*) AS n FROM summary GROUP BY levels)
ORDER BY n DESC, levels LIMIT 5"""
FLAGGED_BY_TYPE_SQL = f"""WITH {SUMMARY}
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS pos
FROM (SELECT d.label, count(*) AS n
      FROM p JOIN ty_b b ON b.entity_id = p.id JOIN ty_d d ON d.tag_id = b.tag_id
      WHERE p.flag GROUP BY d.label)"""
VARIANT_LABEL_SQL = f"""WITH {SUMMARY}
SELECT entity_id, CASE WHEN flag THEN 'X-Antibody' ELSE 'Normal' END AS variant FROM summary"""
UNTAGGED_COUNT_SQL = f"WITH {SUMMARY}\nSELECT count(*) FILTER (WHERE len(levels) = 0) AS n FROM summary"
OUT_DEGREE_PROFILE_SQL = f"WITH {PARSED},{EDGES}\nSELECT src_id, count(*) AS out_degree FROM edges GROUP BY src_id"
STAGE_RANK_SQL = f"WITH RECURSIVE {DAG}\nSELECT entity_id, rank FROM ranks"
ADVANCING_EDGES_SQL = f"WITH RECURSIVE {DAG}\nSELECT src_id, dst_id, edge_pos FROM dag"
GRAPH_ROOTS_SQL = f"WITH RECURSIVE {DAG}\nSELECT DISTINCT src_id AS root_id FROM dag WHERE src_id NOT IN (SELECT dst_id FROM dag)"
LONGEST_CHAINS_SQL = f"""WITH RECURSIVE {DAG}
SELECT b.start_id AS root_id, b.path[-1] AS leaf_id, b.path, CAST(len(b.path) AS BIGINT) AS depth
FROM best b WHERE b.start_id NOT IN (SELECT dst_id FROM dag)"""
LONGEST_FROM_SQL = f"""WITH RECURSIVE {DAG}
SELECT n.node_id, CAST(coalesce(len(b.path) - 1, 0) AS INTEGER) AS hops, b.path[2] AS next_id
FROM (SELECT src_id AS node_id FROM dag UNION SELECT dst_id FROM dag) n
LEFT JOIN best b ON b.start_id = n.node_id"""
CHAINS_NAMED_SQL = f"""WITH RECURSIVE {DAG}
SELECT r.name AS root_name, l.name AS leaf_name, CAST(len(b.path) AS BIGINT) AS depth, b.path,
       CAST(row_number() OVER (ORDER BY len(b.path) DESC, b.path) AS INTEGER) AS pos
FROM best b JOIN p r ON r.id = b.start_id JOIN p l ON l.id = b.path[-1]
WHERE b.start_id NOT IN (SELECT dst_id FROM dag)"""
