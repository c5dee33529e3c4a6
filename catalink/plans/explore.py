"""Serving questions with the parameters a listing page or dashboard sends.

Each function takes (spark, root, ...parameters) with the defaults a user of
the listing sees first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import explore, graph
from catalink.plans.catalogue import Catalogue
from catalink.plans.sql_parts import DAG, FORWARD, NEIGHBORS, SUMMARY


def filter_by_tags(spark: SparkSession, root: str, level: str | None = "Child", type: str | None = None, attribute: str | None = "Guard") -> DataFrame:
    """Summary rows carrying every given level, type and attribute label."""
    return explore.filter_by_tags(Catalogue(spark, root).summary, level, type, attribute)


def search_by_name(spark: SparkSession, root: str, text: str = "tal_") -> DataFrame:
    """Summary rows whose name contains ``text`` ignoring case."""
    return explore.search_by_name(Catalogue(spark, root).summary, text)


def filter_by_flag(spark: SparkSession, root: str, value: bool | None = True) -> DataFrame:
    """Summary rows whose flag equals ``value``."""
    return explore.filter_by_flag(Catalogue(spark, root).summary, value)


def filtered_total(spark: SparkSession, root: str, level: str | None = "Adult", name: str | None = "ro", **filters) -> DataFrame:
    """Number of summary rows matching the listing filters."""
    summary = Catalogue(spark, root).summary
    return explore.filtered_total(explore.listing_filter(summary, level=level, name=name, **filters))


def page_entities(spark: SparkSession, root: str, limit: int = 20, offset: int = 40) -> DataFrame:
    """One page of summary rows in id order."""
    return explore.page_entities(Catalogue(spark, root).summary, limit, offset)


def filtered_listing_page(
    spark: SparkSession, root: str, level: str | None = "Adult", name: str | None = "ro", limit: int = 20, offset: int = 20, **filters
) -> DataFrame:
    """The listing endpoint: filters, total before paging and one page."""
    return explore.filtered_listing_page(Catalogue(spark, root).summary, limit, offset, level=level, name=name, **filters)


def entity_by_id(spark: SparkSession, root: str, entity_id: int = 2) -> DataFrame:
    """Point lookup of one entity's summary row."""
    return explore.entity_by_id(Catalogue(spark, root).summary, entity_id)


def neighbors_of(spark: SparkSession, root: str, entity_id: int = 1) -> DataFrame:
    """One entity's neighbours, next first, then by name."""
    return explore.neighbors_of(Catalogue(spark, root).neighbors, entity_id)


def stat_listing(spark: SparkSession, root: str, family: str = "type") -> DataFrame:
    """One family's tag statistics as (label, entity_count, pos)."""
    c = Catalogue(spark, root)
    return explore.stat_listing({f: c.stats(f) for f in ("level", "type", "attribute")}, family)


def top_chains(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k deepest named chains."""
    return explore.top_chains(Catalogue(spark, root).chains_named, k)


def display_stage(spark: SparkSession, root: str) -> DataFrame:
    """Display stage of each entity for the evolution tree."""
    c = Catalogue(spark, root)
    return explore.display_stage(c.summary, c.ranks)


def forward_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Next neighbours whose display stage ranks above their owner's."""
    c = Catalogue(spark, root)
    return explore.forward_neighbors(c.neighbors, c.summary, c.ranks)


def stage_tree(spark: SparkSession, root: str) -> DataFrame:
    """Evolution tree per entity, at most eight neighbours shown per stage."""
    c = Catalogue(spark, root)
    return explore.stage_tree(explore.forward_neighbors(c.neighbors, c.summary, c.ranks))


def stage_tree_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, how many forward neighbours the per-stage cap hides."""
    c = Catalogue(spark, root)
    return explore.stage_tree_overflow(explore.forward_neighbors(c.neighbors, c.summary, c.ranks))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display strings per entity."""
    c = Catalogue(spark, root)
    return explore.display_labels(c.summary, c.neighbors)


def shortest_routes(spark: SparkSession, root: str, entity_id: int = 1) -> DataFrame:
    """For one entity, the shortest route of links to every entity it can become."""
    c = Catalogue(spark, root)
    return graph.shortest_routes(c.fact_edge, c.dim_entity, entity_id)


def entity_detail_view(spark: SparkSession, root: str, entity_id: int = 1) -> DataFrame:
    """One entity's detail page: summary, neighbours, capped tree and hidden count."""
    c = Catalogue(spark, root)
    forward = explore.forward_neighbors(c.neighbors, c.summary, c.ranks)
    return explore.entity_detail_view(
        c.summary, c.neighbors, explore.stage_tree(forward), explore.stage_tree_overflow(forward), entity_id
    )


# ---- DuckDB statements of the same results, used by the tests -------------

_SUMMARY_COLS = "entity_id, name, flag, release_date, image_url, levels, types, attributes, fields, next_count"

EDGE_NEIGHBORS_SQL = f"WITH {NEIGHBORS}\nSELECT * FROM nb"
DISPLAY_STAGE_SQL = f"WITH {FORWARD}\nSELECT entity_id, stage, stage_rank FROM ds"
FORWARD_NEIGHBORS_SQL = f"WITH {FORWARD}\nSELECT owner_id, related_id, related_name, condition, stage, stage_rank FROM fw"
STAGE_TREE_SQL = f"""WITH {FORWARD},
slots AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id, stage ORDER BY related_name, related_id, condition NULLS LAST) AS slot
    FROM fw
)
SELECT owner_id, stage, stage_rank,
       CAST(dense_rank() OVER (PARTITION BY owner_id ORDER BY stage_rank, stage) AS INTEGER) AS stage_pos,
       CAST(slot AS INTEGER) AS slot, related_id, related_name, condition
FROM slots WHERE slot <= 8"""
STAGE_TREE_OVERFLOW_SQL = f"""WITH {FORWARD}
SELECT owner_id, CAST(sum(greatest(n - 8, 0)) AS BIGINT) AS hidden_total
FROM (SELECT owner_id, stage, count(*) AS n FROM fw GROUP BY owner_id, stage) GROUP BY owner_id"""
DISPLAY_LABELS_SQL = f"""WITH {NEIGHBORS}
SELECT s.entity_id,
       CASE WHEN len(s.levels) > 0 THEN array_to_string(s.levels, ', ') ELSE '—' END AS levels_text,
       CASE WHEN len(s.types) > 0 THEN array_to_string(s.types, ', ') ELSE '—' END AS types_text,
       CASE WHEN len(s.attributes) > 0 THEN array_to_string(s.attributes, ', ') ELSE '—' END AS attributes_text,
       (SELECT string_agg(n.related_name, ', ' ORDER BY n.related_name) FROM nb n
        WHERE n.owner_id = s.entity_id AND n.direction = 'next') AS next_names
FROM summary s"""
FILTER_BY_TAGS_SQL = f"""WITH {SUMMARY}
SELECT {_SUMMARY_COLS} FROM summary WHERE list_contains(levels, 'Child') AND list_contains(attributes, 'Guard')"""
SEARCH_BY_NAME_SQL = f"""WITH {SUMMARY}
SELECT {_SUMMARY_COLS} FROM summary WHERE lower(name) LIKE '%tal_%'"""
FILTER_BY_FLAG_SQL = f"WITH {SUMMARY}\nSELECT {_SUMMARY_COLS} FROM summary WHERE flag"
FILTERED_TOTAL_SQL = f"""WITH {SUMMARY}
SELECT count(*) AS total FROM summary WHERE list_contains(levels, 'Adult') AND lower(name) LIKE '%ro%'"""
PAGE_ENTITIES_SQL = f"""WITH {SUMMARY}
SELECT CAST(40 + row_number() OVER (ORDER BY entity_id) AS BIGINT) AS pos, {_SUMMARY_COLS}
FROM (SELECT * FROM summary ORDER BY entity_id LIMIT 20 OFFSET 40)"""
ENTITY_BY_ID_SQL = f"WITH {SUMMARY}\nSELECT {_SUMMARY_COLS} FROM summary WHERE entity_id = 2"
TOP_CHAINS_SQL = f"""WITH RECURSIVE {DAG},
named AS (
    SELECT r.name AS root_name, l.name AS leaf_name, CAST(len(b.path) AS BIGINT) AS depth, b.path
    FROM best b JOIN p r ON r.id = b.start_id JOIN p l ON l.id = b.path[-1]
    WHERE b.start_id NOT IN (SELECT dst_id FROM dag)
)
SELECT *, CAST(row_number() OVER (ORDER BY depth DESC, path) AS INTEGER) AS pos FROM named
ORDER BY depth DESC, path LIMIT 10"""
STAT_LISTING_SQL = f"""WITH {SUMMARY}
SELECT label, entity_count, CAST(row_number() OVER (ORDER BY entity_count DESC, label) AS INTEGER) AS pos
FROM (SELECT d.label, count(DISTINCT b.entity_id) AS entity_count
      FROM ty_b b JOIN ty_d d ON b.tag_id = d.tag_id
      GROUP BY d.label)"""
FILTERED_LISTING_PAGE_SQL = f"""WITH {SUMMARY},
m AS (SELECT * FROM summary WHERE list_contains(levels, 'Adult') AND lower(name) LIKE '%ro%')
SELECT (SELECT count(*) FROM m) AS total, CAST(20 + row_number() OVER (ORDER BY entity_id) AS BIGINT) AS pos, {_SUMMARY_COLS}
FROM (SELECT * FROM m ORDER BY entity_id LIMIT 20 OFFSET 20)"""
