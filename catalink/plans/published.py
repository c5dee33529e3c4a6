"""The service's read requests, answered from the published serving tables alone.

Readers never touch the raw or normalised tables: what they see changes with the next
publication and not before. A table that was never published, or whose every publication broke
its contract, has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import explore
from catalink.plans.catalogue import Catalogue
from catalink.plans.serving import SERVED_SCHEMAS, run_export
from catalink.sinks.lake import Lake, fresh_root

ANSWER = "request string, pos bigint, entity_id bigint, label string, n bigint"


class PublishedCatalogue:
    """The current published version of each serving table, with filters pushed into its files."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        if self.lake.current_path("serving", name) is None:
            return self.lake.spark.createDataFrame([], SERVED_SCHEMAS[name])
        return self.lake.read_table("serving", name)

    def listing(self, limit: int = 20, offset: int = 0, **filters) -> DataFrame:
        """A page of the summary in id order; filters as in `explore.listing_filter`."""
        return explore.page_entities(explore.listing_filter(self.table("summary"), **filters), limit, offset)

    def entity(self, entity_id: int) -> DataFrame:
        return explore.entity_by_id(self.table("summary"), entity_id)

    def neighbors(self, entity_id: int) -> DataFrame:
        return explore.neighbors_of(self.table("neighbors"), entity_id)

    def statistics(self, family: str) -> DataFrame:
        """(label, entity_count, pos) of 'level', 'type' or 'attribute', largest first."""
        return explore.ranked_labels(self.table(f"stats_by_{family}"))

    def chains(self, k: int = 10) -> DataFrame:
        return explore.top_chains(self.table("chains"), k)


def answers(published: PublishedCatalogue, entity_id: int = 2, level: str | None = "Adult", name: str | None = "ro", k: int = 10) -> DataFrame:
    """One answer to each kind of request: (request, pos, entity_id, label, n)."""
    statistics = {family: published.statistics(family) for family in ("level", "type", "attribute")}
    parts = {
        "listing": (published.listing(level=level, name=name), "pos", "entity_id", "name", "next_count"),
        "entity": (published.entity(entity_id), "1", "entity_id", "name", "next_count"),
        "neighbors": (published.neighbors(entity_id), "pos", "related_id", "related_name", "null"),
        **{family: (stats, "pos", "null", "label", "entity_count") for family, stats in statistics.items()},
        "chains": (published.chains(k), "pos", "path[0]", "root_name", "depth"),
    }
    out = published.lake.spark.createDataFrame([], ANSWER)
    for request, (rows, pos, entity, label, n) in parts.items():
        columns = [f"'{request}' request", f"cast({pos} as bigint) pos", f"cast({entity} as bigint) entity_id", f"{label} label", f"cast({n} as bigint) n"]
        out = out.unionByName(rows.selectExpr(*columns))
    return out


def published_reads(spark: SparkSession, root: str) -> DataFrame:
    """Publish the serving tables into a fresh lake, then answer every kind of request from them."""
    lake = Lake(spark, fresh_root(spark))
    catalogue = Catalogue(spark, root, persist_parsed=True)
    try:
        run_export(spark, catalogue, lake)
    finally:
        catalogue.parsed.unpersist()
    return answers(PublishedCatalogue(lake))
