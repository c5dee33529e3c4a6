"""The catalogue's tables as one lazily built graph of DataFrames.

``Catalogue`` reads the landed tables under one root and exposes every
normalised table and mart as a property, each built on first use from the
operators. Nothing is computed until an action runs; nothing is cached unless
the caller asks, so a single query parses only the payload fields it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from catalink.functions.stage import collect_ladder, max_hops, rank_map
from catalink.operators import graph, marts, normalize, quality
from catalink.schema import ATTRIBUTE, FAMILIES, FIELD, LEVEL, TYPE
from catalink.sources.landed import read_landed, spread


#: Label sets of the entity summary and the tag families they come from.
SUMMARY_SETS = {"levels": LEVEL, "types": TYPE, "attributes": ATTRIBUTE, "fields": FIELD}


class Catalogue:
    """Normalised tables and marts over the landed tables in ``root``.

    ``raw`` overrides the raw keyed table (for example with a freshly upserted
    one), ``parsed`` its payloads once parsed; ``ladder`` overrides the stage ladder read from ``stage_ranks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: DataFrame | None = None,
        ladder: dict[str, int] | None = None,
        persist_parsed: bool = False,
        parsed: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self._raw = raw
        self._ladder = ladder
        self._persist = persist_parsed
        self._parsed = parsed

    # ---- landed inputs -------------------------------------------------
    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else spread(self.landed("raw_entities"))

    @cached_property
    def ladder(self) -> dict[str, int]:
        return self._ladder if self._ladder is not None else collect_ladder(self.landed("stage_ranks"))

    @property
    def ranks(self) -> Column:
        return rank_map(self.ladder)

    @property
    def rounds(self) -> int:
        return max_hops(self.ladder)

    # ---- silver --------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        if self._parsed is not None:
            return self._parsed
        df = normalize.parse_payload(self.raw)
        return df.persist() if self._persist else df

    @cached_property
    def dim_entity(self) -> DataFrame:
        return normalize.dim_entity(self.parsed)

    def dim(self, family: str) -> DataFrame:
        return normalize.dimension(self.parsed, FAMILIES[family])

    def bridge(self, family: str) -> DataFrame:
        return normalize.bridge(self.parsed, FAMILIES[family])

    @cached_property
    def fact_edge(self) -> DataFrame:
        return normalize.fact_edge(self.parsed)

    @cached_property
    def edge_reciprocity(self) -> DataFrame:
        return quality.edge_reciprocity(self.fact_edge, self.parsed)

    def silver_tables(self) -> dict[str, DataFrame]:
        """The thirteen normalised tables by name."""
        tables = {"dim_entity": self.dim_entity}
        tables.update({f"dim_{f}": self.dim(f) for f in FAMILIES})
        tables.update({f"bridge_{f}": self.bridge(f) for f in FAMILIES})
        tables["fact_edge"] = self.fact_edge
        tables["edge_reciprocity"] = self.edge_reciprocity
        return tables

    # ---- gold ----------------------------------------------------------
    def tag_sets(self, family: str) -> DataFrame:
        return marts.tag_sets(self.bridge(family), self.dim(family), FAMILIES[family])

    @cached_property
    def summary(self) -> DataFrame:
        return marts.summary_of_payloads(self.parsed, SUMMARY_SETS)

    @cached_property
    def neighbors(self) -> DataFrame:
        return marts.edge_neighbors(self.fact_edge, self.dim_entity, self.tag_sets(LEVEL.name))

    def stats(self, family: str) -> DataFrame:
        return marts.tag_stats(self.bridge(family), self.dim(family), FAMILIES[family])

    @cached_property
    def entity_ranks(self) -> DataFrame:
        return graph.stage_rank(self.dim_entity, self.tag_sets(LEVEL.name), self.ranks)

    @cached_property
    def dag(self) -> DataFrame:
        return graph.advancing_edges(self.fact_edge, self.entity_ranks)

    @cached_property
    def chains(self) -> DataFrame:
        return graph.longest_chains(self.dag, self.rounds)

    @cached_property
    def chains_named(self) -> DataFrame:
        return marts.chains_named(self.chains, self.dim_entity)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The seven gold tables by name."""
        return {
            "entity_summary": self.summary,
            "edge_neighbors": self.neighbors,
            "stats_by_level": self.stats("level"),
            "stats_by_type": self.stats("type"),
            "stats_by_attribute": self.stats("attribute"),
            "longest_chains": self.chains,
            "chains_named": self.chains_named,
        }


class LakeCatalogue(Catalogue):
    """The marts built from normalised tables already written to a lake's silver layer."""

    def __init__(self, spark: SparkSession, lake, ladder: dict[str, int] | None = None, root: str | None = None):
        super().__init__(spark, root or "", ladder=ladder)
        self.lake = lake

    @cached_property
    def dim_entity(self) -> DataFrame:
        return self.lake.read_table("silver", "dim_entity")

    @cached_property
    def summary(self) -> DataFrame:
        sets = {out: self.tag_sets(f.name) for out, f in SUMMARY_SETS.items()}
        return marts.entity_summary(self.dim_entity, sets, marts.next_counts(self.fact_edge))

    def dim(self, family: str) -> DataFrame:
        return self.lake.read_table("silver", f"dim_{family}")

    def bridge(self, family: str) -> DataFrame:
        return self.lake.read_table("silver", f"bridge_{family}")

    @cached_property
    def fact_edge(self) -> DataFrame:
        return self.lake.read_table("silver", "fact_edge")

    @cached_property
    def edge_reciprocity(self) -> DataFrame:
        return self.lake.read_table("silver", "edge_reciprocity")
