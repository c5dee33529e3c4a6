"""The scheduled jobs: normalise (silver), build marts (gold), report quality,
and run the whole refresh from landed files to served tables.

Each job writes whole tables into a ``Lake`` and returns a small report
DataFrame (one row per written table), so a scheduler can log it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import graph, ingest, marts, quality
from catalink.plans.catalogue import Catalogue, LakeCatalogue
from catalink.schema import FAMILIES
from catalink.sinks.lake import Lake, fresh_root
from catalink.sources.landed import read_fetches

SILVER_TABLES = (
    "dim_entity", "dim_level", "dim_type", "dim_attribute", "dim_field", "dim_skill",
    "bridge_level", "bridge_type", "bridge_attribute", "bridge_field", "bridge_skill",
    "fact_edge", "edge_reciprocity",
)
GOLD_TABLES = (
    "entity_summary", "edge_neighbors", "stats_by_level", "stats_by_type", "stats_by_attribute",
    "longest_chains", "chains_named",
)


def _report(spark: SparkSession, lake: Lake, layer: str, names) -> DataFrame:
    counts = lake.row_counts(layer, names).collect()
    by_name = {r["table_name"]: r["row_count"] for r in counts}
    return spark.createDataFrame([(n, by_name[n]) for n in names], "table_name string, row_count bigint")


def run_silver(spark: SparkSession, raw: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Parse ``raw`` once, gate on unparsed ids, then replace the thirteen silver tables.

    The gate runs before any write, so a failed gate leaves the previous
    tables in place. The parsed payloads are persisted for the thirteen writes
    and released afterwards. With ``strict`` the raw text is also checked for
    values that the schema lost.
    """
    cat = Catalogue(spark, "", raw=raw, ladder={}, persist_parsed=True)
    try:
        unparsed = quality.unparsed_rows(raw)
        if unparsed:
            raise quality.GateFailed(f"parse gate failed: {unparsed} unparsed payloads")
        if strict:
            quality.require_gate(quality.parse_gate(raw).first(), strict=True)
        lake.ensure_layers()
        lake.write_tables("silver", cat.silver_tables())
    finally:
        cat.parsed.unpersist()
    return _report(spark, lake, "silver", SILVER_TABLES)


def run_gold(spark: SparkSession, lake: Lake, ladder: dict[str, int]) -> DataFrame:
    """Rebuild the seven gold tables from the lake's silver tables.

    The summary is written first and read back; its level sets feed the
    neighbour cards and the chain ranks, so they are computed once.
    """
    cat = LakeCatalogue(spark, lake, ladder=ladder)
    lake.ensure_layers()
    lake.write_table(cat.summary, "gold", "entity_summary")
    summary = lake.read_table("gold", "entity_summary")
    level_sets = summary.select("entity_id", F.col("levels").alias("labels"))
    ranks = graph.stage_rank(cat.dim_entity, level_sets, cat.ranks)
    dag = graph.advancing_edges(cat.fact_edge, ranks)
    lake.write_tables(
        "gold",
        {
            "edge_neighbors": marts.edge_neighbors(cat.fact_edge, cat.dim_entity, level_sets),
            **{f"stats_by_{fam}": cat.stats(fam) for fam in ("level", "type", "attribute")},
            "longest_chains": graph.longest_chains(dag, cat.rounds),
        },
    )
    chains = lake.read_table("gold", "longest_chains")
    lake.write_table(marts.chains_named(chains, cat.dim_entity), "gold", "chains_named")
    return _report(spark, lake, "gold", GOLD_TABLES)


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the landed raw table into a fresh lake; one row per written table."""
    lake = Lake(spark, fresh_root(spark))
    return run_silver(spark, Catalogue(spark, root).raw, lake)


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Normalise, then rebuild the marts from the written silver tables."""
    cat = Catalogue(spark, root)
    lake = Lake(spark, fresh_root(spark))
    run_silver(spark, cat.raw, lake)
    return run_gold(spark, lake, cat.ladder)


def quality_report(cat: Catalogue, fetches: DataFrame) -> DataFrame:
    """(check_name, n) for every data-quality check, 0 when clean."""
    def one(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr, F.lit(0)).cast("long").alias("n")).select(F.lit(name).alias("check_name"), "n")

    gate = quality.parse_gate(cat.raw)
    edges = cat.fact_edge
    known = cat.dim_entity.select(F.col("entity_id").alias("dst_id"))
    with_dst = edges.where(F.col("dst_id").isNotNull())
    parts = [
        one("rejected_fetches", ingest.fetch_rejections(ingest.judged_fetches(fetches)), F.count(F.lit(1))),
        gate.select(F.lit("unparsed_ids").alias("check_name"), F.col("unparsed").alias("n")),
        gate.select(F.lit("corrupt_rows").alias("check_name"), F.col("corrupt").alias("n")),
        one("entities_without_image", cat.dim_entity, F.count_if(F.col("image_url").isNull())),
        quality.untagged_count(cat.summary).select(F.lit("untagged_entities").alias("check_name"), "n"),
        one("edges_to_null", edges, F.count_if(F.col("dst_id").isNull())),
        one("edges_to_unknown", with_dst.join(known, "dst_id", "left_anti"), F.count(F.lit(1))),
        one("self_loops", edges, F.count_if(F.col("src_id") == F.col("dst_id"))),
        with_dst.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("repeated_edges").alias("check_name"),
            (F.col("rows") - with_dst.select("src_id", "dst_id").distinct().select(F.count(F.lit(1))).scalar()).cast("long").alias("n"),
        ),
        one("unreciprocated_edges", cat.edge_reciprocity, F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's data-quality counts across landing, parsing and the edge graph.

    The ten counts are computed in one job over payloads parsed once
    (persisted for the job, released after), and returned as a ten-row frame.
    """
    cat = Catalogue(spark, root, persist_parsed=True)
    try:
        rows = [(r["check_name"], int(r["n"])) for r in quality_report(cat, read_fetches(spark, root)).collect()]
    finally:
        cat.parsed.unpersist()
    return spark.createDataFrame(rows, "check_name string, n bigint")
