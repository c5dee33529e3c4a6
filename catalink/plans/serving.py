"""Serving: conform gold tables to the serving schemas, check their contracts,
publish them table by table, and the whole export job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.plans.catalogue import Catalogue
from catalink.sinks import serving
from catalink.sinks.lake import Lake, fresh_root

LABELS = T.ArrayType(T.StringType())

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("levels", LABELS),
        T.StructField("types", LABELS),
        T.StructField("attributes", LABELS),
        T.StructField("fields", LABELS),
        T.StructField("next_count", T.IntegerType()),
    ]
)
STATS_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("entity_count", T.IntegerType())])
CHAINS_SCHEMA = T.StructType(
    [
        T.StructField("root_name", T.StringType()),
        T.StructField("leaf_name", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("path", T.ArrayType(T.LongType())),
    ]
)
NEIGHBORS_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("related_id", T.LongType()),
        T.StructField("related_name", T.StringType()),
        T.StructField("related_image", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("related_levels", LABELS),
    ]
)

#: Schema of each served table.
SERVED_SCHEMAS = {
    "summary": SUMMARY_SCHEMA,
    "stats_by_level": STATS_SCHEMA,
    "stats_by_type": STATS_SCHEMA,
    "stats_by_attribute": STATS_SCHEMA,
    "chains": CHAINS_SCHEMA,
    "neighbors": NEIGHBORS_SCHEMA,
}


def serving_tables(cat: Catalogue) -> dict[str, tuple[DataFrame, T.StructType, serving.Contract]]:
    """The six served tables with their schemas and contracts."""
    return {
        "summary": (cat.summary, SUMMARY_SCHEMA, serving.SUMMARY_CONTRACT),
        "stats_by_level": (cat.stats("level"), STATS_SCHEMA, serving.STATS_CONTRACT),
        "stats_by_type": (cat.stats("type"), STATS_SCHEMA, serving.STATS_CONTRACT),
        "stats_by_attribute": (cat.stats("attribute"), STATS_SCHEMA, serving.STATS_CONTRACT),
        "chains": (cat.chains_named, CHAINS_SCHEMA, serving.CHAINS_CONTRACT),
        "neighbors": (cat.neighbors, NEIGHBORS_SCHEMA, serving.NEIGHBORS_CONTRACT),
    }


def summary_as_extracted(summary: DataFrame) -> DataFrame:
    """The summary as a warehouse extract delivers it: label arrays as JSON text."""
    return summary.select(
        *[F.to_json(c).alias(c) if c in ("levels", "types", "attributes", "fields") else F.col(c) for c in summary.columns]
    )


def serving_conform(spark: SparkSession, root: str) -> DataFrame:
    """The extracted summary (arrays as JSON text) fitted back to the serving schema."""
    return serving.conform(summary_as_extracted(Catalogue(spark, root).summary), SUMMARY_SCHEMA)


def contract_report(cat: Catalogue) -> DataFrame:
    """Key and NOT NULL violations of the summary, stats and neighbour tables."""
    frames = [
        serving.check(df, name, contract)
        for name, (df, _, contract) in serving_tables(cat).items()
        if contract.key or contract.not_null
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def serving_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the serving tables before publishing."""
    return contract_report(Catalogue(spark, root))


def serving_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the conformed summary and read the served copy back."""
    lake = Lake(spark, fresh_root(spark))
    conformed = serving.conform(summary_as_extracted(Catalogue(spark, root).summary), SUMMARY_SCHEMA)
    return serving.publish_or_raise(lake, conformed, "summary", serving.SUMMARY_CONTRACT)


def run_export(spark: SparkSession, cat: Catalogue, lake: Lake, fail_on_unpublished: bool = False) -> DataFrame:
    """Conform, check and publish the six tables one by one.

    Returns (table_name, row_count, published). A dirty table keeps its
    previous copy; the others are still swapped in. With
    ``fail_on_unpublished`` the job raises after publishing the clean ones.
    """
    tables = {name: (serving.conform(df, schema), contract) for name, (df, schema, contract) in serving_tables(cat).items()}
    rows = serving.publish_many(lake, tables)
    if fail_on_unpublished and not all(ok for _, _, ok in rows):
        bad = [name for name, _, ok in rows if not ok]
        raise serving.ContractViolation(f"tables not published: {bad}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, published boolean")


def serving_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole serving export into a fresh lake, as a per-table report.

    The six tables share one parse of the raw payloads, persisted for the
    export and released when it ends.
    """
    cat = Catalogue(spark, root, persist_parsed=True)
    try:
        report = run_export(spark, cat, Lake(spark, fresh_root(spark)))
        rows = [tuple(r) for r in report.collect()]
    finally:
        cat.parsed.unpersist()
    return spark.createDataFrame(rows, report.schema)
