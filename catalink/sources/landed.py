"""Landed tables: listing pages, detail fetches, the raw keyed table, crawl runs
and the stage ladder.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
directory of part files). Reads apply the declared schema below, so a column
that drifts in type fails loudly instead of being inferred differently, and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMAS = {
    "listing_pages": "landing_id bigint, run_id bigint, page_no int, page_size int, body string, landed_at timestamp",
    "detail_fetches": (
        "fetch_id bigint, run_id bigint, entity_id bigint, http_status int, body string, "
        "fetched_at timestamp, landed_at timestamp"
    ),
    "raw_entities": "entity_id bigint, raw_json string, ingested_at timestamp",
    "ingest_runs": (
        "run_id bigint, kind string, started_at timestamp, ended_at timestamp, status string, "
        "restart_of bigint, page_size int"
    ),
    "stage_ranks": "level_name string, stage_rank int",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(root, name))


#: Parts that rows with payloads are dealt to before they are sorted or joined: a task then holds
#: a two-hundredth of the text. Up to this number Spark also writes a shuffle without sorting it.
PAYLOAD_PARTS = 200


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in ``PAYLOAD_PARTS`` parts by ``keys``. Few rows may share a key."""
    return df.repartition(PAYLOAD_PARTS, *keys)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores by its first column when its scan yields fewer splits.

    JSON parsing is CPU-bound; a landed table stored as a few large files
    would otherwise be parsed by a few tasks. When the scan already has at
    least one split per core (the usual case for a large table) nothing
    changes and no shuffle is added.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without the RDD API (Spark Connect) keep the scan's own splits
    return df if splits >= cores else df.repartition(cores, df.columns[0])


def read_fetches(spark: SparkSession, root: str) -> DataFrame:
    """The landed detail fetches, spread for parsing their bodies."""
    return spread(read_landed(spark, root, "detail_fetches"))


def stage_rank_table(spark: SparkSession, ranks: dict[str, int] | None = None, root: str | None = None) -> DataFrame:
    """The stage ladder as (level_name, stage_rank).

    Read from ``root``'s ``stage_ranks`` table when a root is given, else
    built from the ``ranks`` mapping. The ladder is a small parameter table:
    a handful of labels, never proportional to the catalogue.
    """
    if root is not None:
        return read_landed(spark, root, "stage_ranks").select("level_name", F.col("stage_rank").cast("int"))
    from catalink.schema import DEFAULT_STAGE_RANKS

    items = sorted((ranks or DEFAULT_STAGE_RANKS).items())
    return spark.createDataFrame(items, "level_name string, stage_rank int")
