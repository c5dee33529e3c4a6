"""The scheduled end-to-end refresh: landed files to served tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.plans.catalogue import LakeCatalogue
from catalink.plans.ingest import run_ingest
from catalink.plans.jobs import run_gold, run_silver
from catalink.plans.serving import run_export
from catalink.sinks.lake import Lake, fresh_root
from catalink.functions.stage import collect_ladder
from catalink.sources.landed import read_landed


def run_refresh(spark: SparkSession, root: str, lake: Lake, strict: bool = False) -> DataFrame:
    """Ingest, normalise, build marts and publish, each stage reading the last one's tables.

    Returns (layer, table_name, row_count, published): every written silver
    and gold table, and the serving tables with their publish verdicts.
    With ``strict`` an unpublished serving table fails the job. A payload whose id is given as text
    is refused, and the entity's earlier payload stays.
    """
    raw = run_ingest(spark, root, lake, text_ids=False)
    ladder = collect_ladder(read_landed(spark, root, "stage_ranks"))
    silver = run_silver(spark, raw, lake).select(F.lit("silver").alias("layer"), "*", F.lit(None).cast("boolean").alias("published"))
    gold = run_gold(spark, lake, ladder).select(F.lit("gold").alias("layer"), "*", F.lit(None).cast("boolean").alias("published"))
    served = run_export(spark, LakeCatalogue(spark, lake, ladder=ladder), lake, fail_on_unpublished=strict)
    return silver.unionByName(gold).unionByName(served.select(F.lit("serving").alias("layer"), "*"))


def catalogue_refresh_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh into a fresh lake."""
    return run_refresh(spark, root, Lake(spark, fresh_root(spark)))
