"""How the catalogue changes over time: merges run by run, histories, changes and reconciliation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.operators import history, ingest
from catalink.plans.ingest import accepted_fetches, bronze_upsert
from catalink.sinks import snapshots
from catalink.sinks.lake import Lake, fresh_root
from catalink.sinks.scratch import saved
from catalink.sources.landed import read_landed


def merge_batches(spark: SparkSession, path: str, accepted: DataFrame, times: dict[int, object]) -> dict[int, tuple[int, int, int, int]]:
    """Merge accepted fetches into the raw table whose history is at ``path``, version by version.

    Column ``version`` of ``accepted`` says which merge a fetch belongs to, ``times`` when each
    takes place. Rows of keys without a new payload stay, whether or not their landing files still
    exist. Returns for each version the numbers of inserted and replaced keys, of replaced keys
    whose payload text changed, and of rows after the merge. Merging the same fetches again
    changes no payload.

    What a merge finds in the table is the key's payload of the merge before, so all merges are
    compared in one pass over digests, and the table is read once.
    """
    current = snapshots.snapshot_as_of(spark, path, version=min(times) - 1)
    batches = saved(ingest.upsert_batch(accepted, "version"), codec="zstd")
    text = F.sha2("raw_json", 256)
    before = F.lag("text").over(Window.partitionBy("entity_id").orderBy("version"))
    steps = batches.select("version", "entity_id", text.alias("text")).withColumn("before", before)
    held = current.select("entity_id", F.lit(True).alias("held"), text.alias("old"))
    first = steps.where("before is null").join(held, "entity_id", "left")
    later = steps.where("before is not null").select("*", F.lit(True).alias("held"), F.col("before").alias("old"))
    known = F.col("held").isNotNull()
    counts = first.unionByName(later).groupBy("version").agg(
        F.count_if(~known).alias("inserted"),
        F.count_if(known).alias("replaced"),
        F.count_if(known & ~F.col("old").eqNullSafe(F.col("text"))).alias("changed"),
    )
    found = {r["version"]: tuple(r)[1:] for r in counts.collect()}
    snapshots.merge_snapshots(batches, path, times)
    rows = {r["version"]: r["n_rows"] for r in snapshots.snapshot_history(spark, path).collect()}
    return {v: (*found.get(v, (0, 0, 0)), rows[v]) for v in times}


def merge_fetches(spark: SparkSession, path: str, accepted: DataFrame, version: int, at) -> tuple[int, int, int, int]:
    """Merge accepted fetches as the next version; ``merge_batches`` for one."""
    return merge_batches(spark, path, accepted.withColumn("version", F.lit(version).cast("long")), {version: at})[version]


def merge_runs(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Merge every crawl run's accepted fetches into the lake's raw table, in the order of the runs.

    Each merge starts from the table as the one before left it and writes only its own rows; the
    first finds the landed raw table if the lake has none. The lake's table is replaced once, when
    all runs are merged, so a job that breaks off leaves it as it was. Returns (run_id, inserted,
    replaced, changed, table_rows).
    """
    runs = read_landed(spark, root, "ingest_runs").orderBy("started_at", "run_id").select("run_id", "started_at").collect()
    accepted = accepted_fetches(spark, root).select("run_id", "key", "body", "fetched_at", "fetch_id")
    loaded = lake.current_path("bronze", "raw_entities") is not None
    raw = lake.read_table("bronze", "raw_entities") if loaded else read_landed(spark, root, "raw_entities")
    path = f"{lake.root}/bronze/raw_entities_merges/{uuid.uuid4().hex}"
    snapshots.append_snapshot(raw, path, 0, raw.select(F.max("ingested_at")).scalar())
    order = spark.createDataFrame([(i, r["run_id"]) for i, r in enumerate(runs, start=1)], "version bigint, run_id bigint")
    merged = {}
    if runs:
        times = {i: r["started_at"] for i, r in enumerate(runs, start=1)}
        merged = merge_batches(spark, path, accepted.join(F.broadcast(order), "run_id"), times)
    report = [(r["run_id"], *merged[i]) for i, r in enumerate(runs, start=1)]
    lake.write_table(snapshots.snapshot_as_of(spark, path, version=len(runs)).drop("version"), "bronze", "raw_entities")
    return spark.createDataFrame(report, "run_id bigint, inserted bigint, replaced bigint, changed bigint, table_rows bigint")


def successive_run_merges(spark: SparkSession, root: str) -> DataFrame:
    """What each crawl run's merge inserted and replaced, in a fresh lake."""
    return merge_runs(spark, root, Lake(spark, fresh_root(spark)))


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each entity's attributes and the time span in which it held."""
    states = history.entity_states(read_landed(spark, root, "raw_entities"), accepted_fetches(spark, root))
    return history.entity_history(states)


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute value, tag and link that entities gained or lost by merging the landed fetches."""
    return history.catalogue_changes(read_landed(spark, root, "raw_entities"), bronze_upsert(spark, root))


def catalogue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Entities missing from the raw table, outdated in it or no longer listed."""
    refs = ingest.listing_flatten(read_landed(spark, root, "listing_pages"))
    accepted = saved(accepted_fetches(spark, root))
    raw = ingest.bronze_upsert(read_landed(spark, root, "raw_entities"), ingest.upsert_batch(accepted))
    return history.catalogue_reconciliation(refs, read_landed(spark, root, "ingest_runs"), accepted, raw)
