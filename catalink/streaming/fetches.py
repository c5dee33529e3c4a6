"""Keep the raw table and the run gate current as detail fetches land.

The landing zone is a folder of Parquet files that the crawler appends to in
landing order. Two streaming jobs read it:

* ``start_upsert_stream`` validates each micro-batch, writes its rejections
  to the quarantine and its latest accepted payload per key to a change log.
  Both are written into folders named by the batch id, so a batch replayed
  after a restart rewrites exactly its own output: nothing is lost or
  repeated. ``current_raw`` folds the change log into the raw table; the
  fold keeps the latest fetch per key, so late or repeated rows never
  override a newer payload regardless of batch order.
* ``start_gate_stream`` writes the outcome of each landed fetch in the same way;
  ``gate_table`` counts each fetch once per run, so no landing is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalink.operators import ingest
from catalink.sources.landed import LANDED_SCHEMAS


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder of detail fetches as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_SCHEMAS["detail_fetches"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def start_upsert_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Validate landing fetches batch by batch into ``out_dir``'s quarantine and change log."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        validated = ingest.judged_fetches(batch).persist()
        try:
            _write_batch(ingest.fetch_rejections(validated), batch_id, f"{out_dir}/quarantine")
            changes = ingest.latest_per_key(ingest.accepted_fetches(validated))
            _write_batch(changes, batch_id, f"{out_dir}/changes")
        finally:
            validated.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_raw(spark: SparkSession, target: DataFrame, out_dir: str) -> DataFrame:
    """The raw table: ``target`` upserted with the latest change per key."""
    changes = spark.read.parquet(f"{out_dir}/changes").select(
        F.col("entity_id").alias("key"), F.col("raw_json").alias("body"), "fetched_at", "fetch_id"
    )
    return ingest.bronze_upsert(target, ingest.upsert_batch(changes))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected fetch once, with its reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id").dropDuplicates(["fetch_id"])


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """(run_id, fetch_id, ok) of each fetch; watcher fetches (NULL run) are left out."""
    ok = ingest.rejection_reason(F.col("http_status"), F.col("body")).isNull()
    return fetches.where(F.col("run_id").isNotNull()).select("run_id", "fetch_id", ok.alias("ok"))


def start_gate_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write the outcome of each batch's fetches to ``out_dir``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, out_dir)

    writer = fetch_outcomes(stream).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def gate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """(run_id, attempts, accepted, failed, ratio) over all outcomes written so far.

    Each fetch counts once, however often, late or out of order it landed.
    """
    once = spark.read.parquet(out_dir).groupBy("run_id", "fetch_id").agg(F.bool_or("ok").alias("ok"))
    runs = once.groupBy("run_id").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("ok").alias("accepted"))
    failed = F.col("attempts") - F.col("accepted")
    return runs.select("run_id", "attempts", "accepted", failed.alias("failed"), (failed / F.col("attempts")).alias("ratio"))
