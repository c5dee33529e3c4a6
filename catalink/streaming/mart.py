"""Keep the entity mart current from detail fetches as they land.

Each micro-batch parses its own accepted payloads and writes them, without the parts that no
mart reads, to a log folder named by the batch. An entity's row is its latest payload in the
log, so nothing of a replaced payload is left: its tags and links go with it, and so do labels
that it alone gave to a tag id. Old payloads are never parsed again, and the order and cut of
the batches do not matter. A batch that is repeated after a stop overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from catalink.functions.json import payload
from catalink.operators import ingest
from catalink.plans.catalogue import Catalogue
from catalink.schema import PAYLOAD_SCHEMA

#: Columns of a parsed payload that the mart draws on.
READ = ("id", "name", "xAntibody", "images", "levels", "types", "attributes", "fields", "releaseDate", "nextEvolutions")
#: Batch folder of the payloads from before the stream; any fetch replaces them.
BEFORE = -1


def readable_payloads(payloads: DataFrame) -> DataFrame:
    """(key, fetched_at, fetch_id, raw_json) rows with a readable id, their payloads parsed."""
    rec = payload(F.col("raw_json"), StructType([PAYLOAD_SCHEMA[c] for c in READ]))
    # A filter on the parsed id would be moved before the parse and read every payload twice.
    readable = F.explode(F.filter(F.array(rec), lambda r: r["id"].isNotNull()))
    return payloads.select("key", "fetched_at", "fetch_id", readable.alias("rec"))


def _log(payloads: DataFrame, batch_id: int, out_dir: str) -> None:
    readable_payloads(payloads).write.mode("overwrite").parquet(f"{out_dir}/payloads/batch_id={batch_id}")


def begin_mart(raw: DataFrame, out_dir: str) -> None:
    """Start the log with the raw table as it is before the stream."""
    never = [F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("fetch_id")]
    _log(raw.select(F.col("entity_id").alias("key"), *never, "raw_json"), BEFORE, out_dir)


def start_mart_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's refused fetches to the quarantine and its accepted payloads to the log.

    An id given as text is refused too: the mart could not read it, so the earlier payload stays.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        validated = ingest.refuse_text_ids(ingest.judged_fetches(batch)).persist()
        try:
            ingest.fetch_rejections(validated).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            latest = ingest.latest_per_key(ingest.accepted_fetches(validated))
            _log(latest.withColumnRenamed("entity_id", "key"), batch_id, out_dir)
        finally:
            validated.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entity summary over all payloads that have landed so far."""
    log = spark.read.parquet(f"{out_dir}/payloads")
    # NULL times sort lowest, so the payloads from before the stream give way to any fetch.
    latest = log.groupBy("key").agg(F.max_by("rec", F.struct("fetched_at", "fetch_id")).alias("rec")).select("rec.*")
    return Catalogue(spark, "", parsed=latest).summary
