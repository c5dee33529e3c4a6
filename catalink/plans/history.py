"""Table management: layered refresh by name, raw-table history and compaction."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import ingest
from catalink.plans.catalogue import Catalogue
from catalink.sinks import snapshots
from catalink.sinks.lake import Lake, fresh_root
from catalink.sinks.scratch import saved
from catalink.sources.landed import read_fetches, read_landed

#: Refresh times of the raw-table history after the initial load (UTC).
REFRESH_TIMES = (
    _dt.datetime(2025, 3, 5, tzinfo=_dt.timezone.utc),
    _dt.datetime(2025, 3, 12, tzinfo=_dt.timezone.utc),
    _dt.datetime(2025, 3, 19, tzinfo=_dt.timezone.utc),
    _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc),
)
#: Time selected by default when reading the history as of a moment.
DEFAULT_AS_OF = _dt.datetime(2025, 3, 15, 12, 0, 0, tzinfo=_dt.timezone.utc)


def layer_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the entity dimension as silver.dim_entity twice and read it back by name."""
    lake = Lake(spark, fresh_root(spark))
    lake.ensure_layers()
    dim = Catalogue(spark, root).dim_entity
    lake.write_table(dim, "silver", "dim_entity")
    lake.write_table(dim, "silver", "dim_entity")
    return lake.read_by_name("silver", "dim_entity")


def build_raw_history(spark: SparkSession, root: str, path: str, times=REFRESH_TIMES) -> None:
    """Append the raw table's versions to the history at ``path``.

    Version 0 is the landed raw table, stamped with its latest ingested_at.
    Version k upserts the accepted fetches that arrived before ``times[k-1]``
    into that same raw table. The versions are appended together, without
    touching earlier ones; each fetch is compared and written at most once.
    """
    raw = read_landed(spark, root, "raw_entities")
    snapshots.append_snapshot(raw, path, 0, raw.select(F.max("ingested_at")).scalar())
    accepted = ingest.accepted_fetches(ingest.judged_fetches(read_fetches(spark, root)))
    # A fetch counts from the first refresh after it, and stays unless a later fetch replaces it.
    moments = [F.lit(ts).cast("timestamp") for ts in times]
    version = F.coalesce(*(F.when(F.col("fetched_at") < ts, F.lit(k).cast("long")) for k, ts in enumerate(moments, start=1)))
    batches = ingest.upsert_batch(accepted.withColumn("version", version).where("version is not null"), "version")
    snapshots.merge_snapshots(saved(batches, codec="zstd"), path, dict(enumerate(times, start=1)))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """(version, written_at, n_rows) of the raw table's refresh history."""
    path = fresh_root(spark) + "/bronze/raw_entities_history"
    build_raw_history(spark, root, path)
    return snapshots.snapshot_history(spark, path)


def snapshot_as_of(spark: SparkSession, root: str, version: int | None = None, ts: _dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The raw table as of a version, or as of the last refresh at or before ``ts``."""
    path = fresh_root(spark) + "/bronze/raw_entities_history"
    build_raw_history(spark, root, path)
    return snapshots.snapshot_as_of(spark, path, version=version, ts=None if version is not None else ts)


def compact_table(spark: SparkSession, root: str, n_files: int = 4) -> DataFrame:
    """Load the raw table into a lake, then rewrite it into at most ``n_files`` files."""
    lake = Lake(spark, fresh_root(spark))
    lake.ensure_layers()
    lake.write_table(read_landed(spark, root, "raw_entities"), "bronze", "raw_entities")
    return snapshots.compact_table(lake, "bronze", "raw_entities", n_files)
