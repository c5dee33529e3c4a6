"""Table history on plain Parquet, stored as changes, and compaction of a table into fewer files.

``<path>/changes`` holds for each refresh the rows of every key whose rows are not those of the
version before, and an empty mark for each key that is gone. ``<path>/versions`` lists the
refreshes that were written in full; what a broken-off refresh left behind is in no version and
never read. Nothing written earlier is touched, and storage grows with the changes alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.sinks.lake import Lake, read_if_there

VERSIONS = "version long, written_at timestamp, n_rows long, write string"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return read_if_there(spark, f"{path}/versions", VERSIONS)


def _last_changes(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(key, digest, row): the rows that each key had in a version; a gone key has one row of NULLs.

    Only the columns that the caller uses are read, so comparing digests reads no payloads.
    """
    writes = _versions(spark, path).where(F.col("version") <= version).select("write", "version")
    changes = spark.read.parquet(f"{path}/changes").join(F.broadcast(writes), "write")
    last = changes.groupBy(F.col("key").alias("of")).agg(F.max("version").alias("last"))
    return changes.join(last, F.col("key").eqNullSafe(F.col("of")) & (F.col("version") == F.col("last"))).select("key", "digest", "row")


def _summed(digests: DataFrame, prefix: str) -> DataFrame:
    """One row per key that tells its rows from other rows, whatever their order."""
    total = F.sum(F.col("digest").cast("decimal(20,0)"))
    return digests.groupBy(F.col("key").alias(f"{prefix}_key")).agg(
        F.struct(F.count("digest").alias("n"), F.coalesce(total, F.lit(0)).alias("total")).alias(prefix), F.lit(True).alias(f"in_{prefix}")
    )


def append_snapshot(df: DataFrame, path: str, version: int, written_at, key: str = "entity_id") -> None:
    """Append ``df`` as the next version of the history at ``path``, storing what changed.

    Refuses a version that is not above all earlier ones, so a rerun cannot duplicate history,
    and other columns than those of the earlier versions. Repeated keys, repeated rows and NULL
    keys are kept as they are.
    """
    _append(df, path, version, written_at, key, others_stay=False)


def merge_snapshot(batch: DataFrame, path: str, version: int, written_at, key: str = "entity_id") -> None:
    """Append a version in which the batch's rows take the place of those with the same key.

    Rows of other keys stay. Only the batch's rows that differ are written; the table's own files
    are left alone, and of their columns only keys and digests are read. Refuses what
    ``append_snapshot`` refuses.
    """
    _append(batch, path, version, written_at, key, others_stay=True)


def merge_snapshots(batches: DataFrame, path: str, times: dict[int, object], key: str = "entity_id") -> None:
    """Append several versions at once, each as ``merge_snapshot`` would after the one before.

    ``batches`` has the rows of all versions, told apart by its column ``version``; ``times`` has
    the time of every new version, also of those without rows. Each row is compared with the one
    its key had before and written at most once, however many versions there are.
    """
    spark = batches.sparkSession
    columns = [c for c in batches.columns if c != "version"]
    newest, held = _versions(spark, path).agg(F.max("version"), F.max_by("n_rows", "version")).first()
    if newest is None or min(times) <= newest:
        raise ValueError(f"the new versions must be above an earlier one at {path}, whose newest is {newest}")
    before = _last_changes(spark, path, newest)
    if before.select("row.*").columns != columns:
        raise ValueError(f"the history at {path} has other columns")
    rows = batches.select("version", F.col(key).alias("key"), F.xxhash64(*columns).alias("digest"), F.struct(*columns).alias("row"))
    total = F.coalesce(F.sum(F.col("digest").cast("decimal(20,0)")), F.lit(0))
    states = before.select(F.lit(newest).alias("version"), "key", "digest").unionByName(rows.select("version", "key", "digest"))
    states = states.groupBy("version", "key").agg(F.struct(F.count("digest").alias("n"), total.alias("total")).alias("now"))
    steps = states.withColumn("old", F.lag("now").over(Window.partitionBy("key").orderBy("version"))).where(F.col("version") > newest)
    steps = steps.where(~F.col("old").eqNullSafe(F.col("now"))).select("version", F.col("key").alias("of"), (F.col("now.n") - F.coalesce("old.n", F.lit(0))).alias("more")).persist()
    try:
        more = {r["version"]: r["more"] for r in steps.groupBy("version").agg(F.sum("more").alias("more")).collect()}
        write = f"write-{uuid.uuid4().hex}"
        changed = rows.join(steps.withColumnRenamed("version", "at"), (F.col("version") == F.col("at")) & F.col("key").eqNullSafe(F.col("of")), "left_semi")
        named = changed.select("key", "digest", "row", F.concat(F.lit(f"{write}-"), "version").alias("write"))
        # Rebalancing gives each version few files of even size.
        named.hint("rebalance", "write").write.mode("append").partitionBy("write").parquet(f"{path}/changes")
        entries = []
        for version, at in sorted(times.items()):
            held += more.get(version, 0)
            entries.append((version, at, held, f"{write}-{version}"))
        spark.createDataFrame(entries, VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    finally:
        steps.unpersist()


def _append(df: DataFrame, path: str, version: int, written_at, key: str, others_stay: bool) -> None:
    spark = df.sparkSession
    newest, held = _versions(spark, path).agg(F.max("version"), F.max_by("n_rows", "version")).first()
    if newest is not None and version <= newest:
        raise ValueError(f"snapshot version {version} is not above version {newest} at {path}")
    rows = df.select(F.col(key).alias("key"), F.xxhash64(*df.columns).alias("digest"), F.struct(*df.columns).alias("row"))
    now = rows.select("key", "digest").persist()
    try:
        if newest is None:
            changes, n_rows = rows, now.count()
        else:
            before = _last_changes(spark, path, newest)
            if before.select("row.*").columns != df.columns:
                raise ValueError(f"the history at {path} has other columns")
            both = _summed(before, "old").join(_summed(now, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "right" if others_stay else "full")
            old_n, new_n = (F.coalesce(f"{side}.n", F.lit(0)) for side in ("old", "new"))
            n_rows = held + (both.agg(F.sum(new_n - old_n)).first()[0] or 0)
            differs = (old_n != new_n) | (F.col("old.total") != F.col("new.total"))
            changed = both.where(differs)
            gone = changed.where(F.col("in_new").isNull()).select(F.col("old_key").alias("key"))
            changes = rows.join(changed.where("in_new"), F.col("key").eqNullSafe(F.col("new_key")), "left_semi")
            changes = changes.unionByName(gone, allowMissingColumns=True)
        write = f"write-{uuid.uuid4().hex}"
        changes.withColumn("write", F.lit(write)).write.mode("append").partitionBy("write").parquet(f"{path}/changes")
        stamp = written_at if isinstance(written_at, Column) else F.lit(written_at)
        entry = spark.range(1, numPartitions=1).select(
            F.lit(int(version)).cast("long").alias("version"),
            stamp.cast("timestamp").alias("written_at"),
            F.lit(n_rows).cast("long").alias("n_rows"),
            F.lit(write).alias("write"),
        )
        entry.write.mode("append").parquet(f"{path}/versions")
    finally:
        now.unpersist()


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """(version, written_at, n_rows) per version."""
    return _versions(spark, path).select("version", "written_at", "n_rows")


def snapshot_as_of(spark: SparkSession, path: str, version: int | None = None, ts=None) -> DataFrame:
    """Rows of one version: the given one, or the last written at or before ``ts``.

    An unknown version or a time before the first version gives no rows.
    """
    if (version is None) == (ts is None):
        raise ValueError("give exactly one of version or ts")
    wanted = F.col("version") == version if ts is None else F.col("written_at") <= F.lit(ts).cast("timestamp")
    chosen = _versions(spark, path).where(wanted).agg(F.max("version")).first()[0]
    rows = _last_changes(spark, path, -1 if chosen is None else chosen).where(F.col("digest").isNotNull())
    return rows.select(F.lit(chosen).cast("long").alias("version"), "row.*")


def compact_table(lake: Lake, layer: str, name: str, n_files: int) -> DataFrame:
    """Rewrite the table's current version into at most ``n_files`` files, swap
    the new version in only after it is complete, and read it back."""
    if isinstance(n_files, bool) or not isinstance(n_files, int) or n_files < 1:
        raise ValueError("n_files must be a positive integer")
    current = lake.read_table(layer, name)
    lake.write_table(current, layer, name, num_files=n_files)
    return lake.read_table(layer, name)
