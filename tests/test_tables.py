"""Layered tables, snapshots, compaction and the streaming jobs on small test rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from catalink.operators import ingest
from catalink.sinks import snapshots
from catalink.sinks.lake import Lake
from catalink.sources.landed import LANDED_SCHEMAS
from catalink.streaming import fetches
from tests.payloads import payload

T0 = dt.datetime(2025, 3, 1)


def _fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_layer_table_is_replaced_not_appended(spark, scratch):
    lake = Lake(spark, _fresh(scratch, "lake"))
    lake.ensure_layers()
    df = spark.range(5).withColumnRenamed("id", "entity_id")
    lake.write_table(df, "silver", "t")
    lake.write_table(df, "silver", "t")
    assert lake.read_by_name("silver", "t").count() == 5
    assert lake.read_table("silver", "t").count() == 5


def test_compaction_writes_at_most_n_files(spark, scratch):
    lake = Lake(spark, _fresh(scratch, "lake"))
    df = spark.range(0, 1000, numPartitions=16).select(F.col("id").alias("entity_id"), F.col("id").cast("string").alias("v"))
    lake.write_table(df, "bronze", "raw")
    out = snapshots.compact_table(lake, "bronze", "raw", 3)
    assert sorted(out.collect()) == sorted(df.collect())
    files = glob.glob(os.path.join(lake.current_path("bronze", "raw").replace("file:", ""), "*.parquet"))
    assert 1 <= len(files) <= 3


def test_snapshots_select_by_version_or_time(spark, scratch):
    path = _fresh(scratch, "history")
    base = spark.createDataFrame([(1, "a"), (2, "b")], "entity_id bigint, raw_json string")
    snapshots.append_snapshot(base, path, 0, dt.datetime(2025, 3, 1))
    snapshots.append_snapshot(base.union(spark.createDataFrame([(3, "c")], base.schema)), path, 1, dt.datetime(2025, 3, 10))
    assert sorted((r.version, r.n_rows) for r in snapshots.snapshot_history(spark, path).collect()) == [(0, 2), (1, 3)]
    assert snapshots.snapshot_as_of(spark, path, ts=dt.datetime(2025, 3, 5)).count() == 2
    assert snapshots.snapshot_as_of(spark, path, ts=dt.datetime(2025, 3, 10)).count() == 3
    assert snapshots.snapshot_as_of(spark, path, ts=dt.datetime(2025, 2, 1)).count() == 0
    assert snapshots.snapshot_as_of(spark, path, version=7).count() == 0
    with pytest.raises(ValueError):
        snapshots.append_snapshot(base, path, 1, dt.datetime(2025, 3, 20))


def test_snapshots_store_changes_and_give_back_whole_versions(spark, scratch):
    path = _fresh(scratch, "history")
    versions = [
        [(k, f"text {k}") for k in range(500)] + [(None, "no key"), (7, "text 7"), (8, None)],
        [(k, f"text {k}") for k in range(500)] + [(None, "no key"), (7, "text 7"), (8, None)],  # nothing changed
        [(k, f"text {k}") for k in range(1, 500)] + [(None, "no key"), (None, "no key"), (7, "other"), (900, "new")],
        [],
        [(0, "back"), (7, "text 7")],
    ]
    stored = []
    for i, rows in enumerate(versions):
        df = spark.createDataFrame(rows, "entity_id bigint, raw_json string")
        snapshots.append_snapshot(df, path, i, dt.datetime(2025, 3, 1 + i))
        stored.append(spark.read.parquet(f"{path}/changes").count())
    for i, rows in enumerate(versions):
        got = snapshots.snapshot_as_of(spark, path, version=i).collect()
        assert sorted(map(tuple, got), key=repr) == sorted([(i, *r) for r in rows], key=repr)
    assert [r.n_rows for r in snapshots.snapshot_history(spark, path).orderBy("version").collect()] == [len(v) for v in versions]
    # The third version changes keys 0 (gone), NULL (two rows), 7 (two rows), 8 (one row) and 900.
    assert stored[:3] == [503, 503, 503 + 1 + 2 + 2 + 1 + 1]


def test_a_broken_off_snapshot_is_never_read(spark, scratch):
    path = _fresh(scratch, "history")
    base = spark.createDataFrame([(1, "a")], "entity_id bigint, raw_json string")
    snapshots.append_snapshot(base, path, 0, dt.datetime(2025, 3, 1))
    left = spark.read.parquet(f"{path}/changes").withColumn("write", F.lit("write-unfinished"))
    left.write.mode("append").partitionBy("write").parquet(f"{path}/changes")
    snapshots.append_snapshot(base, path, 1, dt.datetime(2025, 3, 2))
    assert [tuple(r) for r in snapshots.snapshot_as_of(spark, path, version=1).collect()] == [(1, 1, "a")]


def test_a_merge_writes_its_own_rows_only(spark, scratch):
    path = _fresh(scratch, "history")
    table = spark.range(2_000).select(F.col("id").alias("entity_id"), F.concat(F.lit("text "), "id").alias("raw_json"))
    snapshots.append_snapshot(table, path, 0, dt.datetime(2025, 3, 1))
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/changes/*/*.parquet")}
    batch = spark.createDataFrame([(5, "text 5"), (6, "other"), (9_000, "new")], "entity_id bigint, raw_json string")
    snapshots.merge_snapshot(batch, path, 1, dt.datetime(2025, 3, 2))
    assert files.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/changes/*/*.parquet")}.items()
    assert spark.read.parquet(f"{path}/changes").count() == 2_000 + 2
    got = snapshots.snapshot_as_of(spark, path, version=1).drop("version")
    assert sorted(got.collect()) == sorted(ingest.bronze_upsert(table, batch).collect())
    snapshots.merge_snapshot(batch.limit(0), path, 2, dt.datetime(2025, 3, 3))
    assert {r.version: r.n_rows for r in snapshots.snapshot_history(spark, path).collect()} == {0: 2_000, 1: 2_001, 2: 2_001}


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LANDED_SCHEMAS["detail_fetches"]).coalesce(1).write.mode("append").parquet(folder)


def _fetch(fid, run, eid, minute, body, status=200, landed=None):
    at = T0 + dt.timedelta(minutes=minute)
    return (fid, run, eid, status, body, at, landed or at)


def test_streams_match_batch_and_survive_a_restart(spark, scratch):
    base = _fresh(scratch, "stream")
    landing = base + "/landing"

    def good(eid, name):
        return json.dumps(payload(eid, name=name))

    first = [
        _fetch(1, 1, 1, 1, good(1, "one-old")),
        _fetch(2, 1, 2, 2, good(2, "two")),
        _fetch(3, 1, 3, 3, "<html>busy</html>", status=503),
    ]
    second = [
        _fetch(4, 2, 1, 50, good(1, "one-new")),
        _fetch(2, 1, 2, 2, good(2, "two"), landed=T0 + dt.timedelta(minutes=60)),  # the same fetch landing twice
        _fetch(5, None, 1, 40, good(1, "one-late"), landed=T0 + dt.timedelta(minutes=61)),  # late and older than fetch 4
    ]
    _land(spark, landing, first)
    _land(spark, landing, second)
    target = spark.createDataFrame([(9, "nine", T0)], "entity_id bigint, raw_json string, ingested_at timestamp")

    def run_upsert():
        q = fetches.start_upsert_stream(fetches.landing_stream(spark, landing, 1), base + "/out", base + "/ckpt")
        q.awaitTermination()
        return fetches.current_raw(spark, target, base + "/out")

    got = run_upsert()
    all_rows = spark.read.parquet(landing)
    batch = ingest.bronze_upsert(target, ingest.upsert_batch(ingest.accepted_fetches(ingest.validate_fetches(all_rows))))
    assert sorted(got.collect()) == sorted(batch.collect())
    names = {r.entity_id: json.loads(r.raw_json)["name"] for r in got.collect() if r.entity_id != 9}
    assert names == {1: "one-new", 2: "two"}
    again = run_upsert()
    assert sorted(again.collect()) == sorted(got.collect())
    assert [r.fetch_id for r in fetches.quarantine(spark, base + "/out").collect()] == [3]

    # A copy that lands six days later, and after it a file from before the first landing.
    _land(spark, landing, [_fetch(2, 1, 2, 2, good(2, "two"), landed=T0 + dt.timedelta(days=6))])
    _land(spark, landing, [_fetch(6, 3, 7, 1, good(7, "seven"), landed=T0 - dt.timedelta(days=3))])
    q = fetches.start_gate_stream(fetches.landing_stream(spark, landing, 1), base + "/gate", base + "/gate-ckpt")
    q.awaitTermination()
    gate = {r.run_id: (r.attempts, r.accepted, r.failed) for r in fetches.gate_table(spark, base + "/gate").collect()}
    assert gate == {1: (3, 2, 1), 2: (1, 1, 0), 3: (1, 1, 0)}
