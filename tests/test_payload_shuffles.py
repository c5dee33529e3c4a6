"""What may be shuffled, sorted and written while fetches are judged and merged: rows, not all payloads."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid

import pytest

from catalink.operators import ingest
from catalink.plans import changes, history
from catalink.plans import ingest as plans
from catalink.sinks import snapshots
from catalink.sources.landed import LANDED_SCHEMAS, PAYLOAD_PARTS, read_landed
from tests.conftest import data_dir
from tests.payloads import TS, payload
from tests.test_refresh import land_tables
from tests.test_tables import _fetch


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to send to every task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("query", [plans.payload_required_keys, plans.ingest_failure_gate, changes.entity_history])
def test_checks_of_payloads_leave_them_where_they_are(spark, query):
    found = plan(query(spark, data_dir("sf0.001")))
    assert "first(body" not in found


def test_only_refused_bodies_are_sorted_by_fetch(spark):
    found = plan(plans.fetch_rejections(spark, data_dir("sf0.001")))
    assert found.index("first(body") < found.index("Filter")


@pytest.mark.parametrize("query", [plans.bronze_upsert, changes.catalogue_changes])
def test_the_latest_fetch_is_chosen_without_its_body(spark, query):
    found = plan(query(spark, data_dir("sf0.001")))
    assert "max(struct(" in found and not re.search(r"max\(struct\([^)]*body", found)


def test_accepted_payloads_are_dealt_to_many_tasks(spark):
    assert re.search(rf"RepartitionByExpression \[fetch_id#\d+L\], {PAYLOAD_PARTS}", plan(plans.bronze_envelope(spark, data_dir("sf0.001"))))


def test_the_latest_bodies_are_shuffled_once_and_to_many_tasks(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = ingest.upsert_batch(plans.accepted_fetches(spark, data_dir("sf0.001")))
        found = latest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.findall(r"hashpartitioning\(key#\d+L, fetch_id#\d+L, (\d+)\)", found) == [str(PAYLOAD_PARTS)] * 2


def test_payloads_that_stay_are_dealt_to_many_tasks(spark, large_tables):
    target = read_landed(spark, data_dir("sf0.001"), "raw_entities")
    batch = spark.createDataFrame([(1, "new", TS)], target.schema)
    found = ingest.bronze_upsert(target, batch)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(entity_id#\d+L, (\d+)\)", found) == [str(PAYLOAD_PARTS)]


def test_a_runs_listing_is_not_gathered_in_one_task(spark, large_tables):
    found = plans.listing_flatten(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+) \[run_id#\d+L\], \[run_id#\d+L\], Inner", found) == ["BroadcastHashJoin"]


def test_payloads_before_and_after_meet_in_many_tasks(spark):
    found = plan(changes.catalogue_changes(spark, data_dir("sf0.001")))
    assert len(re.findall(rf"RepartitionByExpression \[entity_id#\d+L\], {PAYLOAD_PARTS}", found)) == 2


def test_copies_of_a_fetch_count_once(spark):
    rows = [_fetch(1, 1, 1, 1, json.dumps(payload(1))), _fetch(2, 1, 1, 2, "<html>busy</html>", status=503)] * 2
    judged = ingest.judged_fetches(spark.createDataFrame(rows, LANDED_SCHEMAS["detail_fetches"]))
    assert [r["fetch_id"] for r in ingest.fetch_rejections(judged).collect()] == [2]
    assert [r["fetch_id"] for r in ingest.latest_per_key(ingest.accepted_fetches(judged)).collect()] == [1]


def test_many_merges_at_once_are_the_merges_one_by_one(spark, scratch):
    at = {v: TS + dt.timedelta(days=v) for v in range(1, 9)}
    rows = [(v, 10 * v + k, k, f"text {v // 3 if k else v}", at[v]) for v in at if v != 4 for k in range(v % 3 + 2)]
    accepted = spark.createDataFrame(rows, "version bigint, fetch_id bigint, key bigint, body string, fetched_at timestamp")
    raw = spark.createDataFrame([(1, "text 0", TS), (77, "stays", TS)], "entity_id bigint, raw_json string, ingested_at timestamp")
    one, all_ = (os.path.join(scratch, f"merges-{uuid.uuid4().hex[:8]}") for _ in range(2))
    for path in (one, all_):
        snapshots.append_snapshot(raw, path, 0, TS)
    got = changes.merge_batches(spark, all_, accepted, at)
    table = {1: "text 0", 77: "stays"}
    for v in at:
        batch = {key: body for version, _, key, body, _ in rows if version == v}
        known = batch.keys() & table.keys()
        want = (len(batch) - len(known), len(known), sum(batch[k] != table[k] for k in known), len(table | batch))
        table |= batch
        own = accepted.where(f"version = {v}").drop("version")
        assert got[v] == want == changes.merge_fetches(spark, one, own, v, at[v])
    for v in (2, 4, 8):
        assert sorted(snapshots.snapshot_as_of(spark, all_, version=v).collect()) == sorted(snapshots.snapshot_as_of(spark, one, version=v).collect())


def test_the_history_of_refreshes_is_written_at_once(spark, scratch, monkeypatch):
    raw = [(k, json.dumps(payload(k)), TS) for k in (1, 2)]
    fetches = [_fetch(i, None, k, day * 1440, json.dumps(payload(k, f"day {day}"))) for i, (k, day) in enumerate([(1, 2), (1, 6), (3, 6), (1, 12), (1, 60)])]
    root = land_tables(spark, scratch, raw, fetches)
    whole, append = [], snapshots.append_snapshot
    monkeypatch.setattr(snapshots, "append_snapshot", lambda *args: (whole.append(args[2]), append(*args)))
    path = os.path.join(scratch, f"history-{uuid.uuid4().hex[:8]}")
    history.build_raw_history(spark, root, path)
    assert whole == [0]
    accepted = plans.accepted_fetches(spark, root)
    for version, time in enumerate(history.REFRESH_TIMES, start=1):
        before = ingest.upsert_batch(accepted.where(accepted["fetched_at"] < time))
        want = ingest.bronze_upsert(read_landed(spark, root, "raw_entities"), before)
        assert sorted(snapshots.snapshot_as_of(spark, path, version=version).drop("version").collect()) == sorted(want.collect())
