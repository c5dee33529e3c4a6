"""Checks parse a payload once for each way of reading it, not once for each condition."""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from catalink.functions.json import missing_keys, payload, schema_drift
from catalink.operators import ingest
from catalink.schema import PAYLOAD_SCHEMA, REQUIRED_KEYS
from catalink.sources.landed import LANDED_SCHEMAS
from catalink.streaming import fetches, mart
from tests.payloads import payload as doc
from tests.test_payload_shuffles import plan
from tests.test_tables import _fetch


def parses(df) -> int:
    found = plan(df)
    return found.count("from_json(") + found.count("json_object_keys(")


@pytest.fixture()
def landed(spark):
    # Made up for the test: a good payload, one cut off, and an id with a sign as a number and as text.
    bodies = [json.dumps(doc(7)), '{"id": 8, "na', json.dumps(doc(-5)), json.dumps(doc("-5"))]
    return spark.createDataFrame([_fetch(i, 1, 1, i, b) for i, b in enumerate(bodies)], LANDED_SCHEMAS["detail_fetches"])


def test_required_keys_take_one_parse(landed):
    found = landed.select("fetch_id", missing_keys(F.col("body"), REQUIRED_KEYS).alias("miss"))
    assert parses(found) == 1
    assert [r["miss"] for r in found.orderBy("fetch_id").collect()] == [[], None, [], []]


def test_judging_a_fetch_takes_three_parses(landed):
    judged = ingest.judged_fetches(landed)
    assert parses(judged) == 3
    got = [(r["reason"], r["payload_id"]) for r in judged.where("fetch_id <> 1").orderBy("fetch_id").collect()]
    assert got == [(None, 7), (None, -5), ("bad_id", None)]


def test_lost_values_are_looked_for_in_one_parse_each_way(landed):
    found = landed.select(schema_drift(F.col("body"), payload(F.col("body")), PAYLOAD_SCHEMA).alias("lost"))
    assert parses(found) == 4


def test_the_mart_parses_a_payload_once(landed):
    rows = landed.select(F.col("entity_id").alias("key"), "fetched_at", "fetch_id", F.col("body").alias("raw_json"))
    assert parses(mart.readable_payloads(rows)) == 1


@pytest.mark.parametrize("start", [fetches.start_upsert_stream, mart.start_mart_stream])
def test_a_batch_is_judged_where_it_is_read(spark, landed, scratch, monkeypatch, start):
    base = os.path.join(scratch, f"judged-{uuid.uuid4().hex[:8]}")
    landed.union(landed).coalesce(1).write.parquet(f"{base}/landing")
    seen, rejections = [], ingest.fetch_rejections
    monkeypatch.setattr(ingest, "fetch_rejections", lambda df: (seen.append(df._jdf.queryExecution().analyzed().toString()), rejections(df))[1])
    start(fetches.landing_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert len(seen) == 1 and "Repartition" not in seen[0]
    assert glob.glob(f"{base}/out/quarantine/batch_id=0")
    refused = fetches.quarantine(spark, f"{base}/out")
    assert sorted(r["fetch_id"] for r in refused.collect()) == [1, 3]
