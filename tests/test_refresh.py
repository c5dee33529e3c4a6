"""The whole refresh over small landed tables made for the tests."""

from __future__ import annotations

import json
import os
import uuid

from catalink.plans.refresh import run_refresh
from catalink.sinks.lake import Lake
from catalink.sources.landed import LANDED_SCHEMAS
from tests.payloads import TS, payload
from tests.test_tables import _fetch


def land_tables(spark, scratch, raw, fetches, pages=(), runs=()) -> str:
    """A new folder of landed tables with these rows."""
    root = os.path.join(scratch, f"landed-{uuid.uuid4().hex[:8]}")
    tables = {"raw_entities": raw, "detail_fetches": fetches, "listing_pages": pages, "ingest_runs": runs, "stage_ranks": [("Child", 3), ("Adult", 4)]}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), LANDED_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_payload_with_an_id_as_text_does_not_stop_the_refresh(spark, scratch):
    raw = [(1, json.dumps(payload(1, "before", ["Child"], [2])), TS), (2, json.dumps(payload(2, levels=["Adult"], prior=[1])), TS)]
    quoted = json.dumps(payload("1", "an id given as text"))  # made up for the test
    root = land_tables(spark, scratch, raw, [_fetch(1, None, 1, 1, quoted), _fetch(2, None, 2, 2, json.dumps(payload(2, "after", ["Adult"])))])
    lake = Lake(spark, os.path.join(scratch, f"refresh-{uuid.uuid4().hex[:8]}"))
    counts = {r["table_name"]: r["row_count"] for r in run_refresh(spark, root, lake).where("layer = 'gold'").collect()}
    assert counts["entity_summary"] == 2
    assert {r["entity_id"]: r["name"] for r in lake.read_table("gold", "entity_summary").collect()} == {1: "before", 2: "after"}
    assert [(r["fetch_id"], r["reason"]) for r in lake.read_table("bronze", "fetch_rejections").collect()] == [(1, "bad_id")]
