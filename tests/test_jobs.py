"""Whole jobs: a rerun on the same input writes the same tables; a failed parse gate writes nothing."""

from __future__ import annotations

import os
import uuid

import pytest

from catalink.operators.quality import GateFailed
from catalink.plans import ingest
from catalink.plans.jobs import SILVER_TABLES, run_gold, run_silver
from catalink.sinks.lake import Lake
from catalink.functions.stage import collect_ladder
from catalink.sources.landed import read_landed
from tests.conftest import data_dir
from tests.payloads import payload, raw_frame


def _lake(spark, scratch, name):
    return Lake(spark, os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}"))


def test_ingest_and_normalise_twice_give_the_same_tables(spark, scratch):
    root = data_dir("sf0.01")
    lake = _lake(spark, scratch, "rerun")
    first = ingest.run_ingest(spark, root, lake)
    first_rows = first.collect()
    second = ingest.run_ingest(spark, root, lake)
    assert sorted(second.collect()) == sorted(first_rows)
    run_silver(spark, second, lake)
    before = {t: lake.read_table("silver", t).collect() for t in SILVER_TABLES}
    run_silver(spark, second, lake)
    for t in SILVER_TABLES:
        assert sorted(lake.read_table("silver", t).collect(), key=repr) == sorted(before[t], key=repr), t
    report = {r.table_name: r.row_count for r in run_gold(spark, lake, collect_ladder(read_landed(spark, root, "stage_ranks"))).collect()}
    assert report["entity_summary"] == len(first_rows)
    assert report["chains_named"] > 0


def test_failed_parse_gate_keeps_previous_tables(spark, scratch):
    lake = _lake(spark, scratch, "gate")
    good = raw_frame(spark, [payload(1), payload(2)])
    run_silver(spark, good, lake)
    bad = raw_frame(spark, [payload(1), '{"id": "2", "name": "quoted"}'])  # a quoted id, made up for the test
    with pytest.raises(GateFailed):
        run_silver(spark, bad, lake)
    assert sorted(r.entity_id for r in lake.read_table("silver", "dim_entity").collect()) == [1, 2]
