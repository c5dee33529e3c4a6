"""Single-purpose rules: key checks, parsing, upsert, gates, search, caps, listings, publishing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from catalink.operators import explore, ingest, normalize, quality
from catalink.plans.catalogue import Catalogue
from catalink.schema import DEFAULT_STAGE_RANKS, LEVEL
from catalink.sinks import serving
from catalink.sinks.lake import Lake
from tests.payloads import payload, raw_frame

T0 = dt.datetime(2025, 3, 1)
FETCH_SCHEMA = "fetch_id bigint, run_id bigint, entity_id bigint, http_status int, body string, fetched_at timestamp, landed_at timestamp"


def fetches(spark, bodies, status=200):
    rows = [(i, 1, i, status, b, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_required_keys_test_presence_not_value(spark):
    doc = payload(1)
    no_levels = {k: v for k, v in doc.items() if k != "levels"}
    null_levels = dict(doc, levels=None)
    upper_id = {("ID" if k == "id" else k): v for k, v in doc.items()}
    bodies = [json.dumps(no_levels), json.dumps(null_levels), json.dumps(upper_id), json.dumps(doc)[:40], json.dumps([doc])]
    rows = ingest.payload_required_keys(fetches(spark, bodies)).orderBy("fetch_id").collect()
    assert [r.ok for r in rows] == [False, True, False, False, False]
    assert list(rows[0].missing_keys) == ["levels"]
    assert list(rows[2].missing_keys) == ["id"]
    assert rows[3].missing_keys is None and rows[4].missing_keys is None


def test_rejection_reasons_in_order(spark):
    doc = payload(7)
    bodies = [json.dumps(doc), json.dumps(dict(doc, id="7")), json.dumps(dict(doc, id=7.5)), "<html>", json.dumps({"id": 1})]
    v = ingest.validate_fetches(fetches(spark, bodies)).orderBy("fetch_id").collect()
    assert [r.reason for r in v] == [None, None, "bad_id", "not_json_object", "missing_keys"]
    assert [r.payload_id for r in v][:2] == [7, 7]
    err = ingest.validate_fetches(fetches(spark, [json.dumps(doc)], status=503)).first()
    assert err.reason == "http_status"


def test_parse_gate_counts_unparsed_and_corrupt(spark):
    doc = payload(1)
    docs = [
        doc,
        dict(payload(2), xAntibody="true"),  # mistyped flag: parsed, but corrupt
        dict(payload(3), id="3"),  # quoted id: unparsed
        json.dumps(payload(4))[:50],  # truncated text
        dict(payload(5), levels=[{"id": "4", "level": "Adult"}]),  # nested mistype
        dict(payload(6), levels=None),  # JSON null is not corrupt
    ]
    raw = raw_frame(spark, docs)
    g = quality.parse_gate(raw).first()
    assert (g.total, g.unparsed, g.corrupt, g.passed, g.strict_passed) == (6, 2, 4, False, False)
    parsed = {r.id: r for r in normalize.parse_payload(raw).collect() if r.id is not None}
    assert parsed[2].xAntibody is None and parsed[2].name == "E2"
    with pytest.raises(quality.GateFailed):
        quality.require_gate(g)


def test_first_image_is_null_when_missing(spark):
    docs = [dict(payload(1), images=[]), {k: v for k, v in payload(2).items() if k != "images"}, payload(3)]
    dim = {r.entity_id: r.image_url for r in normalize.dim_entity(normalize.parse_payload(raw_frame(spark, docs))).collect()}
    assert dim == {1: None, 2: None, 3: "img/3.png"}


def test_one_id_two_spellings_gives_both_labels(spark):
    docs = [payload(1, levels=["Adult"]), dict(payload(2), levels=[{"id": 4, "level": "Adult "}])]
    cat = Catalogue(spark, "", raw=raw_frame(spark, docs), ladder=DEFAULT_STAGE_RANKS)
    assert cat.dim("level").count() == 2
    sets = {r.entity_id: list(r.labels) for r in cat.tag_sets("level").collect()}
    assert sets == {1: ["Adult", "Adult "], 2: ["Adult", "Adult "]}


def test_upsert_replaces_inserts_never_deletes(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0)], "entity_id bigint, raw_json string, ingested_at timestamp")
    batch = spark.createDataFrame(
        [(2, 2, "b2", T0 + dt.timedelta(hours=1)), (3, 3, "c1", T0 + dt.timedelta(hours=1)), (4, 3, "c2", T0 + dt.timedelta(hours=2))],
        "fetch_id bigint, key bigint, body string, fetched_at timestamp",
    )
    latest = ingest.latest_per_key(batch).select("entity_id", "raw_json", F.col("fetched_at").alias("ingested_at"))
    once = ingest.bronze_upsert(target, latest)
    assert sorted((r.entity_id, r.raw_json) for r in once.collect()) == [(1, "a"), (2, "b2"), (3, "c2")]
    twice = ingest.bronze_upsert(once, latest)
    assert sorted(twice.collect()) == sorted(once.collect())
    empty = ingest.bronze_upsert(target, latest.limit(0))
    assert sorted(empty.collect()) == sorted(target.collect())


@pytest.mark.parametrize("failures,total,passed", [(5, 100, True), (6, 100, False), (0, 0, False)])
def test_failure_gate_threshold(spark, failures, total, passed):
    refs = spark.createDataFrame([(1, i) for i in range(total)], "run_id bigint, id bigint")
    accepted = spark.createDataFrame([(1, i) for i in range(failures, total)], "run_id bigint, entity_id bigint")
    runs = spark.createDataFrame([(1,)], "run_id bigint")
    row = ingest.ingest_failure_gate(refs, accepted, runs).first()
    assert (row.total, row.failures, row.passed) == (total, failures, passed)


def _page(run, page_no, ids, total_pages=None, landing=None):
    body = {"content": [{"id": i, "name": f"n{i}", "href": f"h/{i}"} for i in ids], "pageable": {"currentPage": page_no}}
    if total_pages is not None:
        body["pageable"]["totalPages"] = total_pages
    return (landing if landing is not None else run * 100 + page_no, run, page_no, 100, json.dumps(body), T0)


def test_listing_stop_rules(spark):
    schema = "landing_id bigint, run_id bigint, page_no int, page_size int, body string, landed_at timestamp"
    pages = spark.createDataFrame(
        [
            _page(1, 0, [1, 2], 4), _page(1, 1, [], 4), _page(1, 2, [3], 4),  # empty middle page stops
            _page(2, 0, [5]), _page(2, 1, [6]),  # absent total counts as one page
            _page(3, 0, [7], 2), _page(3, 2, [8], 2),  # a gap stops
            _page(4, 0, [9], 1), _page(4, 1, [10], 1),  # a page beyond the total is ignored
        ],
        schema,
    )
    got = sorted((r.run_id, r.id) for r in ingest.listing_flatten(pages).collect())
    assert got == [(1, 1), (1, 2), (2, 5), (3, 7), (4, 9)]


def test_search_keeps_underscore_as_wildcard(spark):
    summary = spark.createDataFrame([(1, "AxB"), (2, "a%b"), (3, "zzz"), (4, None)], "entity_id bigint, name string")
    assert [r.entity_id for r in explore.search_by_name(summary, "a_b").collect()] == [1, 2]
    assert [r.entity_id for r in explore.search_by_name(summary, "A%B").collect()] == [2]
    with pytest.raises(ValueError):
        explore.search_by_name(summary, "")


def test_paging_bounds_and_partition(spark):
    summary = spark.range(1, 46).withColumnRenamed("id", "entity_id")
    with pytest.raises(ValueError):
        explore.page_entities(summary, 1000, 0)
    with pytest.raises(ValueError):
        explore.page_entities(summary, 10, -1)
    seen = []
    for off in range(0, 50, 20):
        seen += [(r.pos, r.entity_id) for r in explore.page_entities(summary, 20, off).collect()]
    assert seen == [(i, i) for i in range(1, 46)]
    assert explore.page_entities(summary, 20, 100).count() == 0


def test_stage_cap_hides_the_rest(spark):
    rows = [(1, 100 + i, f"n{i:02d}", None, "Adult", 4) for i in range(10)]
    forward = spark.createDataFrame(rows, "owner_id bigint, related_id bigint, related_name string, condition string, stage string, stage_rank int")
    tree = explore.stage_tree(forward)
    assert tree.count() == 8
    assert explore.stage_tree_overflow(forward).first().hidden_total == 2


def test_publish_keeps_old_table_on_violation(spark, scratch):
    lake = Lake(spark, f"{scratch}/publish-lake")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "entity_id bigint, name string")
    bad = spark.createDataFrame([(1, "a"), (1, "a2"), (3, None)], "entity_id bigint, name string")
    contract = serving.Contract(key=("entity_id",), not_null=("name",))
    serving.publish_or_raise(lake, good, "summary", contract)
    with pytest.raises(serving.ContractViolation):
        serving.publish_or_raise(lake, bad, "summary", contract)
    assert sorted(tuple(r) for r in lake.read_table("serving", "summary").collect()) == [(1, "a"), (2, "b")]
    fresh = Lake(spark, f"{scratch}/publish-lake")
    assert sorted(tuple(r) for r in fresh.read_table("serving", "summary").collect()) == [(1, "a"), (2, "b")]


def test_contract_counts_every_rule(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "entity_id bigint, name string")
    rows = {(r.rule, r.column_name): r.violations for r in quality.contract_check(df, "t", ("entity_id",), ("name",)).collect()}
    assert rows == {("primary_key", "entity_id"): 3, ("not_null", "name"): 1}


def test_positions_are_a_total_order(spark):
    from catalink.functions.positions import with_position

    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id"))
    got = [r.pos for r in with_position(df, [F.asc("k"), F.asc("id")], num_partitions=7).orderBy("k", "id").collect()]
    assert got == list(range(1, 501))


def test_level_family_is_declared():
    assert LEVEL.id_col == "level_id" and LEVEL.label_col == "level_name"
