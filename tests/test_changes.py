"""Histories, changes, reconciliation, merges run by run, published reads and the streamed mart
against plain restatements over small tables."""

from __future__ import annotations

import json
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from catalink.functions.json import is_json_object
from catalink.operators import history, ingest, normalize, quality
from catalink.plans import changes, explore, gold
from catalink.plans.catalogue import Catalogue
from catalink.plans.ingest import run_ingest
from catalink.plans.jobs import run_silver
from catalink.plans.published import PublishedCatalogue, answers
from catalink.plans.serving import run_export
from catalink.schema import REQUIRED_KEYS
from catalink.sinks import snapshots
from catalink.sinks.lake import Lake
from catalink.sources.landed import read_landed
from catalink.streaming import fetches, mart
from tests.conftest import data_dir
from tests.payloads import TS, payload, raw_frame
from tests.test_tables import _fetch, _land


def lake_in(spark, scratch) -> Lake:
    return Lake(spark, os.path.join(scratch, f"changes-{uuid.uuid4().hex[:8]}"))


def body_key(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not set(REQUIRED_KEYS) <= set(doc):
        return None
    found = doc["id"]
    if isinstance(found, str):
        return int(found) if re.fullmatch("[0-9]+", found) else None
    return found if isinstance(found, int) and not isinstance(found, bool) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(spark, request):
    """The landed tables and their rows: runs, accepted fetches as (key, fetch), raw rows by key."""
    root = data_dir(request.param)
    rows = {name: read_landed(spark, root, name).collect() for name in ("detail_fetches", "raw_entities", "ingest_runs")}
    once = {r["fetch_id"]: r for r in rows["detail_fetches"]}.values()
    accepted = [(body_key(r["body"]), r) for r in once if r["http_status"] == 200 and body_key(r["body"]) is not None]
    return root, rows["ingest_runs"], accepted, {r["entity_id"]: r for r in rows["raw_entities"]}


def typed(value, *kinds):
    return value if type(value) in kinds else None


def attributes(body):
    doc = json.loads(body)
    images = typed(doc.get("images"), list) or [{}]
    return doc.get("name"), typed(doc.get("xAntibody"), bool), doc.get("releaseDate"), images[0].get("href")


def facts(body):
    if body is None:
        return set()
    doc = json.loads(body)
    out = set(zip(("name", "flag", "release_date", "image_url"), attributes(body)))
    lists = {"level": "levels", "type": "types", "attribute": "attributes", "field": "fields", "skill": "skills"}
    out |= {(one, e.get(one)) for one, many in lists.items() for e in typed(doc.get(many), list) or []}
    out |= {("next", typed(e.get("id"), int)) for e in typed(doc.get("nextEvolutions"), list) or []}
    text = {True: "true", False: "false"}
    return {(k, text[v] if isinstance(v, bool) else str(v)) for k, v in out if v is not None}


def test_history_merges_equal_neighbours(spark, landed):
    root, _, accepted, raw = landed
    states = {(key, r["ingested_at"]): (-1, r["raw_json"]) for key, r in raw.items()}
    for key, r in accepted:
        states[key, r["fetched_at"]] = max(states.get((key, r["fetched_at"]), (-2, "")), (r["fetch_id"], r["body"]))
    want, last = [], (None, None)
    for (key, at), (_, body) in sorted(states.items()):
        if last != (key, attributes(body)):
            want.append((key, *attributes(body), at))
            last = key, attributes(body)
    found = sorted(changes.entity_history(spark, root).collect(), key=lambda r: (r["entity_id"], r["version"]))
    assert [(r["entity_id"], *r[2:7]) for r in found] == want
    for one, two in zip(found, found[1:]):
        same = one["entity_id"] == two["entity_id"]
        assert one["valid_to"] == (two["valid_from"] if same else None) and two["version"] == (one["version"] + 1 if same else 1)


def test_changes_are_the_facts_of_one_side(spark, landed):
    root, _, accepted, raw = landed
    old = {key: r["raw_json"] for key, r in raw.items()}
    new = old | {key: r["body"] for key, r in sorted(accepted, key=lambda x: (x[1]["fetched_at"], x[1]["fetch_id"]))}
    want = {(key, *fact, "added") for key in new for fact in facts(new[key]) - facts(old.get(key))}
    want |= {(key, *fact, "removed") for key in old for fact in facts(old[key]) - facts(new.get(key))}
    rows = changes.catalogue_changes(spark, root).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    turned = history.catalogue_changes(changes.bronze_upsert(spark, root), read_landed(spark, root, "raw_entities")).collect()
    other = {"added": "removed", "removed": "added"}
    assert {(*r[:3], other[r["change"]]) for r in turned} == want


def test_runs_merge_into_what_the_last_one_left(spark, landed):
    root, runs, accepted, raw = landed
    table, want = {key: r["raw_json"] for key, r in raw.items()}, []
    for run in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        own = [(r["fetched_at"], r["fetch_id"], key, r["body"]) for key, r in accepted if r["run_id"] == run["run_id"]]
        batch = {key: body for _, _, key, body in sorted(own)}
        known = batch.keys() & table.keys()
        changed = sum(batch[key] != table[key] for key in known)
        table |= batch
        want.append((run["run_id"], len(batch) - len(known), len(known), changed, len(table)))
    assert list(map(tuple, changes.successive_run_merges(spark, root).collect())) == want


def test_entities_stay_without_their_landing_files(spark, scratch):
    lake = lake_in(spark, scratch)
    run_ingest(spark, data_dir("sf0.01"), lake, fail_on_gate=False)
    before = lake.read_table("bronze", "raw_entities").select("entity_id").collect()
    run_ingest(spark, data_dir("sf0.001"), lake, fail_on_gate=False)
    assert set(before) <= set(lake.read_table("bronze", "raw_entities").select("entity_id").collect())
    again = ingest.accepted_fetches(ingest.validate_fetches(read_landed(spark, data_dir("sf0.001"), "detail_fetches")))
    path = f"{lake.root}/merges"
    snapshots.append_snapshot(lake.read_table("bronze", "raw_entities"), path, 0, TS)
    changes.merge_fetches(spark, path, again, 1, TS)
    inserted, replaced, changed, rows = changes.merge_fetches(spark, path, again, 2, TS)
    assert (inserted, changed) == (0, 0) and replaced > 0
    assert set(before) <= set(snapshots.snapshot_as_of(spark, path, version=2).select("entity_id").collect()) and rows >= len(before)


def test_runs_merge_into_the_lake_at_once(spark, landed, scratch):
    root, runs, accepted, raw = landed
    lake = lake_in(spark, scratch)
    table_rows = changes.merge_runs(spark, root, lake).agg(F.max("table_rows")).first()[0]
    ids = {r["run_id"] for r in runs}
    want = {key: r["raw_json"] for key, r in raw.items()}
    for run in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        own = [(r["fetched_at"], r["fetch_id"], key, r["body"]) for key, r in accepted if r["run_id"] == run["run_id"]]
        want |= {key: body for _, _, key, body in sorted(own)}
    got = lake.read_table("bronze", "raw_entities").collect()
    assert ids and len(got) == len(want) == table_rows
    assert {r["entity_id"]: r["raw_json"] for r in got} == want


def test_reconciliation_has_each_status(spark):
    day = [TS.replace(day=d) for d in range(1, 29)]
    runs = spark.createDataFrame([(1, day[2]), (2, day[9])], "run_id bigint, started_at timestamp")
    # Run 2 was stopped: it lists entity 1 alone and delists nothing.
    refs = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 3), (1, 4), (2, 1), (2, None), (9, 6)], "run_id bigint, id bigint")
    accepted = spark.createDataFrame([(1, 1), (1, 2), (2, 7)], "run_id bigint, key bigint")
    raw = spark.createDataFrame([(1, day[4]), (2, day[1]), (4, day[1]), (5, day[8]), (6, day[8])], "entity_id bigint, ingested_at timestamp")
    found = history.catalogue_reconciliation(refs, runs, accepted, raw).collect()
    want = {(1, "outdated", 2, day[4]), (3, "missing", 1, None), (4, "outdated", 1, day[1]), (5, "delisted", None, day[8]), (6, "delisted", None, day[8])}
    assert set(map(tuple, found)) == want and len(found) == 5


def test_reads_change_with_the_next_publication_only(spark, scratch):
    lake = lake_in(spark, scratch)
    assert answers(PublishedCatalogue(lake)).count() == 0
    docs = [payload(1, "Arrow", ["Adult"], [2]), payload(2, "Marrow", ["Perfect"], [3]), payload(3, "Rowan", ["Ultimate"])]

    def publish(docs):
        run_export(spark, Catalogue(spark, data_dir("sf0.001"), raw=raw_frame(spark, docs)), lake)

    publish(docs)
    first = set(map(tuple, answers(PublishedCatalogue(lake)).collect()))
    assert {("listing", 1, 1, "Arrow", 1), ("entity", 1, 2, "Marrow", 1), ("chains", 1, 1, "Arrow", 3)} < first
    assert {r for r in first if r[0] == "neighbors"} == {("neighbors", 1, 3, "Rowan", None), ("neighbors", 2, 1, "Arrow", None)}
    assert {r[1:] for r in first if r[0] == "level"} == {(1, None, "Adult", 1), (2, None, "Perfect", 1), (3, None, "Ultimate", 1)}
    # A link to nothing breaks the neighbours' contract: their copy stays, the others are new.
    publish([payload(2, "Barrow", ["Adult"], [None])])
    second = set(map(tuple, answers(PublishedCatalogue(lake)).collect()))
    assert ("entity", 1, 2, "Barrow", 0) in second and {r for r in first if r[0] == "neighbors"} < second


@pytest.mark.parametrize("cuts", [(5,), (1, 2, 3, 4, 5)])
def test_the_streamed_mart_keeps_nothing_of_replaced_payloads(spark, scratch, cuts):
    base = os.path.join(scratch, f"mart-{uuid.uuid4().hex[:8]}")
    other_label = [{"id": 4, "level": "Grown"}]  # made up: a second label for the id of 'Adult'
    before = raw_frame(spark, [payload(1, levels=["Adult"], nxt=[2, 2, None]), payload(2) | {"levels": other_label}])
    rows = [
        _fetch(1, 1, 2, 30, json.dumps(payload(2, "new", ["Child"]))),
        _fetch(2, 1, 2, 10, json.dumps(payload(2, "late") | {"levels": other_label})),
        _fetch(1, 1, 2, 30, json.dumps(payload(2, "new", ["Child"]))),
        _fetch(3, 1, 1, 40, json.dumps(payload("1", "an id given as text"))),
        _fetch(4, 1, 3, 50, json.dumps(payload(3, levels=["Adult"]))),
    ]
    mart.begin_mart(before, f"{base}/mart")
    assert {r["entity_id"]: r["levels"] for r in mart.current_mart(spark, f"{base}/mart").collect()} == {1: ["Adult", "Grown"], 2: ["Adult", "Grown"]}
    start = 0
    for end in cuts:  # every start goes on where the last one stopped
        _land(spark, f"{base}/landing", rows[start:end])
        stream = fetches.landing_stream(spark, f"{base}/landing")
        mart.start_mart_stream(stream, f"{base}/mart", f"{base}/checkpoint").awaitTermination()
        start = end
    want = Catalogue(spark, "", raw=raw_frame(spark, [payload(1, levels=["Adult"], nxt=[2, 2, None]), payload(2, "new", ["Child"]), payload(3, levels=["Adult"])]))
    found = mart.current_mart(spark, f"{base}/mart")
    assert sorted(found.collect()) == sorted(want.summary.collect()) and found.columns == want.summary.columns
    refused = spark.read.parquet(f"{base}/mart/quarantine").select("fetch_id", "reason").collect()
    assert list(map(tuple, refused)) == [(3, "bad_id")]


def test_text_behind_an_object_is_no_object(spark):
    texts = ['{"a":1}', ' {"a":{}} \n', "{}", '{"a":1}] junk', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1', "[1]", '"x"', "null", "", "{'a':1}", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r["i"] for r in rows.where(is_json_object(F.col("t"))).orderBy("i").collect()] == [0, 1, 2]


def test_the_summary_reads_the_raw_table_three_times(spark):
    plan = gold.entity_summary(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 3


# Made-up payloads with a value of the wrong type, text behind the object or single quotes.
MISTYPED = [
    ('{"id":1,"name":true}', (1, None)),
    ('{"id":2,"name":{"id":9,"name":"x"}}', (2, None)),
    ('{"id":3,"name" : ["a"]}', (3, None)),
    ('{"id":4,"name":12}', (4, "12")),
    ('{"id":5,"name":"say \\\\"name\\\\": true"}', (5, 'say "name": true')),
    ('{"id":6,"name":"x"} junk', (None, None)),
    ('{"id":7,"name":"x"}] junk', (None, None)),
    ("{'id':8,'name':'x'}", (None, None)),
    ('{"id":9,"name":null}', (9, None)),
]


def test_values_of_another_type_are_null(spark):
    raw = raw_frame(spark, [text.replace("\\\\", "\\") for text, _ in MISTYPED])
    found = normalize.parse_payload(normalize.whole_objects(raw)).select("id", "name").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(want) for _, want in MISTYPED)
    levels = raw_frame(spark, ['{"id":1,"levels":[{"id":1,"level":false},{"id":2,"level":"Adult"}]}'])
    assert normalize.parse_payload(levels).first()["levels"] == [(1, None), (2, "Adult")]
    assert tuple(quality.parse_gate(raw.union(levels)).first())[:3] == (10, 3, 7)


def test_a_refresh_stops_where_the_gate_does(spark, scratch):
    raw = raw_frame(spark, [payload(1), json.dumps(payload(2)) + " junk"])
    with pytest.raises(quality.GateFailed):
        run_silver(spark, raw, lake_in(spark, scratch))


def test_tags_without_a_label_are_counted(spark):
    docs = [payload(i, levels=["Adult"]) for i in (1, 2)] + [payload(3) | {"levels": [{"id": 5, "level": None}]}]
    stats = Catalogue(spark, "", raw=raw_frame(spark, docs)).stats("level")
    assert sorted(map(tuple, stats.collect()), key=lambda r: r[2]) == [("Adult", 2, 1), (None, 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routes_are_the_shortest_and_smallest(spark, folder):
    root = data_dir(folder)
    known = {r["entity_id"] for r in Catalogue(spark, root).dim_entity.collect()}
    first = {}
    for r in sorted(Catalogue(spark, root).fact_edge.collect(), key=lambda r: -r["edge_pos"]):
        if r["dst_id"] in known and r["src_id"] in known and r["src_id"] != r["dst_id"]:
            first[r["src_id"], r["dst_id"]] = r["condition"]
    want, newest = {1: [1]}, [[1]]
    while newest:
        longer = sorted(path + [dst] for path in newest for src, dst in first if src == path[-1] and dst not in want)
        newest = []
        for path in longer:
            if path[-1] not in want:
                want[path[-1]] = path
                newest.append(path)
    found = explore.shortest_routes(spark, root).collect()
    assert {r["entity_id"]: r["path"] for r in found} == want and len(found) == len(want) > 1
    for r in found:
        assert r["hops"] == len(r["path"]) - 1
        if folder != "odd":  # there, repeated rows have links of equal position
            assert r["conditions"] == [first[step] for step in zip(r["path"], r["path"][1:])]
    assert explore.shortest_routes(spark, root, -5).count() == 0
