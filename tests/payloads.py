"""Builders of small catalogue payloads for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

LEVEL_IDS = {
    "Baby I": 1, "Baby II": 2, "Child": 3, "Adult": 4, "Armor": 5, "Perfect": 6,
    "Ultimate": 7, "Hybrid": 8, "Unknown": 9, "Unlisted": 10,
}
TS = dt.datetime(2025, 1, 15, 12, 0, 0)


def payload(eid, name=None, levels=(), nxt=(), prior=(), **extra) -> dict:
    doc = {
        "id": eid,
        "name": name if name is not None else f"E{eid}",
        "xAntibody": False,
        "images": [{"href": f"img/{eid}.png", "transparent": False}],
        "levels": [{"id": LEVEL_IDS.get(lv, 99), "level": lv} for lv in levels],
        "types": [{"id": 100, "type": "Vaccine"}],
        "attributes": [{"id": 200, "attribute": "Fire"}],
        "fields": [{"id": 300, "field": "Nature", "image": "img/f.png"}],
        "releaseDate": "1999",
        "nextEvolutions": [
            {"id": t, "name": None if t is None else f"E{t}", "condition": None, "image": None, "url": None}
            for t in nxt
        ],
        "priorEvolutions": [{"id": s, "name": f"E{s}", "condition": None, "image": None, "url": None} for s in prior],
    }
    doc.update(extra)
    return doc


def raw_frame(spark, docs):
    """A raw keyed table from payload dicts (or ready JSON strings)."""
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        key = d.get("id") if isinstance(d, dict) and isinstance(d.get("id"), int) else 10_000 + i
        rows.append((key, text, TS))
    return spark.createDataFrame(rows, "entity_id bigint, raw_json string, ingested_at timestamp")


def ten_entity_graph() -> list[dict]:
    """Ten entities exercising shortcuts, ties, cycles, self-loops, unknown and NULL targets."""
    forward = {1: [2, 6], 2: [3], 3: [4, 4, 5, 99], 4: [5, 6], 5: [6, 7], 6: [3, 6], 7: [1], 8: [9], 9: [None], 10: []}
    levels = {
        1: ["Baby I"], 2: ["Baby II"], 3: ["Child"], 4: ["Adult"], 5: ["Armor", "Child"],
        6: ["Ultimate"], 7: [], 8: ["Unknown"], 9: ["Perfect"], 10: ["Unlisted"],
    }
    prior = {k: [] for k in forward}
    for src, targets in forward.items():
        for t in targets:
            if t in prior and not (src == 1 and t == 6):
                prior[t].append(src)
    return [payload(k, levels=levels[k], nxt=forward[k], prior=prior[k]) for k in forward]
