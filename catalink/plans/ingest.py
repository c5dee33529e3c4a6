"""Ingestion from landed listing pages and detail fetches into the raw keyed table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import ingest
from catalink.sinks.lake import Lake, fresh_root
from catalink.sources.landed import read_fetches, read_landed

#: Batch time stamped on the envelope when none is given.
DEFAULT_BATCH_TS = _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc)


class IngestFailed(RuntimeError):
    """At least one crawl run failed its gate; the tables were still written."""


def listing_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One reference per listed item, honouring the crawler's stop rules."""
    return ingest.listing_flatten(read_landed(spark, root, "listing_pages"))


def payload_required_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct fetch: which required keys its body lacks, and whether it is usable."""
    return ingest.payload_required_keys(read_fetches(spark, root))


def fetch_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Refused fetches with their first failing reason."""
    return ingest.fetch_rejections(ingest.judged_fetches(read_fetches(spark, root)))


def accepted_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Accepted fetches keyed by the id inside their body, as often as they landed."""
    return ingest.accepted_fetches(ingest.judged_fetches(read_fetches(spark, root)))


def bronze_envelope(spark: SparkSession, root: str, batch_ts: _dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Accepted payloads wrapped with their inner id and one batch time."""
    return ingest.bronze_envelope(ingest.distinct_fetches(accepted_fetches(spark, root)), batch_ts)


def bronze_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after merging every accepted fetch (latest per key wins)."""
    target = read_landed(spark, root, "raw_entities")
    return ingest.bronze_upsert(target, ingest.upsert_batch(accepted_fetches(spark, root)))


def ingest_failure_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: listed references, failures, ratio and verdict."""
    refs = ingest.listing_flatten(read_landed(spark, root, "listing_pages"))
    return ingest.ingest_failure_gate(refs, accepted_fetches(spark, root), read_landed(spark, root, "ingest_runs"))


def blocking_failures(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed runs that were not replaced by a later restart run.

    A stopped run fetched only the start of its listing, so it always fails;
    once a restart has crawled its listing again, the restart's verdict is
    the one that counts.
    """
    replaced = runs.where(F.col("restart_of").isNotNull()).select(F.col("restart_of").alias("run_id"))
    return verdicts.where(~F.col("passed")).join(replaced, "run_id", "left_anti")


def run_ingest(spark: SparkSession, root: str, lake: Lake, fail_on_gate: bool = True, text_ids: bool = True) -> DataFrame:
    """The whole ingestion of the landed files in ``root`` into ``lake``.

    Writes the quarantine, the gate verdicts and the new raw table (the lake's
    raw table, or the landed one if the lake has none yet, upserted with the latest accepted payload per key,
    stamped with the batch time: the latest accepted fetched_at). Raises
    ``IngestFailed`` after writing when a run that was not restarted failed
    its gate. Returns the new raw table as written.

    Without ``text_ids``, payloads that normalisation could not read for an id given as text go to
    the quarantine. The gate judges the crawl, which did bring them.
    """
    lake.ensure_layers()
    validated = ingest.judged_fetches(read_fetches(spark, root))
    merged = validated if text_ids else ingest.refuse_text_ids(validated)
    lake.write_table(ingest.fetch_rejections(merged), "bronze", "fetch_rejections")
    accepted = ingest.accepted_fetches(merged)
    batch_ts = accepted.select(F.max("fetched_at")).scalar()
    latest = ingest.latest_per_key(accepted).select("entity_id", "raw_json", batch_ts.alias("ingested_at"))
    merged_before = lake.current_path("bronze", "raw_entities") is not None
    target = lake.read_table("bronze", "raw_entities") if merged_before else read_landed(spark, root, "raw_entities")
    lake.write_table(ingest.bronze_upsert(target, latest), "bronze", "raw_entities")
    runs = read_landed(spark, root, "ingest_runs")
    refs = ingest.listing_flatten(read_landed(spark, root, "listing_pages"))
    lake.write_table(ingest.ingest_failure_gate(refs, ingest.accepted_fetches(validated), runs), "bronze", "ingest_gate")
    if fail_on_gate:
        verdicts = lake.read_table("bronze", "ingest_gate")
        failed, first = blocking_failures(verdicts, runs).agg(F.count("*"), F.min("run_id")).first()
        if failed:
            raise IngestFailed(f"{failed} runs failed the ingestion gate, first run {first}; table ingest_gate lists them all")
    return lake.read_table("bronze", "raw_entities")


def ingest_catalogue_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingestion into a fresh lake; returns the new raw table."""
    return run_ingest(spark, root, Lake(spark, fresh_root(spark)))


# ---- DuckDB statements of the same results, used by the tests -------------

_OBJ = "(json_type(jb) = 'OBJECT')"
_MISSING = (
    f"CASE WHEN {_OBJ} THEN list_sort(list_filter("
    "['attributes', 'fields', 'id', 'levels', 'name', 'types'], lambda k: NOT list_contains(json_keys(jb), k))) END"
)
_BODY_ID = (
    "CASE WHEN json_type(jb) <> 'OBJECT' THEN NULL "
    "WHEN json_type(jb, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(jb, '$.id') AS BIGINT) "
    "WHEN json_type(jb, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$.id'), '[0-9]+') "
    "THEN TRY_CAST(json_extract_string(jb, '$.id') AS BIGINT) END"
)
_VALIDATED = f"""
f AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb
    FROM (SELECT DISTINCT ON (fetch_id) * FROM detail_fetches ORDER BY fetch_id)
),
v AS (
    SELECT *,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
             WHEN body IS NULL OR NOT coalesce({_OBJ}, false) THEN 'not_json_object'
             WHEN len({_MISSING}) > 0 THEN 'missing_keys'
             WHEN ({_BODY_ID}) IS NULL THEN 'bad_id' END AS reason,
        {_BODY_ID} AS payload_id
    FROM f
),
acc AS (SELECT * FROM v WHERE reason IS NULL)"""
_REFS = """
lp AS (
    SELECT run_id, page_no, body FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY landed_at DESC, landing_id DESC) AS rn
        FROM listing_pages WHERE page_no >= 0) WHERE rn = 1
),
pg AS (
    SELECT run_id, page_no, body,
        coalesce(json_array_length(body, '$.content'), 0) = 0 AS empty,
        page_no >= coalesce(TRY_CAST(json_extract_string(body, '$.pageable.totalPages') AS INTEGER), 1) - 1 AS last,
        row_number() OVER (PARTITION BY run_id ORDER BY page_no) - 1 AS expected
    FROM lp
),
stops AS (
    SELECT run_id, least(
        min(page_no) FILTER (WHERE empty),
        min(page_no + 1) FILTER (WHERE last),
        min(expected) FILTER (WHERE expected <> page_no)) AS stop
    FROM pg GROUP BY run_id
),
refs AS (
    SELECT pg.run_id, pg.page_no, CAST(e.key AS INTEGER) AS item_pos,
        CASE WHEN json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) END AS id,
        json_extract_string(e.value, '$.name') AS name,
        json_extract_string(e.value, '$.href') AS href
    FROM pg JOIN stops s ON s.run_id = pg.run_id, json_each(pg.body, '$.content') AS e
    WHERE s.stop IS NULL OR pg.page_no < s.stop
)"""

LISTING_FLATTEN_SQL = f"WITH {_REFS}\nSELECT * FROM refs"
PAYLOAD_REQUIRED_KEYS_SQL = f"""WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb
    FROM (SELECT DISTINCT ON (fetch_id) * FROM detail_fetches ORDER BY fetch_id)
)
SELECT fetch_id, entity_id, http_status, {_MISSING} AS missing_keys,
       coalesce(http_status = 200 AND len({_MISSING}) = 0, false) AS ok
FROM f"""
FETCH_REJECTIONS_SQL = f"WITH {_VALIDATED}\nSELECT fetch_id, run_id, entity_id, reason, body FROM v WHERE reason IS NOT NULL"
BRONZE_ENVELOPE_SQL = f"""WITH {_VALIDATED}
SELECT fetch_id, payload_id AS entity_id, body AS raw_json, TIMESTAMP '2025-04-01 00:00:00' AS ingested_at FROM acc"""
BRONZE_UPSERT_SQL = f"""WITH {_VALIDATED},
latest AS (
    SELECT payload_id AS entity_id, arg_max(body, (fetched_at, fetch_id)) AS raw_json, max(fetched_at) AS ingested_at
    FROM acc GROUP BY payload_id
)
SELECT entity_id, raw_json, ingested_at FROM latest
UNION ALL
SELECT entity_id, raw_json, ingested_at FROM raw_entities WHERE entity_id NOT IN (SELECT entity_id FROM latest)"""
INGEST_FAILURE_GATE_SQL = f"""WITH {_VALIDATED},{_REFS},
per_run AS (
    SELECT r.run_id, count(*) AS total,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.run_id = r.run_id AND a.entity_id = r.id)) AS failures
    FROM refs r GROUP BY r.run_id
)
SELECT i.run_id, coalesce(total, 0) AS total, coalesce(failures, 0) AS failures,
       CASE WHEN coalesce(total, 0) > 0 THEN failures / total ELSE 0.0 END AS ratio,
       coalesce(total, 0) > 0 AND coalesce(failures, 0) * 20 <= coalesce(total, 0) AS passed
FROM ingest_runs i LEFT JOIN per_run USING (run_id)"""
