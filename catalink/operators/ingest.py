"""Landing to raw: flatten listings, validate detail fetches, wrap, upsert, gate.

The crawler lands every listing page and every detail response; these
operators decide, in bulk, what it would have kept, and merge the accepted
payloads into the raw keyed table. Per-key choices are aggregates (partial,
then final), never windows, so a key fetched all month long - the watcher's
entity - is combined on the map side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.json import body_id, missing_keys, payload
from catalink.schema import ID_ONLY, LISTING_SCHEMA, REQUIRED_KEYS
from catalink.sources.landed import dealt


def listing_flatten(pages: DataFrame) -> DataFrame:
    """(run_id, page_no, item_pos, id, name, href) for each page the crawler kept.

    Per run, pages are read from 0; a page landed twice counts once (latest
    landed_at). The crawler stops before a missing page number or an empty
    page, and after the first page p with p >= totalPages - 1 (absent total
    counts as 1). The stop page per run is found with aggregates and an
    anti join: the first gap is the least page whose successor is absent.
    """
    latest = (
        pages.where(F.col("page_no") >= 0)
        .groupBy("run_id", "page_no")
        .agg(F.max_by("body", F.struct("landed_at", "landing_id")).alias("body"))
        .select("run_id", "page_no", F.from_json("body", LISTING_SCHEMA).alias("p"))
    )
    flagged = latest.select(
        "run_id",
        "page_no",
        F.col("p.content").alias("content"),
        (F.coalesce(F.size("p.content"), F.lit(0)) <= 0).alias("empty"),
        (F.col("page_no") >= F.coalesce("p.pageable.totalPages", F.lit(1)) - 1).alias("last"),
    )
    present = flagged.select("run_id", "page_no")
    gaps = (
        present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
        .join(present, ["run_id", "page_no"], "left_anti")
        .unionByName(
            present.select("run_id").distinct().join(present.where(F.col("page_no") == 0), "run_id", "left_anti").select(
                "run_id", F.lit(0).alias("page_no")
            )
        )
        .groupBy("run_id")
        .agg(F.min("page_no").alias("gap"))
    )
    stops = flagged.groupBy("run_id").agg(
        F.min(F.when(F.col("empty"), F.col("page_no"))).alias("first_empty"),
        F.min(F.when(F.col("last"), F.col("page_no") + 1)).alias("after_last"),
    )
    limits = stops.join(gaps, "run_id", "left").select(
        "run_id", F.least("first_empty", "after_last", "gap").alias("stop")
    )
    # Limits are one row per run: sent to the pages, or a run's whole listing would meet in one task.
    kept = flagged.join(F.broadcast(limits), "run_id").where(F.col("stop").isNull() | (F.col("page_no") < F.col("stop")))
    return kept.select("run_id", "page_no", F.posexplode("content").alias("item_pos", "item")).select(
        "run_id",
        "page_no",
        F.col("item_pos").cast("int"),
        F.col("item.id").alias("id"),
        F.col("item.name").alias("name"),
        F.col("item.href").alias("href"),
    )


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id: repeated landings of a fetch are identical copies."""
    return dealt(fetches, "fetch_id").dropDuplicates(["fetch_id"])


def payload_required_keys(fetches: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """(fetch_id, entity_id, http_status, missing_keys, ok) per distinct fetch.

    Copies are dropped after the check, so no body is shuffled.
    """
    checked = fetches.select("fetch_id", "entity_id", "http_status", missing_keys(F.col("body"), keys).alias("missing_keys"))
    ok = (F.col("http_status") == 200) & F.coalesce(F.size("missing_keys") == 0, F.lit(False))
    return checked.dropDuplicates(["fetch_id"]).select("*", ok.alias("ok"))


def rejection_reason(status: Column, body: Column, keys: Sequence[str] = REQUIRED_KEYS, found_id: Column | None = None) -> Column:
    """The first failing check of a landed fetch, NULL when it is accepted. ``found_id`` is the
    body's id where it is already known."""
    inner_id = body_id(body) if found_id is None else found_id

    def of_body(miss: Column) -> Column:
        return (
            F.when(miss.isNull(), F.lit("not_json_object"))
            .when(F.size(miss) > 0, F.lit("missing_keys"))
            .when(inner_id.isNull(), F.lit("bad_id"))
        )

    # As the argument of a function the missing keys are looked for once, not once for each check.
    checked = F.get(F.transform(F.array(missing_keys(body, keys)), of_body), F.lit(0))
    return F.when(status.isNull() | (status != 200), F.lit("http_status")).otherwise(checked)


def judged_fetches(fetches: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Every landed row with ``reason`` (NULL when accepted) and ``payload_id``; no row is shuffled."""
    read = fetches.select("*", body_id(F.col("body")).alias("payload_id"))
    reason = rejection_reason(F.col("http_status"), F.col("body"), keys, F.col("payload_id"))
    return read.select(*fetches.columns, reason.alias("reason"), "payload_id")


def validate_fetches(fetches: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Distinct fetches with ``reason`` (NULL when accepted) and ``payload_id``."""
    return judged_fetches(distinct_fetches(fetches), keys)


def refuse_text_ids(validated: DataFrame) -> DataFrame:
    """``validated`` with accepted payloads refused whose id is given as text.

    Normalisation reads such an id as NULL and stops; refused, they leave the entity's earlier
    payload in place.
    """
    unread = F.col("reason").isNull() & payload(F.col("body"), ID_ONLY)["id"].isNull()
    return validated.withColumn("reason", F.when(unread, "bad_id").otherwise(F.col("reason")))


def fetch_rejections(validated: DataFrame) -> DataFrame:
    """The quarantine: refused fetches, each once, with their first failing reason and body."""
    refused = validated.where(F.col("reason").isNotNull()).select("fetch_id", "run_id", "entity_id", "reason", "body")
    return refused.dropDuplicates(["fetch_id"])


def accepted_fetches(validated: DataFrame) -> DataFrame:
    """Accepted fetches keyed by the id inside their body; of judged landings also the copies."""
    return validated.where(F.col("reason").isNull()).select(
        "fetch_id", "run_id", "entity_id", F.col("payload_id").alias("key"), "body", "fetched_at", "landed_at"
    )


def bronze_envelope(accepted: DataFrame, batch_ts) -> DataFrame:
    """(fetch_id, entity_id, raw_json, ingested_at): payload id, body unchanged, one batch time."""
    ts = batch_ts if isinstance(batch_ts, Column) else F.lit(batch_ts).cast("timestamp")
    return accepted.select(
        "fetch_id", F.col("key").alias("entity_id"), F.col("body").alias("raw_json"), ts.alias("ingested_at")
    )


def latest_per_key(accepted: DataFrame, *group: str) -> DataFrame:
    """(group, entity_id, raw_json, fetched_at, fetch_id): the latest fetch per key, in each group,
    by (fetched_at, fetch_id).

    The choice reads no bodies and combines hot keys map-side; the chosen fetches then get their
    bodies by their own ids. Repeated landings count once.
    """
    by = [*group, "key"]
    latest = accepted.groupBy(*by).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("w")).select(*by, "w.*")
    # Dealt by all columns of the join, or Spark would deal the bodies to fewer parts.
    each = [*by, "fetch_id"]
    bodies = dealt(accepted.select(*each, "body"), *each)
    chosen = bodies.join(dealt(latest, *each), each).dropDuplicates(each)
    return chosen.select(*group, F.col("key").alias("entity_id"), F.col("body").alias("raw_json"), "fetched_at", "fetch_id")


def upsert_batch(accepted: DataFrame, *group: str) -> DataFrame:
    """Accepted fetches reduced to the raw table's shape: the latest per key (in each group),
    stamped with its own fetched_at."""
    return latest_per_key(accepted, *group).select(*group, "entity_id", "raw_json", F.col("fetched_at").alias("ingested_at"))


def bronze_upsert(target: DataFrame, batch: DataFrame, key: str = "entity_id") -> DataFrame:
    """Replace matched keys, insert new ones, never delete.

    ``batch`` must already be one row per key. Untouched target rows pass
    through unchanged; an empty batch returns the target.
    """
    cols = target.columns
    # Spark deals the target's payloads to as many parts as the keys they are compared with.
    replaced = dealt(batch.select(F.col(key).alias("replaced")), "replaced")
    kept = target.join(replaced, F.col(key) == F.col("replaced"), "left_anti")
    return kept.unionByName(batch.select(*cols))


def ingest_failure_gate(refs: DataFrame, accepted: DataFrame, runs: DataFrame, max_ratio: float = 0.05) -> DataFrame:
    """(run_id, total, failures, ratio, passed) per crawl run.

    A reference fails when its run has no accepted fetch of that requested
    id. A run passes when it listed something and at most ``max_ratio`` of
    its references failed; the comparison is exact (failures <= ratio * total
    in integers for the default 1/20).
    """
    ok = accepted.where(F.col("run_id").isNotNull()).select("run_id", F.col("entity_id").alias("id")).distinct()
    marked = refs.select("run_id", "id").join(ok.withColumn("_hit", F.lit(True)), ["run_id", "id"], "left")
    per_run = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("_hit").isNull()).alias("failures")
    )
    out = runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
    ratio = F.when(F.col("total") > 0, F.col("failures") / F.col("total")).otherwise(F.lit(0.0))
    within = (F.col("failures") * 20 <= F.col("total")) if max_ratio == 0.05 else (ratio <= F.lit(max_ratio))
    return out.select("run_id", "total", "failures", ratio.cast("double").alias("ratio"), ((F.col("total") > 0) & within).alias("passed"))
