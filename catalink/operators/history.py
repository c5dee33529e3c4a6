"""What happened to entities between states of the raw table: the history of their
attributes, the facts a refresh changed, and how listings and the raw table fit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.json import payload
from catalink.operators.normalize import dim_entity
from catalink.schema import FAMILIES
from catalink.sources.landed import dealt

FACTS = "array<struct<field:string,value:string>>"
ATTRIBUTES = ("name", "flag", "release_date", "image_url")


def entity_states(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """(entity_id, at, state): each entity's attributes at each time one of its payloads was
    taken. A fetch beats the raw row of the same time, and a later fetch id an earlier one."""
    payloads = raw.select("entity_id", F.col("ingested_at").alias("at"), F.lit(None).cast("long").alias("fetch_id"), "raw_json").unionByName(
        accepted.select(F.col("key").alias("entity_id"), F.col("fetched_at").alias("at"), "fetch_id", F.col("body").alias("raw_json"))
    )
    read = payloads.select("entity_id", "at", "fetch_id", payload(F.col("raw_json")).alias("rec")).select("entity_id", "at", "fetch_id", "rec.*")
    named = dim_entity(read, "at", "fetch_id", entity_id=F.col("entity_id"))
    states = named.select("entity_id", "at", "fetch_id", F.struct(*ATTRIBUTES).alias("state"))
    return states.groupBy("entity_id", "at").agg(F.max_by("state", F.coalesce("fetch_id", F.lit(-1))).alias("state"))


def _changes(states: DataFrame, *group: str) -> DataFrame:
    """The states that differ from the one before them in their group."""
    before = F.lag(F.struct("state")).over(Window.partitionBy(*group).orderBy("at"))
    marked = states.withColumn("_before", before)
    return marked.where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state"))).drop("_before")


def entity_history(states: DataFrame) -> DataFrame:
    """(entity_id, version, attributes, valid_from, valid_to): neighbouring equal states as one version.

    Equal neighbours are first merged day by day, so an entity fetched all the time reaches the
    task that numbers its versions with its changes only.
    """
    daily = _changes(states.withColumn("_day", F.to_date("at")), "entity_id", "_day")
    versions = _changes(daily.drop("_day"), "entity_id")
    in_time = Window.partitionBy("entity_id").orderBy("at")
    return versions.select(
        "entity_id",
        F.row_number().over(in_time).cast("long").alias("version"),
        "state.*",
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
    )


def payload_facts(rec: Column) -> Column:
    """What a parsed payload states, as an array of (field, value); nothing for NULL values."""

    def fact(field: str, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"))

    single = {"name": rec["name"], "release_date": rec["releaseDate"], "flag": rec["xAntibody"], "image_url": F.get(rec["images"], F.lit(0))["href"]}
    several = {f.name: rec[f.array_col][f.fields[1][0]] for f in FAMILIES.values()} | {"next": rec["nextEvolutions"]["id"]}
    def facts(field: str, values: Column) -> Column:
        return F.coalesce(F.transform(values, lambda v: fact(field, v)), F.array().cast(FACTS))

    lists = [facts(field, values) for field, values in several.items()]
    return F.filter(F.concat(F.array(*[fact(k, v) for k, v in single.items()]), *lists), lambda x: x["value"].isNotNull())


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(entity_id, field, value, change): facts that only one of two raw tables states.

    Both payloads of an entity meet in one row, so the facts themselves are never shuffled;
    entities whose payload is the same text are left out before anything is parsed.
    """
    before = old.select("entity_id", F.col("raw_json").alias("before"))
    after = new.select("entity_id", F.col("raw_json").alias("after"))
    touched = dealt(before, "entity_id").join(dealt(after, "entity_id"), "entity_id", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    none = F.array().cast(FACTS)
    facts = touched.select("entity_id", *(F.coalesce(payload_facts(payload(F.col(c))), none).alias(c) for c in ("before", "after")))

    def only(one: str, other: str, change: str) -> Column:
        return F.transform(F.array_except(one, other), lambda x: F.struct(x["field"].alias("field"), x["value"].alias("value"), F.lit(change).alias("change")))

    either = F.concat(only("after", "before", "added"), only("before", "after", "removed"))
    return facts.select("entity_id", F.inline(either))


def catalogue_reconciliation(refs: DataFrame, runs: DataFrame, accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """(entity_id, status, last_run_id, ingested_at) of entities whose listing and raw row do not fit.

    'missing': listed without a raw row; 'outdated': the last run that lists it brought no
    accepted payload, and its raw row is older than that run; 'delisted': in the raw table, but
    listed by no run.
    """
    listed = (
        refs.where(F.col("id").isNotNull())
        .join(runs.select("run_id", "started_at"), "run_id")
        .groupBy(F.col("id").alias("entity_id"))
        .agg(F.max(F.struct("started_at", "run_id")).alias("last"))
        .select("entity_id", F.col("last.run_id").alias("last_run_id"), F.col("last.started_at").alias("last_start"))
    )
    brought = accepted.select(F.col("key").alias("entity_id"), F.col("run_id").alias("last_run_id"), F.lit(True).alias("brought")).distinct()
    both = listed.join(brought, ["entity_id", "last_run_id"], "left").join(raw.select("entity_id", "ingested_at"), "entity_id", "full")
    late = F.col("brought").isNull() & (F.col("ingested_at") < F.col("last_start"))
    status = (
        F.when(F.col("ingested_at").isNull(), "missing").when(F.col("last_run_id").isNull(), "delisted").when(late, "outdated")
    )
    return both.select("entity_id", status.alias("status"), "last_run_id", "ingested_at").where("status is not null")
