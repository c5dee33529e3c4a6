"""Data-quality checks: the parse gate, the reciprocity report, serving
contracts and the catalogue-wide quality report.

Each check reduces to one aggregate pass; only one-row verdicts ever reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.json import is_json_object, payload, schema_drift
from catalink.operators.normalize import prior_pairs
from catalink.schema import PAYLOAD_SCHEMA


class GateFailed(RuntimeError):
    """A data gate rejected its input; nothing downstream should be written."""


def _unparsed(text: Column) -> Column:
    """Whether a payload has no readable id or is not one whole JSON object."""
    return payload(text)["id"].isNull() | ~is_json_object(text)


def unparsed_rows(raw: DataFrame, json_col: str = "raw_json") -> int:
    """How many payloads must stop normalisation."""
    return raw.agg(F.count_if(_unparsed(F.col(json_col)))).first()[0]


def parse_gate(raw: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA, json_col: str = "raw_json") -> DataFrame:
    """(total, unparsed, corrupt, passed, strict_passed) over the raw table.

    ``unparsed`` rows have a NULL parsed id and must stop normalisation.
    ``corrupt`` rows lost some present value to the typed parse, or are not
    JSON objects at all; strict mode also gates on them.
    """
    text = F.col(json_col)
    typed = payload(text, schema)
    flags = raw.select(
        _unparsed(text).alias("unparsed"),
        schema_drift(text, typed, schema).alias("corrupt"),
    )
    agg = flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("unparsed").alias("unparsed"),
        F.count_if("corrupt").alias("corrupt"),
    )
    return agg.select(
        "total",
        "unparsed",
        "corrupt",
        (F.col("unparsed") == 0).alias("passed"),
        ((F.col("unparsed") == 0) & (F.col("corrupt") == 0)).alias("strict_passed"),
    )


def require_gate(verdict_row, strict: bool = False) -> None:
    """Raise ``GateFailed`` unless a collected ``parse_gate`` row passed."""
    ok = verdict_row["strict_passed"] if strict else verdict_row["passed"]
    if not ok:
        raise GateFailed(
            f"parse gate failed: {verdict_row['unparsed']} unparsed ids, "
            f"{verdict_row['corrupt']} corrupt rows of {verdict_row['total']}"
        )


def edge_reciprocity(edges: DataFrame, parsed: DataFrame) -> DataFrame:
    """Forward edges whose target does not list the source as a predecessor.

    A left-anti join on the (src_id, dst_id) pair: unknown and NULL targets
    never match, so they are always reported; repeated edges repeat.
    """
    prior = prior_pairs(parsed).where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull()).distinct()
    return edges.join(prior, ["src_id", "dst_id"], "left_anti").select("src_id", "dst_id", "dst_name")


def contract_check(df: DataFrame, table_name: str, key: Sequence[str] = (), not_null: Sequence[str] = ()) -> DataFrame:
    """(table_name, rule, column_name, violations), one row per declared rule.

    primary_key: rows whose key is NULL or shared with another row.
    not_null: rows holding NULL in the column. Every rule gets a row, 0 when clean.
    """
    frames = []
    if key:
        counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        bad = counted.where((F.col("_n") > 1) | null_key)
        frames.append(
            bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table_name).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(",".join(key)).alias("column_name"),
                "violations",
            )
        )
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("long").alias("v")) for c in not_null])).alias("s")
        )
        frames.append(
            stacked.select(
                F.lit(table_name).alias("table_name"),
                F.lit("not_null").alias("rule"),
                F.col("s.c").alias("column_name"),
                F.col("s.v").alias("violations"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def untagged_count(summary: DataFrame, family_col: str = "levels") -> DataFrame:
    """Number of summary rows whose ``family_col`` label set is empty."""
    return summary.agg(F.count_if(F.size(family_col) == 0).cast("long").alias("n"))
