"""Publishing gold tables to serving: conform to the serving schema, check the
contract on the staged copy, and swap each table in whole or keep the old one.

Publishing is per table: a table that fails its contract keeps its previous
copy while the others are still published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.operators.quality import contract_check
from catalink.sinks.lake import Lake


@dataclass(frozen=True)
class Contract:
    """Primary key and NOT NULL columns a serving table must honour."""

    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()


SUMMARY_CONTRACT = Contract(key=("entity_id",), not_null=("name",))
STATS_CONTRACT = Contract(key=("label",))
CHAINS_CONTRACT = Contract()
NEIGHBORS_CONTRACT = Contract(not_null=("owner_id", "direction", "related_id", "related_name"))


class ContractViolation(RuntimeError):
    """A staged table broke its serving contract and was not swapped in."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` column by column.

    Array columns arriving as JSON text are decoded (order kept); other
    columns are cast, so a count that overflows the narrower type raises
    under ANSI mode instead of wrapping.
    """
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) and isinstance(src, T.StringType):
            c = F.from_json(c, f.dataType)
        elif src != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def check(df: DataFrame, table_name: str, contract: Contract) -> DataFrame:
    """The contract's violation counts for ``df`` (empty frame when there are no rules)."""
    if not contract.key and not contract.not_null:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, column_name string, violations bigint")
    return contract_check(df, table_name, contract.key, contract.not_null)


def stage_and_check(lake: Lake, df: DataFrame, name: str, contract: Contract, layer: str = "serving"):
    """Stage ``df`` whole and check it: (version, path, row_count, violations).

    The count and the check read the staged files, not a recomputation of ``df``.
    """
    version, path = lake.stage(df, layer, name)
    staged = lake.spark.read.parquet(path)
    n = staged.count()
    violations = check(staged, name, contract).agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("v")).first()["v"]
    return version, path, n, violations


def publish(lake: Lake, df: DataFrame, name: str, contract: Contract, layer: str = "serving") -> tuple[int, bool]:
    """Stage ``df`` whole, check it, swap it in when clean: (row_count, published)."""
    version, path, n, violations = stage_and_check(lake, df, name, contract, layer)
    if violations == 0:
        lake.swap_in(layer, name, version, path)
        return n, True
    return n, False


def publish_many(lake: Lake, tables: dict, layer: str = "serving") -> list[tuple[str, int, bool]]:
    """Stage and check every (df, contract) in ``tables``, then swap in the clean
    ones together; a dirty table keeps its previous copy."""
    results, clean = [], []
    for name, (df, contract) in tables.items():
        version, path, n, violations = stage_and_check(lake, df, name, contract, layer)
        results.append((name, n, violations == 0))
        if violations == 0:
            clean.append((layer, name, version, path))
    if clean:
        lake.swap_in_many(clean)
    return results


def publish_or_raise(lake: Lake, df: DataFrame, name: str, contract: Contract, layer: str = "serving") -> DataFrame:
    """Publish one table and read it back; raise ``ContractViolation`` and keep the old copy when dirty."""
    _, ok = publish(lake, df, name, contract, layer)
    if not ok:
        raise ContractViolation(f"{layer}.{name} broke its contract; the previous copy stays in place")
    return lake.read_table(layer, name)
