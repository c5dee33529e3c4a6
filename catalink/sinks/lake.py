"""Layered tables on plain Parquet with whole-table swaps.

Every write of a table lands in a fresh, never-reused version folder
``<root>/<layer>/<name>/_v=<version>``. Only when that write has completed is
the table re-pointed at it: the session catalog entry ``<layer>.<name>`` is
replaced (a metadata-only change) and a row is appended to the lake's
manifest, which readers in other sessions resolve. A failed or refused write
therefore never disturbs the version readers see, and no reader ever sees a
half-written table. Old versions are left in place for the retention policy
of the storage; this module deletes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold", "serving")
MANIFEST = "_manifest"
MANIFEST_ROW = "layer string, name string, version string, path string, published_at timestamp"


def default_root(spark: SparkSession) -> str:
    """The lake root: ``catalink.lake.root`` when set, else a folder in the session's warehouse."""
    root = spark.conf.get("catalink.lake.root", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/catalink"


def fresh_root(spark: SparkSession) -> str:
    """A new, unused lake root under ``default_root`` for one self-contained run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{default_root(spark)}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows where no such folder exists. Other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _new_version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Lake:
    """Tables by (layer, name) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._swapped: dict[tuple[str, str], str] = {}

    # ---- layers --------------------------------------------------------
    def ensure_layers(self, layers=LAYERS) -> None:
        """Create each layer's database if absent (idempotent)."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def version_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/_v={version}"

    # ---- writes --------------------------------------------------------
    def stage(self, df: DataFrame, layer: str, name: str, num_files: int | None = None) -> tuple[str, str]:
        """Write ``df`` whole into a new version folder; returns (version, path). Not yet visible."""
        version = _new_version()
        path = self.version_path(layer, name, version)
        out = df.repartition(num_files) if num_files else df
        out.write.mode("errorifexists").parquet(path)
        return version, path

    def swap_in(self, layer: str, name: str, version: str, path: str) -> None:
        """Point ``<layer>.<name>`` at a completed version folder."""
        self.swap_in_many([(layer, name, version, path)])

    def swap_in_many(self, staged: list[tuple[str, str, str, str]]) -> None:
        """Point several tables at completed version folders with one manifest append.

        The manifest rows of one append become visible together, so readers
        resolving through the manifest see all of these tables switch at once.
        """
        now = _dt.datetime.now(_dt.timezone.utc)
        for layer, name, _, path in staged:
            self.ensure_layers([layer])
            self._register(layer, name, path)
        rows = [(layer, name, version, path, now) for layer, name, version, path in staged]
        entry = self.spark.createDataFrame(rows, MANIFEST_ROW)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")
        for layer, name, _, path in staged:
            self._swapped[(layer, name)] = path

    def _refuse_foreign(self, layer: str, name: str) -> None:
        """Raise unless a catalog entry is one over a version folder."""
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").collect()
        known = {r["col_name"]: r["data_type"] for r in about}
        if known.get("Type") != "EXTERNAL" or "/_v=" not in (known.get("Location") or ""):
            raise ValueError(f"{layer}.{name} is not a table of this lake; it is left as it is")

    def _drop_entry(self, layer: str, name: str) -> None:
        """Forget a catalog entry over a version folder; its files stay."""
        self._refuse_foreign(layer, name)
        self.spark.sql(f"DROP TABLE `{layer}`.`{name}`")

    def _register(self, layer: str, name: str, path: str) -> None:
        """Name a version folder in the catalog. The entry before keeps its name until the new
        one exists, and can be found as ``<name>__before`` if the switch breaks off."""
        exists = self.spark.catalog.tableExists
        if exists(f"{layer}.{name}"):
            self._refuse_foreign(layer, name)
        for spare in (f"{name}__next", f"{name}__before"):
            if exists(f"{layer}.{spare}"):
                self._drop_entry(layer, spare)
        if not exists(f"{layer}.{name}"):
            self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
            return
        self.spark.catalog.createTable(f"{layer}.{name}__next", path=path, source="parquet")
        self.spark.sql(f"ALTER TABLE `{layer}`.`{name}` RENAME TO `{layer}`.`{name}__before`")
        self.spark.sql(f"ALTER TABLE `{layer}`.`{name}__next` RENAME TO `{layer}`.`{name}`")
        self._drop_entry(layer, f"{name}__before")

    def write_table(self, df: DataFrame, layer: str, name: str, num_files: int | None = None) -> str:
        """Fully replace ``<layer>.<name>`` with ``df``; returns the new version."""
        version, path = self.stage(df, layer, name, num_files)
        self.swap_in(layer, name, version, path)
        return version

    def write_tables(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Fully replace several tables of one layer: stage every one, then swap all in."""
        staged = []
        for name, df in tables.items():
            version, path = self.stage(df, layer, name)
            staged.append((layer, name, version, path))
        self.swap_in_many(staged)

    # ---- reads ---------------------------------------------------------
    def current_path(self, layer: str, name: str) -> str | None:
        """The folder of the table's current version, or None.

        Versions swapped in through this object are known without a lookup;
        others are resolved from the manifest.
        """
        if (layer, name) in self._swapped:
            return self._swapped[(layer, name)]
        manifest = read_if_there(self.spark, f"{self.root}/{MANIFEST}", MANIFEST_ROW)
        latest = (
            manifest.where((F.col("layer") == layer) & (F.col("name") == name))
            .orderBy(F.desc("published_at"), F.desc("version"))
            .select("path")
            .limit(1)
            .collect()
        )
        return latest[0]["path"] if latest else None

    def row_counts(self, layer: str, names) -> DataFrame:
        """(table_name, row_count) of the current versions, counted in one job."""
        parts = [self.read_table(layer, n).select(F.lit(n).alias("table_name")) for n in names]
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p)
        counted = stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        names_df = self.spark.createDataFrame([(n,) for n in names], "table_name string")
        return names_df.join(counted, "table_name", "left").select(
            "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
        )

    def read_by_name(self, layer: str, name: str) -> DataFrame:
        """The table registered as ``<layer>.<name>`` in the session catalog."""
        return self.spark.table(f"`{layer}`.`{name}`")

    def read_table(self, layer: str, name: str) -> DataFrame:
        """The table's current version through this lake's manifest."""
        path = self.current_path(layer, name)
        if path is None:
            raise LookupError(f"no table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)
