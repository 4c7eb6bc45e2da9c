"""Layered table storage under one root: ``<root>/<layer>/<table>``.

Published tables are written as versions (``<root>/<layer>/<table>/v<n>``) and a small
version log records each commit; readers take the latest committed version. Spark cannot
overwrite a table it reads in the same plan, and a half-written overwrite would expose
partial data, so a refresh writes a new version and switches readers only after it
succeeded. The previous version stays readable, which is what change capture diffs.
Each version is also registered in the session catalog with its comment and properties.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeweave.sources.layout import along_curve
from lakeweave.sources.raw import path_exists


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, database_prefix: str = "lakeweave"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix
        self._written: dict[tuple[str, str], str] = {}

    # plain folders (append-only bronze tables, checkpoints, audit log)
    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def _versions(self) -> str:
        return f"{self.root}/_versions"

    def versions(self, layer: str, table: str, last: int = 2) -> list[str]:
        """The ``last`` committed version paths of a table, oldest first."""
        if not path_exists(self.spark, self._versions):
            return []
        log = self.spark.read.parquet(self._versions)
        rows = (
            log.filter((F.col("layer") == layer) & (F.col("table") == table))
            .orderBy(F.col("version").desc())
            .limit(last)
            .collect()
        )
        return [r["path"] for r in reversed(rows)]

    def path(self, layer: str, table: str) -> str:
        if (layer, table) in self._written:
            return self._written[(layer, table)]
        versions = self.versions(layer, table)
        if not versions:
            raise FileNotFoundError(f"table {layer}.{table} has no committed version")
        return versions[-1]

    def written_at(self, layer: str, table: str) -> datetime | None:
        """When the latest version of a table was begun."""
        versions = self.versions(layer, table, last=1)
        return datetime.fromtimestamp(int(versions[-1].rpartition("/v")[2]) / 1_000_000) if versions else None

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.versions(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def previous(self, layer: str, table: str) -> DataFrame | None:
        versions = self.versions(layer, table)
        return self.spark.read.parquet(versions[-2]) if len(versions) > 1 else None

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        comment: str | None = None,
        properties: dict | None = None,
        cluster_by: list[str] | None = None,
        like: DataFrame | None = None,
    ) -> int:
        """Store ``df`` as the table's next version; returns the rows written. ``cluster_by``
        and ``like`` lay it out, see ``along_curve``."""
        out = along_curve(df, cluster_by, like) if cluster_by else df
        version = time.time_ns() // 1000
        path = f"{self.root}/{layer}/{table}/v{version}"
        obs = Observation()
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(layer, table, version, path)], "layer string, table string, version long, path string").write.mode(
            "append"
        ).parquet(self._versions)
        self._written[(layer, table)] = path
        self.register(layer, table, path, comment, properties, schema=df.schema)
        return int(obs.get.get("rows", 0))

    def discard(self, layer: str, table: str) -> None:
        """Delete the version of a table that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop((layer, table)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def register(
        self, layer: str, table: str, path: str, comment: str | None, properties: dict | None, schema=None
    ) -> None:
        """Register a version in the session catalog; with ``schema`` given, no files are
        read to infer it."""
        database = f"{self.database_prefix}_{layer}"
        name = f"{database}.{table}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog/{database}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=comment)
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")

    def properties(self, layer: str, table: str) -> dict:
        name = f"{self.database_prefix}_{layer}.{table}"
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        return {r["key"]: r["value"] for r in rows}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, unioned into (table_name, row_count)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
