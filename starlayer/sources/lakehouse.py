"""Layer tables (bronze, silver, gold) stored as Parquet tables in the catalog.

Each layer is a catalog database whose location is ``<root>/<layer>``; tables
are managed tables inside it, and a layer's stream checkpoints live in the
same folder, so dropping the layer discards its tables and checkpoints
together.  ``namespace`` prefixes database names so independent runs can share
one catalog.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.session import new_run_folder, run_tag


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> Lakehouse:
        """A lakehouse in a fresh folder under the session's shared folder,
        with databases namespaced to this run."""
        root = new_run_folder(spark, job)
        return cls(spark, root, namespace=f"{run_tag(root)}_")

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def folder(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def checkpoint(self, layer: str, name: str) -> str:
        """Checkpoint folder of a stream writing into ``layer``."""
        return f"{self.folder(layer)}/_checkpoints/{name}"

    def create_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.folder(layer)}'")

    def write(self, layer: str, table: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Store ``df`` as ``layer.table`` (replaced by default) and return the stored table."""
        self.create_layer(layer)
        df.write.mode(mode).format("parquet").saveAsTable(self.table(layer, table))
        return self.read(layer, table)

    def write_all(self, layer: str, frames: dict[str, DataFrame], parallel: int = 4) -> None:
        """Store several independent tables of one layer, ``parallel`` Spark jobs at a
        time, so small tables do not leave the cluster idle while they commit."""
        self.create_layer(layer)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(self.write, layer, name, df) for name, df in frames.items()]
            for future in futures:
                future.result()

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database(layer))

    def tables(self, layer: str) -> list[str]:
        if not self.spark.catalog.databaseExists(self.database(layer)):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(self.database(layer)))

    def inventory(self, layer: str) -> DataFrame:
        """One row per table of the layer: ``table_name`` and ``row_count``.  One job;
        Parquet answers counts from its footers."""
        names = self.tables(layer)
        if not names:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        counts = [
            self.read(layer, t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in names
        ]
        return reduce(DataFrame.unionByName, counts)

    def drop_layer(self, layer: str) -> None:
        """Drop the layer's database with all its tables; its folder, checkpoints
        included, goes with it."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")
