"""The root directory for a job's outputs."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from findling.defaults import INDEX_NAME
from findling.runtime import new_temp_path
from findling.sources import storage
from findling.sources.index import IndexStore, VectorIndex
from findling.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Workspace:
    """Indexes, tables and quarantined rows under one root, by default a new temporary path in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = storage.qualify_path(spark, path) if path else new_temp_path(spark)
        self.indexes = IndexStore(spark, self.folder("indexes"))

    def folder(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.path}/{name}"

    def index(self, name: str = INDEX_NAME) -> VectorIndex:
        """Return the named index, which may not exist yet."""
        return self.indexes.index(name)

    def table(self, name: str) -> VersionedTable:
        """Return the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.folder(f"tables/{name}"))

    def quarantine(self, name: str) -> VersionedTable:
        """Return the quarantine table for ``name``, which stores rejected rows with their ``reason``."""
        return VersionedTable(self.spark, self.folder(f"quarantine/{name}"))

    def store(self, name: str, df: DataFrame, **properties: Any) -> DataFrame:
        """Overwrite the named table and read it back."""
        table = self.table(name)
        table.overwrite(df, properties)
        return table.read()

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Overwrite the named quarantine table with ``rejected_df``."""
        table = self.quarantine(name)
        if n_rows := table.overwrite(rejected_df):
            log.info("quarantined %d rows in %s", n_rows, table.path)
