"""Staging layer for prepared articles, between the source files and the encoder."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from findling.defaults import MISSING_TEXT
from findling.functions.literals import decode_metadata, encode_metadata
from findling.operators.prepare import with_metadata
from findling.runtime import materialize
from findling.sources import storage
from findling.sources.csv_files import CsvFiles, cell, cells_by_column_name

STAGED_COLUMNS = ("id", "metadata")

# Quotes are escaped by doubling, and an explicit line separator stops Spark from normalizing newlines inside cells.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport:
    """CSV files with headers in a fixed ``folder``, for tools that cannot read Parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = f"{path}/current"

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the export with ``df`` and return the row count.

        Rows are written to a temporary directory and then moved, so a failed write leaves the previous export intact.
        The previous export is archived under ``earlier``; ``folder`` is briefly absent between the two moves.
        """
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        observation = Observation()
        output = df.observe(observation, expr("count(*) AS n_rows"))
        output.write.csv(
            f"{self.path}/drafts/{run_id}",
            quoteAll=True,
            **_PRESERVE_WHITESPACE_OPTIONS,
            **_CSV_DIALECT,
        )
        if storage.exists(self.spark, self.folder):
            storage.move(self.spark, self.folder, f"{self.path}/earlier/until-{run_id}")
        storage.move(self.spark, f"{self.path}/drafts/{run_id}", self.folder)
        return observation.get["n_rows"]

    def read(self) -> DataFrame:
        """Read the latest export with all columns as strings and nulls replaced by empty strings."""
        reader = self.spark.read.options(
            multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_DIALECT
        )
        return reader.csv(self.folder).fillna("")


def stage_records(
    files: CsvFiles, order_by: str = "url", fill_value: str = MISSING_TEXT
) -> DataFrame:
    """Return every record of the valid files with its ``metadata`` and a positional ``id`` across all files.

    Schemas differ between files, so the original columns are stored in the ``source`` map.
    """
    articles = files.records(number_by=[order_by]).select(
        col("position").cast("string").alias("id"),
        order_by,
        "record_no",
        cell("title").alias("title"),
        cell("subtitle").alias("subtitle"),
        cells_by_column_name().alias("source"),
    )
    return with_metadata(articles, fill_value)


def serialize_metadata(prepared: DataFrame) -> DataFrame:
    """Serialize ``metadata`` to the dictionary literal format used in staged CSV files."""
    return prepared.withColumn("metadata", encode_metadata("metadata.title"))


def staged_rows(files: CsvFiles) -> DataFrame:
    """Read ``id`` and ``metadata`` from staged CSV files, with a ``line_key`` that orders rows by path and line."""
    records = files.records(number_by=["path"])
    return records.select(
        "path",
        col("position").alias("line_key"),
        *(cell(c).alias(c) for c in STAGED_COLUMNS),
    )


def decode_staged(staged: DataFrame) -> DataFrame:
    """Parse each row's ``metadata`` and add its ``title``, or the ``reason`` it could not be extracted."""
    return staged.withColumn("_decoded", decode_metadata("metadata")).select(
        *staged.columns, "_decoded.*"
    )


def split_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (``id``, ``line_key``, ``metadata``) and rejected rows with their ``reason``."""
    decoded = decode_staged(staged).withColumn(
        "reason", expr("IF(id IS NULL, 'missing_id', reason)")
    )
    decoded = materialize(
        decoded.withColumn("metadata", expr("IF(reason IS NULL, NULL, metadata)"))
    )
    valid_rows = decoded.filter("reason IS NULL").selectExpr(
        "id", "line_key", "struct(title) AS metadata"
    )
    return valid_rows, decoded.filter("reason IS NOT NULL").drop("title")
