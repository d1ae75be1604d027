"""Read and write Parquet directories bucketed by a key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from findling.runtime import task_count


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the bucket count for ``n_rows`` rows: one bucket per task, capped at Spark's bucket limit."""
    return min(
        task_count(spark, n_rows),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new Parquet directory with one file per bucket."""
    with _temporary_table(df.sparkSession) as table_name:
        df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed`. The key and bucket count must match the write."""
    with _temporary_table(spark) as table_name:
        layout = f"USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {layout} LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


@contextlib.contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"findling_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
