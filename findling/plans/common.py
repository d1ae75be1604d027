"""What the jobs share: their registry, their usual inputs and the way they report stored records."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from findling.functions.vectors import checksum
from findling.operators.prepare import prepare
from findling.operators.records import filter_valid_records
from findling.operators.search import filter_valid_queries
from findling.runtime import ship_package, repartition_if_small
from findling.sources.index import IndexSpec, VectorIndex
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}
UPSERT_COLUMNS = ("id", "embedding", "metadata", "publication", "seq")


def job(function: Job) -> Job:
    """Offer a function on the command line, and make sure the workers can import this package when it runs."""

    @functools.wraps(function)
    def run(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        ship_package(spark)
        return function(spark, data_dir, **options)

    JOBS[function.__name__] = run
    return run


def read_prepared_articles(
    spark: SparkSession, data_dir: str, table: str = "articles"
) -> DataFrame:
    """An export with positional ids and metadata."""
    return prepare(read_table(spark, data_dir, table))


def read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped index without its damaged vectors."""
    return filter_valid_records(read_table(spark, data_dir, "vector_records"))


def read_records_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`sound_records` for a job that writes them, which costs several times as much as reading them."""
    return repartition_if_small(read_valid_records(spark, data_dir), "id")


def read_records_for_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`sound_records` for a job that passes over them several times."""
    return repartition_if_small(read_valid_records(spark, data_dir), "id", reused=True)


def get_or_create_index(workspace: Workspace, data_dir: str) -> VectorIndex:
    """The workspace's index, which is first filled from the dump if it does not exist yet."""
    index = workspace.index()
    if not index.exists():
        index.rebuild(read_records_for_write(workspace.spark, data_dir), IndexSpec())
    return index


def read_valid_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending upserts that have an id and a valid vector."""
    return filter_valid_records(read_table(spark, data_dir, "vector_upserts"))


def read_valid_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector queries that can be scored."""
    return filter_valid_queries(read_table(spark, data_dir, "vector_queries"))


def listing(records: DataFrame) -> DataFrame:
    """Records with their ``title`` at hand and a ``checksum`` in place of each vector."""
    return records.select("*", "metadata.title", checksum().alias("checksum")).drop(
        "embedding"
    )
