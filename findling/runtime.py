"""Spark session utilities: shared storage, checkpointing, partitioning and shipping this package to workers."""

import contextlib
import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from findling.errors import FindlingError
from findling.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.findling.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK_SETTING = "spark.findling.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
MAX_SUMMARISING_TASKS = 8192

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same stages. Reuse their generated code to avoid repeated JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of each Column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("findling").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    ship_package(spark)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local(spark):
            raise FindlingError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="findling-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return storage.qualify_path(
        spark, f"{get_shared_folder(spark)}/findling-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def alongside(
    spark: SparkSession, action: Callable[..., object], *arguments: object
) -> Iterator[None]:
    """Run an independent action concurrently with the ``with`` block to improve cluster utilization.

    Exiting the block waits for the action and re-raises its exception if it failed.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a step may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    n_cores = max(2, spark.sparkContext.defaultParallelism)
    # With dynamic allocation, the current core count is a poor estimate of the cluster's eventual size.
    return (
        n_cores
        if _is_local(spark)
        else max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for work that is expensive relative to input size, such as embedding text."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that saturates the cluster with at most :func:`rows_per_task` rows per task."""
    return max(parallelism(spark), math.ceil(n_rows / rows_per_task(spark)))


def repartition_by_row_count(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Hash-partition approximately ``n_rows`` rows by a unique key into :func:`task_count` partitions."""
    # Hash the key: with the raw key, Spark might reuse an earlier shuffle and coalesce its partitions by byte size.
    return df.repartition(task_count(df.sparkSession, n_rows), xxhash64(key))


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a very large scan so that each task reads many splits, without a shuffle.

    Intended for steps where each task emits a fixed-size partial result, such as its top-k matches.
    Shuffle volume then scales with cluster size rather than table size.
    """
    return df.coalesce(max(MAX_SUMMARISING_TASKS, 4 * parallelism(df.sparkSession)))


def repartition_if_small(df: DataFrame, key: str, *, reused: bool = False) -> DataFrame:
    """Repartition a scan too small to use all cores before expensive work; return larger scans unchanged.

    A small set of files may contain only a few row groups, regardless of the number of splits. With
    ``reused``, the repartitioned result is checkpointed so that multiple passes shuffle only once.
    """
    n_tasks = parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() > n_tasks or 2 * len(df.inputFiles()) > n_tasks:
        return df
    repartitioned = df.repartition(n_tasks, key)
    return materialize(repartitioned) if reused else repartitioned


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [(resources.files(__package__), __package__)]
        while folders:
            folder, prefix = folders.pop()
            for item in folder.iterdir():
                if item.is_dir():
                    folders.append((item, f"{prefix}/{item.name}"))
                elif item.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{item.name}", item.read_bytes())
    path = f"{new_temp_path(spark)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
