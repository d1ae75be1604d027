"""Helpers for comparing results, and simple, unoptimized reference implementations of the library's computations."""

import contextlib
import hashlib
import itertools
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from findling.operators.blocks import BLOCK_VECTORS_SETTING
from findling.runtime import BROADCAST_BYTES_SETTING
from findling.sources.tables import SCHEMAS, get_table_path

# These limits make even the test tables too large to broadcast or to score in a single tile.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    BLOCK_VECTORS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows left after data skipping in file scans that read the column."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and column in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += map(node.children().apply, range(node.children().size()))
    return total


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(get_table_path(data_dir, table_name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles to nine decimal places."""

    def normalize_schema(table: pa.Table) -> pa.Table:
        types = [
            pa.int64() if pa.types.is_timestamp(dtype) else dtype
            for dtype in table.schema.types
        ]
        return table.cast(pa.schema(zip(table.column_names, types)))

    actual, expected = normalize_schema(actual), normalize_schema(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    sort_keys = [
        (column.name, "ascending")
        for column in actual.schema
        if not pa.types.is_floating(column.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-11, abs_tol=1e-9
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def is_valid(vector: Sequence[float | None] | None, dimension: int = 384) -> bool:
    return (
        vector is not None
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def load_valid_vectors(
    data_dir: str, table_name: str, key_column: str
) -> dict[object, np.ndarray]:
    """Load a table's valid vectors as float64 arrays, keyed by the given column."""
    return {
        row[key_column]: np.array(row["embedding"])
        for row in read_table_rows(data_dir, table_name)
        if is_valid(row["embedding"])
    }


def load_merged_vectors(data_dir: str) -> dict[object, np.ndarray]:
    """Load the record vectors and apply the valid upserts in sequence order."""
    vectors = load_valid_vectors(data_dir, "vector_records", "id")
    for upsert in sorted(
        read_table_rows(data_dir, "vector_upserts"), key=lambda row: row["seq"]
    ):
        if upsert["id"] is not None and is_valid(upsert["embedding"]):
            vectors[upsert["id"]] = np.array(upsert["embedding"])
    return vectors


def round_to_six_places(value: float) -> float:
    return math.copysign(math.floor(abs(value) * 1e6 + 0.5) / 1e6, value)


def rank_records(
    query: Sequence[float], records: Mapping[str, Sequence[float]]
) -> list[tuple[str, float]]:
    """Return (id, score) for every record, ordered by descending dot product and then by id."""
    query = np.asarray(query, np.float64)
    scores = {
        record_id: round_to_six_places(float(query.dot(vector)))
        for record_id, vector in records.items()
    }
    return sorted(scores.items(), key=lambda match: (-match[1], match[0]))


def reference_tokenize(text: str) -> list[str]:
    runs = itertools.groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    )
    return ["".join(run) for is_token, run in runs if is_token]


def reference_hash_vector(text: str, dimension: int = 384) -> np.ndarray:
    vector = np.zeros(dimension)
    for token in reference_tokenize(text):
        digest = hashlib.md5(token.encode()).hexdigest()
        vector[int(digest[:8], 16) % dimension] += 1 if digest[8] < "8" else -1
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)


def compute_checksum(vector: Iterable[float]) -> float:
    return math.fsum(
        float(element) * position for position, element in enumerate(vector, start=1)
    )
