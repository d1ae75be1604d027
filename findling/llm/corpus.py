"""Helpers for passing document DataFrames through operators while preserving the caller's other columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct

from findling.llm.words import iter_text_chunks
from findling.runtime import ship_package

# Estimated per-row overhead on top of the text, so that large numbers of empty texts are also split across tasks.
ROW_BYTES = 256

# With Spark's default of 10,000 rows per batch, copies of document batches cause memory pressure on small executors.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and the named ``extra_columns`` from rows with a non-null ``doc_id``."""
    ship_package(docs.sparkSession)
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def nest_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Like :func:`select_texts`, but also nest the caller's other columns in the ``row`` struct."""
    return select_texts(
        docs,
        row=struct("*").withField("text", lit(None).cast("string")),
        **extra_columns,
    )


def unnest_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the caller's columns and add ``result_columns``. ``text`` is dropped unless it is a result column."""
    row = col("row") if "text" in result_columns else col("row").dropFields("text")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def group_evenly(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an id below ``n_groups``, partitioning by that id to avoid the skew of hash partitioning."""
    n_partitions = max(
        2, min(n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("long")


def map_text_chunks(
    func: Callable[..., pa.Array], result_type: str, *columns: str | Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in chunks sized by the first column, which must contain text."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results, start = [], 0
        for chunk in iter_text_chunks(arrays[0]):
            results.append(func(*(array.slice(start, len(chunk)) for array in arrays)))
            start += len(chunk)
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(*columns)


def struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
