"""Global row numbering in key order without shuffling to a single partition."""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from findling.runtime import coalesce_scan, task_count

MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 32
_MIN_SAMPLES = 2048


def with_positions(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based position, ordered by a unique key.

    With ``weight``, each row spans that many positions and is assigned the first.

    Keys are split into ranges of similar size, and each range is numbered in its own task, offset
    by the total size of the preceding ranges. ``repartitionByRange`` would resample its boundaries on
    every action, so the rows would have to be materialized before the ranges could be counted. Instead,
    boundaries and offsets come from key-only scans and are embedded in the plan as literals: the rows
    are shuffled once, nothing is materialized, and a retried task produces the same positions.
    """
    keys = df.select(*order_by)
    bounds = _compute_range_boundaries(keys)
    range_id = _count_at_or_below(
        struct(*order_by), _array_literal(bounds, keys.schema), len(bounds)
    )
    range_df = df.withColumn("_range", range_id)

    range_sizes = dict(
        range_df.groupBy("_range").agg(F.sum(weight or lit(1))).collect()
    )
    offsets = accumulate((range_sizes.get(i, 0) for i in range(len(bounds))), initial=0)
    offset = get(_array_literal(map(json.dumps, offsets), LongType()), "_range")

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pos = (
        F.sum(weight).over(window) - col(weight)
        if weight
        else row_number().over(window) - 1
    )
    return (
        range_df.repartitionById(max(2, len(bounds) + 1), "_range")
        .withColumn(output_col, offset + pos)
        .drop("_range")
    )


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Return ascending JSON-encoded boundaries that split the keys into one range per task."""
    metrics = Observation()
    sample = _sample_keys(
        keys.observe(metrics, expr("count(*) AS n_rows")), _MIN_SAMPLES
    )
    if not sample:
        return []
    n_ranges = min(MAX_RANGES, task_count(keys.sparkSession, metrics.get["n_rows"]))
    if (n_samples := n_ranges * _SAMPLES_PER_RANGE) > _MIN_SAMPLES:
        sample = _sample_keys(
            keys.sample(min(1.0, 2 * n_samples / metrics.get["n_rows"]), seed=0),
            n_samples,
        )
    return [sample[len(sample) * i // n_ranges][0] for i in range(1, n_ranges)]


def _sample_keys(keys: DataFrame, n_samples: int) -> list[Row]:
    """Sample the keys with the smallest hashes and return them as JSON in ascending key order."""
    sample_df = coalesce_scan(keys).orderBy(xxhash64(*keys.columns)).limit(n_samples)
    return sample_df.orderBy(*keys.columns).select(to_json(struct("*"))).collect()


def _count_at_or_below(key: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``key``, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) <= key, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _array_literal(elements: Iterable[str], element_type: DataType) -> Column:
    """Build a single array literal from JSON values; ``lit`` rejects structs and creates one expression per element."""
    return from_json(lit(f"[{','.join(elements)}]"), ArrayType(element_type))
