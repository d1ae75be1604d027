"""Join helpers that broadcast to avoid shuffling a large table when possible, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from findling.runtime import max_broadcast_bytes, materialize, parallelism

_SLOT_BYTES = 8
_FLOAT_BYTES = 4
# Per-row overhead of a broadcast hash table, excluding column data.
_ENTRY_BYTES = 56
_SALTS_PER_CORE = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    spread_by: str | Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table of unknown size, broadcasting it if its measured size is small enough.

    Adaptive query execution would detect this too, but only after shuffling ``rows``. A larger
    table uses a shuffle join salted by ``spread_by``; omit that argument if ``rows`` has no hot keys.
    """
    lookup, can_broadcast = materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), on, how)
    if spread_by:
        return salted_join(rows, lookup, on, spread_by=spread_by, how=how)
    return rows.join(disable_broadcast(lookup), on, how)


def semi_join(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose ``on`` value is in ``keys``, broadcasting the keys if they are small enough.

    Spark pushes this filter down below computed columns and repartitioning, which it would not do for a semi join.
    """
    keys, can_broadcast = materialize_and_check_broadcast(keys.select(on))
    return rows.filter(
        col(on).isin(broadcast(keys) if can_broadcast else disable_broadcast(keys))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    spread_by: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or anti join, salting hot keys with the hash of ``spread_by`` to reduce skew.

    The keys of ``rows`` are counted first. Only the lookup rows of hot keys are replicated across
    salt values, so each side is shuffled once and other keys add no overhead.
    """
    spark, join_keys = rows.sparkSession, [on]
    if hot_key_hashes := _find_hot_key_hashes(rows, on):
        is_hot = xxhash64(col(on).try_cast(rows.schema[on].dataType)).isin(
            hot_key_hashes
        )
        salt_cols = [spread_by] if isinstance(spread_by, str) else spread_by
        rows = rows.withColumn(
            "_salt", when(is_hot, salt_column(spark, *salt_cols)).otherwise(0)
        )
        max_salt = when(is_hot, _salt_count(spark) - 1).otherwise(0).cast("long")
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        join_keys.append("_salt")
    return rows.join(disable_broadcast(lookup), join_keys, how).drop("_salt")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent auto-broadcast based on file size, which greatly underestimates the in-memory size of sparse vectors."""
    return rows.hint("merge")


def salt_column(spark: SparkSession, *columns: str) -> Column:
    """Hash ``columns`` into a salt that splits a hot key across enough buckets to even out hash collisions."""
    return pmod(xxhash64(*columns), _salt_count(spark))


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is within the broadcast size limit."""
    size = Observation()
    materialized = materialize(
        rows.observe(
            size,
            F.expr(f"sum({_ENTRY_BYTES} + {row_bytes_sql(rows.schema)}) AS n_bytes"),
        )
    )
    return materialized, (size.get["n_bytes"] or 0) <= max_broadcast_bytes(
        rows.sparkSession
    )


def row_bytes_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(_bytes_sql(f"`{field.name}`", field.dataType) for field in schema)


def _salt_count(spark: SparkSession) -> int:
    return _SALTS_PER_CORE * parallelism(spark)


def _find_hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys with over half of one core's share of the rows. This threshold bounds their number."""
    max_hot_keys = 2 * parallelism(rows.sparkSession)
    total = Observation()
    key_counts = (
        rows.groupBy(xxhash64(key))
        .count()
        .observe(total, F.expr("sum(count) AS n_rows"))
    )
    top_keys = key_counts.orderBy(desc("count")).limit(max_hot_keys).collect()
    return [
        key_hash
        for key_hash, count in top_keys
        if count * max_hot_keys > total.get["n_rows"]
    ]


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_expr = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_expr = f"{_FLOAT_BYTES if data_type.elementType == FloatType() else _SLOT_BYTES}L * array_size({expr})"
    elif isinstance(data_type, ArrayType | MapType | StructType):
        size_expr = f"octet_length(to_json({expr}))"
    else:
        size_expr = "0"
    return f"{_SLOT_BYTES}L + coalesce({size_expr}, 0)"
