"""Build and validate vector records, and merge them by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, isnotnull, isnull, max_by, struct, when

from findling.defaults import DIMENSION
from findling.functions.vectors import has_finite_elements, is_valid_vector
from findling.operators.joins import lookup_join

RECORD_SCHEMA = "id string, embedding array<float>, metadata struct<title: string>"


def to_records(
    df: DataFrame, id_column: str, vector_column: str, title_column: str
) -> DataFrame:
    """Project rows to the record schema: a string ``id``, an ``embedding`` and ``metadata`` holding the title."""
    return df.selectExpr(
        f"CAST({id_column} AS string) AS id",
        f"CAST({vector_column} AS array<float>) AS embedding",
        f"named_struct('title', CAST({title_column} AS string)) AS metadata",
    )


def is_valid_record(dimension: int = DIMENSION) -> Column:
    """Check whether a row has an id and a valid vector. The result is never null."""
    return isnotnull("id") & is_valid_vector("embedding", dimension)


def rejection_reason(dimension: int = DIMENSION) -> Column:
    """Return the reason code for a row's first failed validation, or null if the row is valid."""
    return (
        when(isnull("id"), "missing_id")
        .when(isnull("embedding"), "missing_vector")
        .when(array_size("embedding") != dimension, "wrong_dimension")
        .when(~has_finite_elements("embedding"), "bad_element")
    )


def filter_valid_records(records: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows that can be indexed."""
    return records.filter(is_valid_record(dimension))


def split_by_validity(
    records: DataFrame, dimension: int = DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and rejected rows, adding a ``reason`` to the rejected ones."""
    is_valid = is_valid_record(dimension)
    return records.filter(is_valid), records.filter(~is_valid).withColumn(
        "reason", rejection_reason(dimension)
    )


def latest_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Each task shuffles at most one row per key."""
    value_columns = [column for column in df.columns if column != key]
    latest_df = df.groupBy(key).agg(
        max_by(struct(*value_columns), order_by).alias("_row")
    )
    return latest_df.select(key, "_row.*")


def merge_records(
    current_df: DataFrame, updates: DataFrame, order_by: str
) -> DataFrame:
    """Upsert the latest update for each id into ``current_df``; ``order_by`` is null for unchanged records."""
    latest_updates = latest_by_key(
        updates.select(*current_df.columns, order_by), "id", order_by
    )
    unchanged_df = lookup_join(
        current_df, updates.select("id").distinct(), "id", how="left_anti"
    )
    return unchanged_df.unionByName(latest_updates, allowMissingColumns=True)
