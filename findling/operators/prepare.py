"""Prepare articles for embedding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, named_struct

from findling.defaults import BATCH_SIZE, MISSING_TEXT
from findling.functions.text import article_text, fill_missing
from findling.operators.positions import with_positions


def fill_null_text(
    df: DataFrame, columns: Sequence[str], filler: str = MISSING_TEXT
) -> DataFrame:
    """Cast the columns to string and replace nulls with ``filler``."""
    return df.withColumns({column: fill_missing(column, filler) for column in columns})


def with_metadata(articles: DataFrame, filler: str = MISSING_TEXT) -> DataFrame:
    """Fill null titles and subtitles, and add a ``metadata`` struct whose ``title`` combines the two."""
    metadata = named_struct(lit("title"), article_text(filler))
    return fill_null_text(
        articles.withColumn("metadata", metadata), ["title", "subtitle"], filler
    )


def assign_ids(df: DataFrame, order_by: Sequence[str] = ("row_key",)) -> DataFrame:
    """Add a zero-based ``position`` ordered by a unique key, and cast it to string as the ``id``."""
    return with_positions(df, order_by).withColumn(
        "id", expr("CAST(position AS string)")
    )


def prepare(
    articles: DataFrame,
    order_by: Sequence[str] = ("row_key",),
    filler: str = MISSING_TEXT,
) -> DataFrame:
    """Add ``id``, ``position`` and ``metadata`` to each article; other columns pass through."""
    return with_metadata(assign_ids(articles, order_by), filler)


def batch_number(batch_size: int = BATCH_SIZE) -> Column:
    """Return the one-based load batch number for a row's ``position``."""
    return expr(f"position DIV {batch_size} + 1")


def plan_batches(
    articles: DataFrame, key: str = "row_key", batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch of consecutive articles, with its row count, its bounds and the total batch count."""
    n_batches = articles.selectExpr(
        f"(count(*) + {batch_size - 1}) DIV {batch_size}"
    ).scalar()
    return (
        with_positions(articles.select(key), [key])
        .groupBy(batch_number(batch_size).alias("batch_no"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(position) AS first_pos"),
            expr("max(position) AS last_pos"),
            expr(f"min({key}) AS first_{key}"),
            expr(f"max({key}) AS last_{key}"),
        )
        .withColumn("total_batches", n_batches)
    )
