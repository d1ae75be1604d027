"""Upsert payloads for an external vector service: one JSON request per batch of records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    from_json,
    posexplode,
    to_json,
)

from findling.defaults import BATCH_SIZE, DIMENSION
from findling.encoders.base import Encoder
from findling.errors import InvalidRecordsError
from findling.operators.prepare import batch_number
from findling.operators.records import rejection_reason
from findling.runtime import task_count
from findling.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_REQUEST_SCHEMA = (
    "array<struct<id: string, values: array<float>, metadata: struct<title: string>>>"
)


def write_requests(
    table: VersionedTable,
    prepared_df: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    dimension: int = DIMENSION,
) -> tuple[int, int]:
    """Overwrite the table with one ``request`` per ``batch_no`` and return the batch and record counts.

    Rows are repartitioned by batch before embedding to avoid shuffling vectors. Any vector without
    ``dimension`` finite elements fails the entire load, and readers still see the previous version.
    """
    batched_df = prepared_df.select(
        "id", "position", "metadata", batch_number(batch_size).alias("batch_no")
    )
    partitioned_df = batched_df.repartition(
        task_count(table.spark, prepared_df.count()), "batch_no"
    )
    sorted_records = expr(
        "sort_array(collect_list(struct(position, struct(id, embedding AS values, metadata) AS record)))"
    )
    requests_df = (
        encoder.embed(partitioned_df, "metadata.title", batch_size)
        .groupBy("batch_no")
        .agg(
            to_json(sorted_records["record"]).alias("request"),
            expr("count(*) AS n_records"),
            collect_list(rejection_reason(dimension)).alias("problems"),
        )
    )
    metrics = {
        "n_records": expr("coalesce(sum(n_records), 0)"),
        "n_invalid": expr("sum(size(problems))"),
    }
    part = table.write_part(requests_df, **metrics)
    n_records = part.totals["n_records"]
    if part.totals["n_invalid"]:
        reasons_df = table.read_part(part, requests_df.schema).select(
            explode("problems").alias("reason")
        )
        raise InvalidRecordsError(
            n_records, dict(sorted(reasons_df.groupBy("reason").count().collect()))
        )
    table.publish(
        [part],
        requests_df.drop("problems").schema,
        {"encoder": encoder.name, "n_records": n_records},
    )
    log.info(
        "wrote %d requests with %d records to %s", part.n_rows, n_records, table.path
    )
    return part.n_rows, n_records


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse stored requests into records, each with its ``batch_no`` and zero-based ``record_no`` within the batch."""
    exploded_df = requests_df.select(
        "batch_no",
        posexplode(from_json("request", _REQUEST_SCHEMA, {"mode": "FAILFAST"})),
    )
    return exploded_df.selectExpr(
        "batch_no",
        "pos AS record_no",
        "col.id",
        "col.values AS embedding",
        "col.metadata",
    )
