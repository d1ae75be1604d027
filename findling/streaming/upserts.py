"""Incrementally update an index from streams of vector records or staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from findling.defaults import BATCH_SIZE
from findling.encoders.base import Encoder
from findling.operators.loading import load_staged
from findling.operators.records import rejection_reason, split_by_validity
from findling.runtime import alongside
from findling.sources.index import VectorIndex
from findling.sources.staging import split_staged
from findling.sources.workspace import Workspace
from findling.streaming.batches import start_foreach_batch


def start_upserts_stream(
    upserts_df: DataFrame,
    index: VectorIndex,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert vector records in ``seq`` order, one index version per micro-batch, and quarantine invalid records.

    The index stores the latest ``seq`` for each ID, so late rows are handled without a watermark or streaming state.
    """
    dimension = index.spec().dimension

    def apply_upserts(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_by_validity(batch_df, dimension)
        with alongside(
            batch_df.sparkSession,
            workspace.quarantine("upserts").append_batch,
            rejected_df,
            batch_id,
        ):
            index.upsert(valid_df, order_by="seq")

    return start_foreach_batch(
        upserts_df, workspace, "upserts", apply_upserts, trigger_interval
    )


def start_cdc_stream(
    upserts_df: DataFrame,
    deletes_df: DataFrame,
    index: VectorIndex,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply upserts as in :func:`start_upserts_stream`, plus deletes (``seq``, ``id``) from the same sequence.

    A delete leaves a tombstone with its ``seq`` in the index, so a late upsert cannot restore the record.
    """
    dimension = index.spec().dimension
    changes_df = upserts_df.withColumn("is_delete", lit(False)).unionByName(
        deletes_df.selectExpr("seq", "id", "true AS is_delete"),
        allowMissingColumns=True,
    )

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.withColumn(
            "reason",
            when(expr("id IS NULL OR NOT is_delete"), rejection_reason(dimension)),
        )
        workspace.quarantine("writes").append_batch(
            validated_df.filter("reason IS NOT NULL"), batch_id
        )
        index.apply_writes(
            validated_df.filter("reason IS NULL").drop("reason"), "seq", "is_delete"
        )

    return start_foreach_batch(
        changes_df, workspace, "writes", apply_changes, trigger_interval
    )


def start_staged_load_stream(
    staged_df: DataFrame,
    index: VectorIndex,
    encoder: Encoder,
    workspace: Workspace,
    batch_size: int = BATCH_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Decode, embed and upsert staged rows in ``line_key`` order, quarantining those that cannot be loaded."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_staged(batch_df)
        workspace.quarantine("staged").append_batch(rejected_df, batch_id)
        load_staged(index, valid_df, encoder, batch_size)

    return start_foreach_batch(
        staged_df, workspace, "staged", load_batch, trigger_interval
    )
