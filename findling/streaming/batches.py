"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from findling.sources.workspace import Workspace

# Unbounded state would exhaust the heap, so store it in RocksDB unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, resuming from its checkpoint."""
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", workspace.folder(f"streams/{checkpoint_name}"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    # A query copies the session config when it starts, so the config can be restored immediately.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_CONF[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
