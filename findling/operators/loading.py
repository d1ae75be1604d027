"""Index loading: full rebuilds, staged upserts, resumable loads and refreshes that reuse stored embeddings."""

import logging
import math
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from findling.defaults import BATCH_SIZE
from findling.encoders.base import Encoder
from findling.errors import EncoderMismatchError
from findling.operators.joins import salted_join
from findling.operators.prepare import batch_number
from findling.operators.records import latest_by_key
from findling.runtime import repartition_by_row_count, parallelism, rows_per_task
from findling.sources.index import IndexSpec, VectorIndex
from findling.sources.progress import StepCheckpointStore
from findling.sources.versioned import DataPart, VersionedTable

log = logging.getLogger(__name__)


def embed_records(
    prepared_df: DataFrame, encoder: Encoder, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Embed ``metadata.title`` for each prepared row and return ``id``, ``embedding`` and ``metadata``."""
    embedded_df = encoder.embed(
        prepared_df.select("id", "metadata"), "metadata.title", batch_size
    )
    return embedded_df.select("id", "embedding", "metadata")


def build_index(
    index: VectorIndex,
    prepared_df: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Rebuild the index from prepared rows and return the number of records loaded."""
    return index.rebuild(
        embed_records(prepared_df, encoder, batch_size),
        IndexSpec.of(encoder),
        positional=True,
    )


def load_staged(
    index: VectorIndex,
    df: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    keys_span_loads: bool = True,
) -> int:
    """Upsert decoded staged rows, embedding only the row with the highest ``line_key`` for each id.

    With ``keys_span_loads``, a row is also dropped if an earlier load had a higher key for its id. Disable it
    if line numbering restarts with each load. Returns the input row count, including superseded rows.
    """
    index.require_encoder(encoder)
    if keys_span_loads:
        upserts = index.winners(df, "line_key")
    else:
        upserts = latest_by_key(df, "id", "line_key").drop("line_key")
    n_input = df.count()
    n_written = index.put(
        encoder.embed(
            repartition_by_row_count(upserts, "id", n_input),
            "metadata.title",
            batch_size,
        )
    )
    log.info(
        "sent %d rows to %s, which made %d records", n_input, index.path, n_written
    )
    return n_input


def refresh_reusing_vectors(
    index: VectorIndex,
    prepared_df: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Rebuild the index like :func:`build_index`, but embed only the distinct texts that are not already indexed.

    Embeddings are joined on text because positional ids are not stable across exports.
    """
    existing_df = index.read_for(encoder).selectExpr(
        "metadata.title AS text", "embedding"
    )
    incoming_df = prepared_df.selectExpr("id", "metadata.title AS text")
    new_texts = (
        incoming_df.select("text")
        .distinct()
        .join(existing_df.select("text").distinct(), "text", "left_anti")
    )
    vectors = existing_df.dropDuplicates(["text"]).unionByName(
        encoder.embed(new_texts, "text", batch_size)
    )
    joined_df = salted_join(incoming_df, vectors, "text", spread_by="id", how="left")
    records = joined_df.selectExpr(
        "id", "embedding", "named_struct('title', text) AS metadata"
    )
    return index.rebuild(records, index.spec(), positional=True)


def reembed(
    index: VectorIndex,
    records: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Rebuild the index from ``records`` with a new encoder, replacing ``embedding`` and keeping all other columns."""
    embedded_df = encoder.embed(records.drop("embedding"), "metadata.title", batch_size)
    return index.rebuild(embedded_df.select(records.columns), IndexSpec.of(encoder))


class ResumableLoad:
    """A checkpointed index rebuild for exports that are too large to restart after a failure.

    :meth:`begin` snapshots the numbered rows. Each step embeds a range of batches and writes a
    checkpoint. Any later process can construct the load by name and call :meth:`run` to resume it.
    The new data is not visible to readers until the last step completes.
    """

    def __init__(self, index: VectorIndex, name: str):
        self.index = index
        self._rows = VersionedTable(index.spark, f"{index.path}/loads/{name}/rows")
        self._progress = StepCheckpointStore(
            index.spark, f"{index.path}/loads/{name}/progress"
        )

    def begin(
        self,
        df: DataFrame,
        encoder: Encoder,
        batch_size: int = BATCH_SIZE,
        batches_per_step: int | None = None,
    ) -> int:
        """Snapshot the prepared rows, unless the load has already begun, and return the number of batches.

        By default each step runs one full task per core, which bounds the work lost in a crash.
        """
        spark = self.index.spark
        batches_per_step = batches_per_step or math.ceil(
            parallelism(spark) * rows_per_task(spark) / batch_size
        )

        def snapshot_input() -> dict:
            n_rows = self._rows.overwrite(
                df.select("id", "metadata", batch_number(batch_size).alias("batch_no"))
            )
            return {
                "encoder": encoder.name,
                "batch_size": batch_size,
                "batches_per_step": batches_per_step,
                "n_batches": math.ceil(n_rows / batch_size),
            }

        return self._progress.once("plan", snapshot_input)["n_batches"]

    def steps(self) -> list[dict]:
        """Return the completed steps in order, each with its ``run_no``, ``first_batch`` and ``last_batch``."""
        return self._progress.results("step-")

    def run(self, encoder: Encoder, stop_after_batch: int | None = None) -> bool:
        """Embed the remaining batches and return whether the index has been published."""
        plan = self._progress.result("plan")
        steps = self.steps()
        if plan["encoder"] != encoder.name:
            raise EncoderMismatchError(
                f"the load began with encoder {plan['encoder']!r}, not {encoder.name!r}"
            )
        last_batch = steps[-1]["last_batch"] if steps else 0
        target_batch = (
            plan["n_batches"]
            if stop_after_batch is None
            else min(stop_after_batch, plan["n_batches"])
        )
        run_no = len(self._progress.results("run-")) + 1
        self._progress.record(f"run-{run_no}", {"batches_found": last_batch})
        df = self._rows.read()
        spec = IndexSpec.of(encoder)

        for first_batch in range(
            last_batch + 1, target_batch + 1, plan["batches_per_step"]
        ):
            last_batch = min(first_batch + plan["batches_per_step"] - 1, target_batch)
            n_rows = (last_batch - first_batch + 1) * plan["batch_size"]
            chunk = repartition_by_row_count(
                df.filter(col("batch_no").between(first_batch, last_batch)),
                "id",
                n_rows,
            )
            part = self.index.stage(
                embed_records(chunk, encoder, plan["batch_size"]), spec
            )
            steps.append(
                {
                    "run_no": run_no,
                    "first_batch": first_batch,
                    "last_batch": last_batch,
                    "part": asdict(part),
                }
            )
            self._progress.record(f"step-{first_batch:015d}", steps[-1])
            log.info(
                "stored batches %d to %d of %d",
                first_batch,
                last_batch,
                plan["n_batches"],
            )

        if last_batch < plan["n_batches"]:
            return False
        parts = [DataPart(**step["part"]) for step in steps]
        schema = embed_records(df, encoder).schema
        self._progress.once(
            "published", lambda: self.index.publish(parts, schema, spec)
        )
        return True
