"""The weekly pipeline, from source downloads to a searchable index."""

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from findling.defaults import BATCH_SIZE, INDEX_NAME, SAMPLE_QUESTION
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.errors import TooFewRecordsError
from findling.operators.loading import build_index
from findling.operators.search import format_matches
from findling.operators.text_search import search_question
from findling.plans.common import job
from findling.plans.source_files import save_landing_results, stage_landed_files
from findling.runtime import repartition_by_row_count
from findling.sources.landing import land_fetches
from findling.sources.progress import StepCheckpointStore
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

MAX_RETRIES = 1


def refresh_index(
    workspace: Workspace,
    land_files: Callable[[str], DataFrame],
    encoder: Encoder,
    *,
    index_name: str = INDEX_NAME,
    run_name: str | None = None,
    min_records: int = 0,
    batch_size: int = BATCH_SIZE,
    retry_delay_seconds: float = 0,
) -> int:
    """Land the sources, stage their articles and rebuild the index. Return the number of records loaded.

    ``land_files`` writes the source files to the given directory and returns their metadata. A failed
    step is retried once. Completed steps are checkpointed under ``run_name``, so rerunning with the
    same name, e.g. from a scheduler, resumes after the last completed step. The existing index is kept
    until the new one is complete. It is also kept if the sources contain fewer than ``min_records``
    valid articles; after fixing them, use a new ``run_name`` so that they are downloaded again.
    """
    run_dir = workspace.folder(f"runs/{run_name or uuid.uuid4().hex}")
    checkpoints = StepCheckpointStore(
        workspace.spark, run_dir, MAX_RETRIES, retry_delay_seconds
    )
    sources = workspace.table("sources")
    staged = workspace.table("staged")

    def land_sources() -> int:
        save_landing_results(workspace, land_files(workspace.folder("landing")))
        return sources.version()

    def stage_articles() -> int:
        stage_landed_files(workspace, sources.read(checkpoints.result("land")))
        return staged.version()

    def load_index() -> int:
        snapshot = staged.snapshot(checkpoints.result("stage"))
        # Staged files inherit the sources' size skew, so rebalance before the expensive embedding step.
        repartitioned = repartition_by_row_count(
            staged.rows_of(snapshot), "id", snapshot.n_stored_rows
        )
        return build_index(
            workspace.index(index_name), repartitioned, encoder, batch_size
        )

    checkpoints.once("land", land_sources)
    n_staged = staged.snapshot(checkpoints.once("stage", stage_articles)).n_stored_rows
    if n_staged < min_records:
        raise TooFewRecordsError(
            f"the sources hold {n_staged} usable articles, and {min_records} are required"
        )
    return checkpoints.once("load", load_index)


@job
def refresh_and_search(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = SAMPLE_QUESTION,
    encoder: Encoder = HashEncoder(),
    batch_size: int = BATCH_SIZE,
    run_name: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the full weekly refresh over the logged downloads, then smoke-test the new index with one question.

    Lands ``source_fetches``, stages the articles from valid files, rebuilds the index and searches it; see
    :func:`refresh_index` for retries. Returns the top five matches with their text, preview and
    ``n_indexed``, the number of indexed records.
    """
    workspace = Workspace(spark, work_dir)
    land_files = functools.partial(
        land_fetches, read_table(spark, data_dir, "source_fetches")
    )
    n_indexed = refresh_index(
        workspace, land_files, encoder, run_name=run_name, batch_size=batch_size
    )
    matches = search_question(
        workspace.indexes.open(INDEX_NAME).read_for(encoder), question, encoder
    )
    return format_matches(matches).select(
        "rank",
        "id",
        "score",
        "metadata.title",
        "preview",
        lit(n_indexed).cast("long").alias("n_indexed"),
    )
