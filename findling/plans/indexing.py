"""Jobs that create or fully rebuild an index."""

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, when

from findling.defaults import BATCH_SIZE, INDEX_NAME
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.errors import InvalidRecordsError
from findling.operators.audits import diff_index_versions
from findling.operators.joins import salted_join
from findling.operators.loading import (
    ResumableLoad,
    build_index,
    load_staged,
    reembed,
    refresh_reusing_vectors,
)
from findling.operators.prepare import batch_number
from findling.operators.records import (
    latest_by_key,
    split_by_validity,
    to_records,
    filter_valid_records,
)
from findling.plans.common import (
    UPSERT_COLUMNS,
    job,
    listing,
    read_prepared_articles,
    read_records_for_reuse,
    read_records_for_write,
)
from findling.plans.embedding import load_word_model
from findling.runtime import alongside, repartition_if_small
from findling.sources.csv_files import CsvFiles, list_files
from findling.sources.index import IndexSpec, IndexStore
from findling.sources.staging import STAGED_COLUMNS, split_staged, staged_rows
from findling.sources.tables import read_table
from findling.sources.upsert_requests import parse_requests, write_requests
from findling.sources.workspace import Workspace

log = logging.getLogger(__name__)

ARCHIVE_NAME = "archive"


def load_staged_files(
    workspace: Workspace,
    paths: Sequence[str],
    encoder: Encoder,
    index_name: str = INDEX_NAME,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Upsert staged CSV rows into an index, creating it if needed, and return the number of rows submitted.

    Duplicate ids resolve to the last row, with files ordered by path. Unusable files and
    malformed rows are quarantined.
    """
    files = CsvFiles(list_files(workspace.spark, *paths), required=STAGED_COLUMNS)
    workspace.set_aside("staged_files", files.unusable())
    valid, rejected = split_staged(staged_rows(files))
    workspace.set_aside("staged_rows", rejected)
    index = workspace.index(index_name)
    if not index.exists():
        index.reset(IndexSpec.of(encoder))
    return load_staged(index, valid, encoder, batch_size, keys_span_loads=False)


@job
def build_article_index(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    batch_size: int = BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Prepare, embed, validate and publish the articles as an index, then list its records.

    Returns one row per article, read back from the index, with its text and vector checksum. The number of
    records loaded is logged and recorded with the index version.
    """
    index = Workspace(spark, work_dir).index()
    build_index(index, read_prepared_articles(spark, data_dir), encoder, batch_size)
    records = index.read().withColumn("dimension", array_size("embedding"))
    return listing(records).select("id", "title", "dimension", "checksum")


@job
def export_upsert_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    batch_size: int = BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Embed the articles and export one JSON upsert request per batch for an external vector service.

    Overwrites the table ``upsert_requests`` and logs its size. Returns one row per record, parsed from the
    stored requests, with its position in the batch and its vector checksum.
    """
    table = Workspace(spark, work_dir).table("upsert_requests")
    write_requests(table, read_prepared_articles(spark, data_dir), encoder, batch_size)
    records = parse_requests(table.read()).withColumn(
        "dimension", array_size("embedding")
    )
    return listing(records).select(
        "batch_no", "record_no", "id", "title", "dimension", "checksum"
    )


@job
def embed_and_load_staged(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    batch_size: int = BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Load staged rows into a new index, keeping the last row per id and quarantining malformed rows.

    Rows of ``staged_articles`` must have an id and metadata containing a title. Returns one row per index
    record and logs the number of rows submitted.
    """
    workspace = Workspace(spark, work_dir)
    valid, rejected = split_staged(read_table(spark, data_dir, "staged_articles"))
    index = workspace.indexes.create(INDEX_NAME, IndexSpec.of(encoder))
    with alongside(spark, workspace.set_aside, "staged_articles", rejected):
        load_staged(index, valid, encoder, batch_size)
    return listing(index.read()).select("id", "title", "checksum")


@job
def import_precomputed_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    dimension: int = 64,
    work_dir: str | None = None,
) -> DataFrame:
    """Index precomputed vectors, using their labels as titles and quarantining invalid records.

    Loads ``embeddings`` into the index ``imported`` without rescaling. Returns one row per record read back.
    """
    workspace = Workspace(spark, work_dir)
    records = to_records(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label"
    )
    valid, rejected = split_by_validity(records, dimension)
    workspace.set_aside("embeddings", rejected)
    index = workspace.index("imported")
    index.rebuild(valid, IndexSpec(dimension))
    return listing(index.read()).select(
        "id", "title", lit(index.spec().dimension).alias("dimension"), "checksum"
    )


@job
def recreate_index(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load an archive and a live index, then reset and reload the live one, describing the store after each phase.

    Demonstrates that a reset index stays readable and other indexes are unaffected. Both indexes are
    loaded from ``vector_records``. Returns one row per phase and index, with its spec and record count.
    """
    store = Workspace(spark, work_dir).indexes
    records = read_records_for_reuse(spark, data_dir)
    spec = IndexSpec()

    for name in (ARCHIVE_NAME, INDEX_NAME):
        store.create(name, spec).rebuild(records, spec)
    summaries = _describe_store(store, "loaded")
    live_index = store.create(INDEX_NAME, spec)
    summaries += _describe_store(store, "reset")
    live_index.rebuild(records, spec)
    summaries += _describe_store(store, "reloaded")
    return functools.reduce(DataFrame.union, summaries)


@job
def failed_rebuild_keeps_index(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Attempt three strict rebuilds to show that readers still see the last good version after a rejected one.

    The inputs are the valid records, the latest raw upsert per id, and the valid subset of those upserts. Returns
    one row per attempt, with its ``outcome`` and the record count and checksum visible to readers afterwards.
    """
    index = Workspace(spark, work_dir).index()
    latest = latest_by_key(
        read_table(spark, data_dir, "vector_upserts").select(*UPSERT_COLUMNS),
        "id",
        "seq",
    )
    attempts = []
    for attempt_no, records in enumerate(
        [read_records_for_write(spark, data_dir), latest, filter_valid_records(latest)],
        start=1,
    ):
        try:
            n_input, n_invalid, outcome = (
                index.rebuild(records.drop("seq"), IndexSpec()),
                0,
                "published",
            )
        except InvalidRecordsError as exc:
            log.warning("rebuild %d of %s was refused: %s", attempt_no, index.path, exc)
            n_input, n_invalid, outcome = exc.n_offered, exc.n_invalid, "refused"
        attempts.append(
            listing(index.read()).select(
                lit(attempt_no).alias("attempt"),
                lit(n_input).cast("long").alias("n_offered"),
                lit(n_invalid).cast("long").alias("n_invalid"),
                lit(outcome).alias("outcome"),
                expr("count(*) AS n_records"),
                expr("coalesce(sum(checksum), 0D) AS checksum"),
            )
        )
    return functools.reduce(DataFrame.union, attempts)


@job
def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None,
) -> DataFrame:
    """Stop a load after half its batches, resume from the checkpoint, and report which run embedded each record.

    Exercises :class:`~findling.operators.loading.ResumableLoad` on ``articles``. The two runs share
    only persisted state. Returns one row per record of the completed index.
    """
    workspace = Workspace(spark, work_dir)
    first_run = ResumableLoad(workspace.index(), "articles")
    n_batches = first_run.begin(read_prepared_articles(spark, data_dir), encoder)
    first_run.run(encoder, stop_after_batch=n_batches // 2)

    second_run = ResumableLoad(workspace.index(), "articles")
    second_run.run(encoder)
    run_no_exprs = [
        when(col("batch_no") <= step["last_batch"], step["run_no"])
        for step in second_run.steps()
    ]
    return (
        listing(workspace.indexes.open(INDEX_NAME).read())
        .withColumn("position", expr("bigint(id)"))
        .withColumn("batch_no", batch_number())
        .select(
            "id",
            "batch_no",
            coalesce(*run_no_exprs, expr("int(NULL)")).alias("run_no"),
            "checksum",
        )
    )


@job
def weekly_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild last week's index from this week's export and diff the two versions by id.

    ``prior_articles`` and ``articles`` become two versions of one index. Returns one row per id in either, with
    its ``change``: added, dropped, same or replaced. Title and checksum come from the new version.
    """
    index = Workspace(spark, work_dir).index()
    build_index(
        index, read_prepared_articles(spark, data_dir, "prior_articles"), encoder
    )
    prior_records = index.read()
    build_index(index, read_prepared_articles(spark, data_dir), encoder)
    return diff_index_versions(prior_records, listing(index.read())).select(
        "id", "change", "metadata.title", "checksum"
    )


@job
def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder = HashEncoder(),
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh last week's index from this week's export, embedding only new texts and flagging the rest as ``reused``.

    Existing vectors are looked up by text in the ``prior_articles`` index. Returns one row per record of the
    refreshed index, which is identical to a full build from ``articles``.
    """
    index = Workspace(spark, work_dir).index()
    build_index(
        index, read_prepared_articles(spark, data_dir, "prior_articles"), encoder
    )
    prior_titles = (
        index.read().select("metadata.title").distinct().withColumn("reused", lit(True))
    )
    refresh_reusing_vectors(index, read_prepared_articles(spark, data_dir), encoder)
    refreshed = salted_join(
        listing(index.read()), prior_titles, "title", spread_by="id", how="left"
    )
    return refreshed.selectExpr("id", "title", "reused IS TRUE AS reused", "checksum")


@job
def reembed_index(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Migrate the index dump to the supplied word model by re-embedding each record's title.

    Rows of ``vector_records`` without a title are quarantined; their old vectors need not be valid. Returns
    one row per record of the new index, which rejects other encoders from then on.
    """
    workspace = Workspace(spark, work_dir)
    encoder = load_word_model(spark, data_dir)
    records = read_table(spark, data_dir, "vector_records")
    untitled = records.filter("metadata.title IS NULL")
    workspace.set_aside(
        "vector_records", untitled.withColumn("reason", lit("no_title"))
    )
    index = workspace.index()
    reembed(
        index,
        repartition_if_small(records.filter("metadata.title IS NOT NULL"), "id"),
        encoder,
    )
    return listing(index.read_for(encoder)).select(
        "id", "title", "publication", "checksum"
    )


def _describe_store(store: IndexStore, phase: str) -> list[DataFrame]:
    """Return a one-row summary of each index in the store, pinned to its current version."""
    summaries = []
    for name in store.names():
        index = store.open(name)
        spec = index.spec()
        properties = {
            "phase": phase,
            "index_name": name,
            "dimension": spec.dimension,
            "metric": spec.metric,
        }
        literal_cols = (
            lit(value).alias(column) for column, value in properties.items()
        )
        summaries.append(
            index.read().select(*literal_cols, expr("count(*) AS n_records"))
        )
    return summaries
