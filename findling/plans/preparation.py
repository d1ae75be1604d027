"""Jobs that preprocess and profile articles before encoding."""

import logging

from pyspark.sql import DataFrame, SparkSession

from findling.defaults import BATCH_SIZE
from findling.operators.audits import compute_id_drift, profile_texts
from findling.operators.prepare import plan_batches, prepare
from findling.plans.common import job, read_prepared_articles
from findling.sources.staging import CsvExport, decode_staged, serialize_metadata
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

log = logging.getLogger(__name__)


@job
def prepare_articles(
    spark: SparkSession, data_dir: str, *, filler: str = ""
) -> DataFrame:
    """Assign article ids and concatenate title and subtitle, defaulting missing text to '' instead of 'nan'.

    Returns one row per row of ``articles``. Nothing is filtered, trimmed or deduplicated, and the other
    columns pass through.
    """
    prepared = prepare(read_table(spark, data_dir, "articles"), filler=filler)
    passthrough_columns = [
        "url",
        "publication",
        "likes",
        "reading_minutes",
        "published_on",
    ]
    return prepared.selectExpr(
        "id",
        "row_key",
        "title",
        "subtitle",
        "metadata.title AS text",
        *passthrough_columns
    )


@job
def export_staged_csv(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the prepared articles as CSV for tools that cannot read Parquet, and read the export back.

    Overwrites ``staged_csv/current`` with all article columns, the ``id``, and ``metadata`` serialized as a dict
    literal. Returns one row per article, with all values as strings.
    """
    export = CsvExport(spark, Workspace(spark, work_dir).folder("staged_csv"))
    n_rows = export.overwrite(
        serialize_metadata(read_prepared_articles(spark, data_dir).drop("position"))
    )
    log.info("exported %d articles to %s", n_rows, export.folder)
    return export.read().select("id", "title", "subtitle", "metadata")


@job
def decode_staged_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title from each staged row's metadata without executing it as code.

    Returns one row per ``line_key`` in ``staged_articles``, with either a ``title`` or a failure ``reason``:
    missing_cell, not_literal or no_title.
    """
    staged = read_table(spark, data_dir, "staged_articles").select(
        "line_key", "id", "metadata"
    )
    return decode_staged(staged.distinct()).drop("metadata")


@job
def batch_manifest(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build a load manifest with the size and bounds of each batch of consecutive articles.

    Returns one row per batch, numbered from 1. Only the last batch may have fewer than ``batch_size`` articles.
    """
    return plan_batches(read_table(spark, data_dir, "articles"), "row_key", batch_size)


@job
def profile_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile article text before embedding for missing values, texts without tokens and duplicates.

    Returns one row per publication in ``articles``, with nulls as their own group. Missing text matches the
    token 'nan', text without tokens matches nothing, and duplicates produce tied scores.
    """
    return profile_texts(read_table(spark, data_dir, "articles"))


@job
def positional_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map last week's article ids to this week's so that saved links can be updated.

    Returns one row per ``source_id`` in ``prior_articles`` or ``articles``, with both ids, its status (added,
    removed, kept or moved) and whether its text changed.
    """
    return compute_id_drift(
        read_table(spark, data_dir, "prior_articles"),
        read_table(spark, data_dir, "articles"),
    )
