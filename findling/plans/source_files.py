"""Jobs that land, validate, read and stage downloaded CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from findling.plans.common import job
from findling.runtime import alongside
from findling.sources.csv_files import CsvFiles, select_landed_files
from findling.sources.landing import (
    land_bodies,
    land_fetches,
    filter_successful_fetches,
)
from findling.sources.staging import CsvExport, serialize_metadata, stage_records
from findling.sources.tables import read_table
from findling.sources.typed_staging import (
    infer_columns,
    stage_typed,
    unpivot_typed_columns,
)
from findling.sources.workspace import Workspace

log = logging.getLogger(__name__)

ARTICLE_CSV_SCHEMA = "id bigint, title string, subtitle string, publication string, likes bigint, published_on date"


def save_landing_results(workspace: Workspace, sources: DataFrame) -> None:
    """Write the landing results, including failed sources and their status, to the ``sources`` table."""
    table = workspace.table("sources")
    part = table.write_part(
        sources, n_failed=expr("count(*) - count(path)"), n_lines=expr("sum(n_lines)")
    )
    table.publish([part], sources.schema, part.totals)
    log.info(
        "landed %d files with %s lines",
        part.n_rows - part.totals["n_failed"],
        part.totals["n_lines"],
    )
    if part.totals["n_failed"]:
        log.warning(
            "%d of %d sources failed; see %s",
            part.totals["n_failed"],
            part.n_rows,
            table.path,
        )


def stage_landed_files(workspace: Workspace, sources: DataFrame) -> int:
    """Overwrite the ``staged`` table from the landed files, quarantining invalid ones, and return its row count."""
    files = CsvFiles(select_landed_files(sources, "url"))
    with alongside(
        workspace.spark, workspace.set_aside, "source_files", files.unusable()
    ):
        return workspace.table("staged").overwrite(stage_records(files))


@job
def land_source_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write each URL's latest successful download to shared storage and report the results.

    A fetch in ``source_fetches`` is successful only if it has status 200 and a non-null body. Returns one row
    per URL, with its attempt count, outcome (fresh, stale or failed), and the file's size, MD5 and physical
    line count. The report is also written to the ``sources`` table.
    """
    workspace = Workspace(spark, work_dir)
    sources = _land_source_fetches(workspace, data_dir)
    save_landing_results(workspace, sources)
    return sources.drop("path")


@job
def validate_source_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Validate all downloaded files, including superseded ones, and report physical line and record counts.

    Returns one row per successful fetch in ``source_fetches``. Invalid files are quarantined and have a
    ``reason`` and a null ``n_records``. Record counts are lower than line counts because of headers, blank
    lines and quoted line breaks.
    """
    workspace = Workspace(spark, work_dir)
    fetches = filter_successful_fetches(
        read_table(spark, data_dir, "source_fetches")
    ).select("fetch_id", "url", "body")
    files = CsvFiles(
        select_landed_files(
            land_bodies(fetches, workspace.folder("attempts"), "fetch_id"),
            "fetch_id",
            "url",
        )
    )
    workspace.set_aside("attempts", files.unusable())
    return files.report().select("fetch_id", "url", "reason", "n_lines", "n_records")


@job
def scan_article_csv(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Read valid source files into a common article schema, regardless of their columns or column order.

    Returns one row per record, keyed by its file's ``url`` and its zero-based ``record_no``. Missing-value
    markers, columns absent from a file and values that cannot be cast to the column type become null.
    """
    files = CsvFiles(
        select_landed_files(
            _land_source_fetches(Workspace(spark, work_dir), data_dir), "url"
        )
    )
    return (
        files.read(ARTICLE_CSV_SCHEMA).drop("path").withColumnRenamed("id", "source_id")
    )


@job
def infer_csv_column_types(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Infer column types and count missing values in each valid source file to detect schema drift.

    Returns one row per file and column, with the ``inferred_type`` based on all of its values and the
    missing value count.
    """
    files = CsvFiles(
        select_landed_files(
            _land_source_fetches(Workspace(spark, work_dir), data_dir), "url"
        )
    )
    return files.column_types().drop("path")


@job
def preprocess_source_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load source files into the ``staged`` table, assigning sequential ids in URL order, and read it back.

    Invalid files are quarantined in full. Returns one row per record in the valid files, with its new ``id``,
    its source location and the ``text`` to embed.
    """
    workspace = Workspace(spark, work_dir)
    stage_landed_files(workspace, _land_source_fetches(workspace, data_dir))
    staged = workspace.table("staged").read()
    return staged.selectExpr(
        "id", "url", "record_no", "metadata.title AS text", "source.publication"
    )


@job
def stage_typed_articles(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stage the source files with an inferred schema and export them as CSV for downstream tools.

    Overwrites the ``typed_articles`` table and its export in ``typed_csv/current``. The table properties map each
    column to its source header. Returns one row per record and source column, read back from the table.
    """
    workspace = Workspace(spark, work_dir)
    files = CsvFiles(
        select_landed_files(_land_source_fetches(workspace, data_dir), "url")
    )
    workspace.set_aside("source_files", files.unusable())
    columns = infer_columns(files)
    staged = workspace.store(
        "typed_articles", stage_typed(files, columns), columns=columns
    )
    CsvExport(spark, workspace.folder("typed_csv")).overwrite(
        serialize_metadata(staged)
    )
    return unpivot_typed_columns(staged, columns)


def _land_source_fetches(workspace: Workspace, data_dir: str) -> DataFrame:
    return land_fetches(
        read_table(workspace.spark, data_dir, "source_fetches"),
        workspace.folder("landing"),
    )
