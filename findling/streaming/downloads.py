"""Incrementally update a table of prepared articles from a stream of downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from findling.functions.text import article_text
from findling.operators.records import latest_by_key
from findling.sources.csv_files import CsvFiles, cell, select_landed_files
from findling.sources.landing import land_bodies, filter_successful_fetches
from findling.sources.workspace import Workspace
from findling.streaming.batches import start_foreach_batch

_TABLE_NAME = "source_articles"
# Each URL also has a marker row with a null record_no. It tracks the URL's latest fetch, even
# if that fetch produced no articles, and is committed in the same version as the articles.
_SCHEMA = "url string, record_no bigint, fetch_id bigint, text string"


def start_downloads_stream(
    fetches_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Replace a URL's articles whenever a newer download arrives. An unusable file clears that URL's articles."""
    table = workspace.table(_TABLE_NAME)
    table.create_if_missing(_SCHEMA)

    def upsert_articles(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_by_key(
            filter_successful_fetches(batch_df).select("url", "fetch_id", "body"),
            "url",
            "fetch_id",
        )
        markers_df = (
            table.read()
            .filter("record_no IS NULL")
            .selectExpr("url AS known_url", "fetch_id AS known_fetch_id")
        )
        new_fetches_df = latest_df.join(
            markers_df,
            expr("url = known_url AND fetch_id < known_fetch_id"),
            "left_anti",
        )
        landed_df = land_bodies(new_fetches_df, workspace.folder("landing"), "url")
        files = CsvFiles(select_landed_files(landed_df, "url", "fetch_id"))
        workspace.quarantine(_TABLE_NAME).append_batch(files.unusable(), batch_id)
        records_df = files.records().withColumns(
            {"title": cell("title"), "subtitle": cell("subtitle")}
        )
        articles_df = records_df.select(
            "url", "record_no", "fetch_id", article_text().alias("text")
        )
        table.replace_keys(
            articles_df.unionByName(
                landed_df.select("url", "fetch_id"), allowMissingColumns=True
            ),
            "url",
        )

    return start_foreach_batch(
        fetches_df, workspace, _TABLE_NAME, upsert_articles, trigger_interval
    )


def read_current_articles(workspace: Workspace) -> DataFrame:
    """Read the articles from each URL's latest download, as of the last completed micro-batch."""
    return workspace.table(_TABLE_NAME).read().filter("record_no IS NOT NULL")
