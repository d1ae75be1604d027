"""Tests for exports to downstream tools: staged CSV at a fixed path, typed tables and JSON requests."""

import csv
import json
from pathlib import Path

import numpy as np
import pytest

from findling.encoders.base import PortableEncoder
from findling.encoders.hashing import HashEncoder
from findling.errors import InvalidRecordsError
from findling.plans.common import listing
from findling.plans.indexing import (
    build_article_index,
    export_upsert_requests,
    load_staged_files,
)
from findling.plans.indexing_sql import ARTICLE_INDEX
from findling.plans.preparation import export_staged_csv
from findling.plans.source_files import stage_typed_articles
from findling.plans.weekly import refresh_and_search
from findling.sources.staging import CsvExport
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_table, rows, run_sql


class BatchSizeEncoder(PortableEncoder):
    """Stub encoder that fills each vector with the size of its input batch."""

    name, dimension = "batch-size", 384

    def load(self):
        return lambda texts: np.full((len(texts), 384), len(texts))


def read_csv_records(csv_dir):
    records = []
    for path in Path(csv_dir.removeprefix("file:")).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def make_fetch_rows(*bodies):
    return [
        {
            "fetch_id": fetch_id,
            "url": f"https://files.test/{fetch_id}",
            "http_status": 200,
            "body": body,
        }
        for fetch_id, body in enumerate(bodies)
    ]


def test_external_reader_sees_only_latest_successful_export(spark, workspace):
    export = CsvExport(spark, workspace.folder("export"))
    assert [export.overwrite(spark.range(start, 9)) for start in (0, 7)] == [9, 2]
    with pytest.raises(Exception, match="broken"):
        export.overwrite(
            spark.range(3).selectExpr("string(raise_error('broken')) AS id")
        )
    assert sorted(record["id"] for record in read_csv_records(export.folder)) == [
        "7",
        "8",
    ]
    assert len(read_csv_records(f"{export.path}/earlier")) == 9


def test_index_can_be_loaded_from_csv_export_alone(spark, workspace, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", {"articles": make_edge_case_tables()["articles"]}
    )
    export_staged_csv(spark, data_dir, work_dir=workspace.path)
    load_staged_files(
        workspace, [workspace.folder("staged_csv/current")], HashEncoder()
    )
    loaded_df = listing(workspace.index().read()).select("id", "title", "checksum")
    assert_same_table(
        loaded_df.toArrow(),
        run_sql(data_dir, f"SELECT id, title, checksum FROM ({ARTICLE_INDEX})"),
    )


def test_edge_case_headers_become_typed_columns_and_rerun_overwrites_csv_export(
    spark, workspace, tmp_path
):
    first_csv = b"title,subtitle,id,ID,,a.`b,huge,metadata\n0042,,007,1.5,x,NA,9223372036854775808,1\n"
    second_csv = b"title,subtitle,id,id,metadata\n7,,+8,ignored\n"
    for run_name, bodies in {
        "earlier": [second_csv] * 3,
        "later": [first_csv, second_csv],
    }.items():
        data_dir = write_tables(
            tmp_path / run_name, {"source_fetches": make_fetch_rows(*bodies)}
        )
        cells_df = stage_typed_articles(spark, data_dir, work_dir=workspace.path)
    assert rows(cells_df.filter("id = '0'").drop("id")) == [
        ("", "string", None, None, "x"),
        ("ID", "float", None, 1.5, None),
        ("a.`b", "float", None, None, None),
        ("huge", "string", None, None, "9223372036854775808"),
        ("id", "integer", 7, None, None),
        ("metadata", "float", None, 1.0, None),
        ("subtitle", "float", None, None, None),
        ("title", "integer", 42, None, None),
    ]
    assert (
        dict(workspace.table("typed_articles").read().dtypes)["source_title"]
        == "bigint"
    )
    exported_rows = sorted(
        (row["id"], row["metadata"])
        for row in read_csv_records(workspace.folder("typed_csv/current"))
    )
    assert exported_rows == [
        ("0", "{'title': '0042 nan'}"),
        ("1", "{'title': '7 nan'}"),
    ]


def test_upsert_requests_are_batched_json_and_unchanged_by_rejected_load(
    spark, workspace, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables", {"articles": make_edge_case_tables()["articles"]}
    )
    export_upsert_requests(spark, data_dir, work_dir=workspace.path)
    export_upsert_requests(spark, data_dir, batch_size=40, work_dir=workspace.path)
    with pytest.raises(InvalidRecordsError, match="wrong_dimension: 105"):
        export_upsert_requests(
            spark, data_dir, encoder=HashEncoder(8), work_dir=workspace.path
        )
    requests = [
        json.loads(request)
        for _, request, _ in rows(workspace.table("upsert_requests").read())
    ]
    assert list(map(len, requests)) == [40, 40, 25]
    assert [record["id"] for request in requests for record in request] == list(
        map(str, range(105))
    )
    assert {tuple(record) for request in requests for record in request} == {
        ("id", "values", "metadata")
    }


@pytest.mark.parametrize(
    "job", [build_article_index, refresh_and_search], ids=lambda job: job.__name__
)
def test_batch_size_is_passed_to_encoder(spark, workspace, data_root, job):
    job(
        spark,
        f"{data_root}/sf0.001",
        encoder=BatchSizeEncoder(),
        batch_size=3,
        work_dir=workspace.path,
    )
    assert rows(workspace.index().read().selectExpr("max(embedding[0])")) == [(3,)]
