"""Tests for stored indexes: write validation, versioning, upserts and deletes."""

import pytest
from pyspark.sql.functions import explode, expr, sequence, size, spark_partition_id

from findling.encoders.hashing import HashEncoder
from findling.errors import (
    DuplicateIdError,
    EncoderMismatchError,
    InvalidRecordsError,
    NotPublishedError,
    WriteConflictError,
)
from findling.operators.records import RECORD_SCHEMA
from findling.sources import versioned
from findling.sources.index import IndexSpec
from tests.support import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    rows,
    count_scanned_rows,
    settings,
    get_shuffle_columns,
)

SPEC = IndexSpec(dimension=2)


def records(spark, *entries):
    return spark.createDataFrame(
        [(key, vector, ("title",)) for key, vector in entries], RECORD_SCHEMA
    )


def writes(spark, *entries):
    upsert_rows = [(key, [float(seq), 0.0], None, seq) for key, seq in entries]
    return spark.createDataFrame(upsert_rows, f"{RECORD_SCHEMA}, seq long")


def content(index, version=None):
    return dict(rows(index.read(version).selectExpr("id", "embedding[0]")))


@pytest.fixture
def index(spark, workspace):
    index = workspace.index("main")
    assert (
        index.rebuild(records(spark, ("a", [0.0, 1.0]), ("b", [0.0, 0.0])), SPEC) == 2
    )
    return index


def test_any_invalid_record_fails_write_and_preserves_current_version(spark, index):
    records_df = records(
        spark,
        ("good", [1.0, 0.0]),
        (None, [1.0, 0.0]),
        ("c", None),
        ("d", [1.0]),
        *(
            (str(element), [1.0, element])
            for element in (None, float("nan"), float("-inf"))
        ),
    )
    for write in (
        lambda: index.rebuild(records_df, SPEC),
        lambda: index.upsert(records_df),
    ):
        with pytest.raises(InvalidRecordsError, match="6 of 7 records") as exc_info:
            write()
        assert exc_info.value.reasons == {
            "bad_element": 3,
            "missing_id": 1,
            "missing_vector": 1,
            "wrong_dimension": 1,
        }
    assert index.describe() == (0, SPEC, 2)
    index.rebuild(records_df.filter("id = 'good'"), SPEC)
    assert content(index) == {"good": 1}


def test_late_and_duplicate_upserts_are_ignored(spark, index, either_size):
    first_batch_df = writes(spark, ("a", 5), ("a", 7), ("a", 7), ("c", 6))
    for batch_df in (
        first_batch_df,
        writes(spark, ("a", 2), ("c", 8), ("d", 1)),
        first_batch_df,
    ):
        index.upsert(batch_df, order_by="seq")
    assert rows(index.read().select("id", "last_seq", "metadata.title")) == [
        ("a", 7, None),
        ("b", None, "title"),
        ("c", 8, None),
        ("d", 1, None),
    ]
    assert content(index, version=1) == {"a": 7, "b": 0, "c": 6}
    assert index.spec() == SPEC


def test_ordered_upsert_pushes_down_min_seq_filter(spark, index):
    index.upsert(writes(spark, ("a", 5)), order_by="seq")
    winners_df = index.winners(writes(spark, ("a", 4), ("b", 9)), "seq")
    assert "GreaterThanOrEqual(last_seq,4)" in get_physical_plan(
        winners_df, "formatted"
    )
    assert rows(winners_df.select("id")) == [("b",)]


def test_ordered_upsert_scans_base_only_if_it_contains_ordered_writes(spark, index):
    index.upsert(writes(spark, ("a", 5)), order_by="seq")
    late_df = writes(spark, ("a", 4), ("b", 9))
    assert count_scanned_rows(index.winners(late_df, "seq"), "last_seq") == 1
    index.table.compact()
    assert rows(index.winners(late_df, "seq").select("id")) == [("b",)]
    index.roll_back(1)
    assert count_scanned_rows(index.winners(late_df, "seq"), "last_seq") == 1


def test_batch_is_not_scanned_for_min_seq_when_provided(spark, index):
    index.upsert(writes(spark, ("a", 5)), order_by="seq")
    failing_df = writes(spark, ("a", 4)).filter("assert_true(seq < 0) IS NULL")
    assert "GreaterThanOrEqual(last_seq,4)" in get_physical_plan(
        index.winners(failing_df, "seq", oldest=4), "formatted"
    )


def test_any_ordered_upsert_overwrites_unordered_write(spark, index, either_size):
    index.upsert(writes(spark, ("a", 9), ("b", 9)), order_by="seq")
    index.upsert(writes(spark, ("a", 8)).drop("seq"))
    index.upsert(writes(spark, ("a", 1), ("b", 1)), order_by="seq", oldest=1)
    assert content(index) == {"a": 1, "b": 9}


def test_column_added_by_upsert_is_read_from_later_appends(spark, workspace):
    table = workspace.table("log")
    table.overwrite(spark.range(2))
    table.replace_keys(
        spark.createDataFrame([(1, "changed")], "id long, note string"), "id"
    )
    table.append_batch(
        spark.createDataFrame([(2, "appended")], "id long, note string"), 0
    )
    assert rows(table.read_with_marks(having="note").select("id", "note")) == [
        (1, "changed"),
        (2, "appended"),
    ]


def test_records_stay_deleted_until_reinserted(spark, index, either_size, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    index.upsert(writes(spark, ("c", 1)).drop("seq"))
    index.delete(
        spark.createDataFrame([("a",), ("a",), ("c",), ("unknown",)], "id string")
    )
    assert content(index) == {"b": 0}
    index.upsert(writes(spark, ("c", 2)).drop("seq"))
    assert rows(index.read().selectExpr("id", "embedding[0]")) == [("b", 0), ("c", 2)]
    assert len(index.table.snapshot().changes) <= 2


def test_small_upsert_does_not_rewrite_or_shuffle_stored_vectors(spark, index):
    index.upsert(writes(spark, ("a", 1)), order_by="seq")
    assert index.table.snapshot().base == index.table.snapshot(0).base
    stored_side, _, changed_ids_side = get_physical_plan(index.read()).partition(
        "BroadcastExchange"
    )
    assert "BroadcastHashJoin" in stored_side
    assert "Exchange" not in stored_side
    assert "embedding" not in changed_ids_side


def test_large_upserts_bucket_index_once_and_reuse_base(spark, index):
    expected = {str(i): 0 for i in range(40)}
    index.rebuild(records(spark, *((key, [0.0, 1.0]) for key in expected)), SPEC)
    with settings(spark, LARGE_SCALE_CONF):
        index.upsert(writes(spark, ("1", 1)), order_by="seq")
        bucketed_snapshot = index.table.snapshot()
        index.upsert(writes(spark, ("2", 2), ("new", 3)), order_by="seq")
        index.upsert(writes(spark, ("2", 4), ("1", 0)), order_by="seq")
        index.delete(spark.createDataFrame([("3",)], "id string"))
        expected |= {"1": 1, "2": 4, "new": 3}
        del expected["3"]
        assert rows(index.read().selectExpr("id", "embedding[0]")) == sorted(
            expected.items()
        )
        assert index.table.snapshot().base == bucketed_snapshot.base
        assert "Bucketed: true" in get_physical_plan(index.read(), "formatted")
        # Only the vectors of changed rows are shuffled.
        assert (
            sum("embedding" in columns for columns in get_shuffle_columns(index.read()))
            == 1
        )

        bulk_updates = {str(i): 9 for i in range(20, 30)}
        index.upsert(writes(spark, *bulk_updates.items()), order_by="seq")
        assert index.table.snapshot().changes == {}
        assert rows(index.read().selectExpr("id", "embedding[0]")) == sorted(
            (expected | bulk_updates).items()
        )
    assert spark.catalog.listTables() == []


def test_initial_load_of_any_size_is_written_once(spark, workspace, either_size):
    index = workspace.indexes.create("fresh", SPEC)
    index.upsert(writes(spark, ("a", 1), ("b", 2)), order_by="seq")
    assert index.table.retired_folders(keep_versions=1) == []
    index.upsert(writes(spark, ("a", 3), ("b", 0)), order_by="seq")
    assert content(index) == {"a": 3, "b": 2}


def test_compaction_preserves_records_and_retires_old_folders(spark, index):
    index.upsert(writes(spark, ("a", 1)), order_by="seq")
    assert index.table.retired_folders(keep_versions=1) == []
    old_snapshot = index.table.snapshot()
    index.table.compact()
    assert (content(index), index.spec()) == ({"a": 1, "b": 0}, SPEC)
    assert index.table.retired_folders(keep_versions=2) == []
    expected_folders = sorted(
        f"{index.path}/{folder}"
        for folder in (*old_snapshot.base, *old_snapshot.changes)
    )
    assert index.table.retired_folders(keep_versions=1) == expected_folders


def test_append_batch_is_idempotent_and_limits_folder_count(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_APPENDED_FOLDERS", 3)
    table = workspace.table("log")
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(i,) for i in range(5)]
    assert len(table.snapshot().base) == 3


def test_upsert_rejects_duplicate_ids_without_order_by(spark, index):
    with pytest.raises(DuplicateIdError, match="'a' comes 2 times"):
        index.upsert(writes(spark, ("a", 1), ("a", 2)))


def test_rebuild_rejects_duplicate_ids(spark, index):
    with pytest.raises(DuplicateIdError, match="'c' comes 2 times"):
        index.rebuild(records(spark, ("c", [1.0, 0.0]), ("c", [2.0, 0.0])), SPEC)
    assert content(index) == {"a": 0, "b": 0}


def test_late_upsert_does_not_restore_deleted_record_after_compaction(
    spark, index, either_size
):
    index.upsert(writes(spark, ("a", 9)), order_by="seq")
    for _ in range(2):
        index.delete(spark.createDataFrame([("a",)], "id string"))
    index.table.compact()
    index.upsert(writes(spark, ("a", 3), ("a", 9)), order_by="seq")
    assert content(index) == {"b": 0}
    index.upsert(writes(spark, ("a", 10)), order_by="seq")
    assert content(index) == {"a": 10, "b": 0}


def test_delete_wins_seq_tie_and_applies_to_late_arriving_id(
    spark, workspace, either_size
):
    def apply_batch(upserts, deletes):
        deletes_df = writes(spark, *deletes).selectExpr("id", "seq", "true AS gone")
        batch_df = (
            writes(spark, *upserts)
            .selectExpr("*", "false AS gone")
            .unionByName(deletes_df, allowMissingColumns=True)
        )
        index.apply_writes(batch_df, "seq", "gone")

    index = workspace.indexes.create("fresh", SPEC)
    apply_batch(
        upserts=[("tied", 5), ("back", 7), ("tied later", 2)],
        deletes=[("tied", 5), ("back", 6), ("unknown", 8)],
    )
    assert content(index) == {"back": 7, "tied later": 2}
    apply_batch(
        upserts=[("unknown", 8), ("tied", 6)], deletes=[("back", 3), ("tied later", 2)]
    )
    assert content(index) == {"back": 7, "tied": 6}
    assert (index.version(), index.read().columns) == (
        2,
        ["id", "embedding", "metadata", "last_seq"],
    )


def test_upsert_after_rollback_ignores_reverted_writes(spark, index):
    index.upsert(writes(spark, ("a", 9), ("c", 9)), order_by="seq")
    with pytest.raises(NotPublishedError):
        index.roll_back(7)
    index.roll_back(0)
    index.upsert(writes(spark, ("a", 1)), order_by="seq")
    assert (content(index), index.spec()) == ({"a": 1, "b": 0}, SPEC)


def test_join_with_many_changed_keys_spreads_hot_key_across_partitions(
    spark, workspace
):
    table = workspace.table("articles")
    table.overwrite(
        spark.range(4000).selectExpr("IF(id % 10 = 0, id, -1) AS url", "id")
    )
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        table.replace_keys(
            spark.range(0, 100, 10).selectExpr("id AS url", "-id AS id"), "url"
        )
        partition_sizes = [
            count
            for _, count in rows(table.read().groupBy(spark_partition_id()).count())
        ]
        assert rows(table.read().filter("url = 20")) == [(20, -20)]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2000


def test_rollback_republishes_earlier_version(spark, index):
    index.upsert(writes(spark, ("a", 1)), order_by="seq")
    pre_rollback_df = index.read()
    index.roll_back(0)
    assert (index.version(), content(index)) == (2, {"a": 0, "b": 0})
    assert rows(pre_rollback_df.selectExpr("id", "embedding[0]")) == [
        ("a", 1),
        ("b", 0),
    ]


def test_history_matches_every_version_across_operation_types(
    spark, index, either_size, monkeypatch
):
    def extract_first_element(df):
        return df.withColumn("element", expr("embedding[0]")).drop("embedding")

    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    index.rebuild(
        records(spark, *((key, [0.0, 1.0]) for key in "abcdefghijklmnop")), SPEC
    )
    index.upsert(writes(spark, ("a", 1), ("new", 2)), order_by="seq")
    index.delete(spark.createDataFrame([("a",), ("b",)], "id string"))
    index.upsert(writes(spark, ("a", 5)), order_by="seq")
    index.upsert(writes(spark, ("a", 4)), order_by="seq")
    index.upsert(writes(spark, ("new", 6)).drop("seq"))
    index.roll_back(2)
    index.roll_back(4)
    index.table.compact()
    index.upsert(writes(spark, ("b", 7)), order_by="seq")

    columns = ["id", "element", "last_seq"]
    history_df = index.read_history(1, extract_first_element)
    per_version_df = history_df.select(
        explode(sequence("first_version", "last_version")), *columns
    )
    assert rows(per_version_df) == [
        (version, *record)
        for version in range(1, 11)
        for record in rows(
            extract_first_element(index.read_with_last_seq(version)).select(columns)
        )
    ]


def test_history_does_not_shuffle_vectors_when_changed_ids_exceed_broadcast_threshold(
    spark, index
):
    index.upsert(writes(spark, ("a", 1)), order_by="seq")
    with settings(spark, LARGE_SCALE_CONF):
        history_df = index.read_history(
            0, lambda df: df.withColumn("n", size("embedding")).drop("embedding")
        )
        assert "Broadcast" not in get_physical_plan(history_df)
        assert "ShuffledHashJoin" in get_physical_plan(history_df)
        assert not any(
            "embedding" in columns for columns in get_shuffle_columns(history_df)
        )
        assert rows(history_df.select("id", "first_version", "last_version")) == [
            ("a", 0, 0),
            ("a", 1, 1),
            ("b", 0, 1),
        ]


def test_changes_against_stale_version_raise_write_conflict(spark, index):
    _, draft = index.table.write_changes(records(spark, ("a", [1.0, 1.0])), "id")
    index.reset(SPEC)
    with pytest.raises(WriteConflictError):
        index.table.publish_changes(draft)
    assert content(index) == {}


def test_version_count_increments_with_each_commit(workspace):
    index = workspace.index()
    for expected in range(10):
        assert index.table.n_versions() == expected
        index.reset(SPEC)


def test_store_lists_and_opens_only_published_indexes(spark, workspace, index):
    workspace.index("unfinished").stage(records(spark, ("a", [1.0, 1.0])), SPEC)
    workspace.indexes.create("empty-one", IndexSpec(64))
    assert workspace.indexes.names() == ["empty-one", "main"]
    assert workspace.indexes.open("empty-one").describe() == (0, IndexSpec(64), 0)
    with pytest.raises(NotPublishedError):
        workspace.indexes.open("unfinished")
    with pytest.raises(ValueError, match="not a valid index name"):
        workspace.index("../elsewhere")


def test_index_rejects_mismatched_encoder(workspace):
    index = workspace.indexes.create("hashed", IndexSpec.of(HashEncoder(8)))
    index.read_for(HashEncoder(8))
    with pytest.raises(EncoderMismatchError):
        index.read_for(HashEncoder(16))
