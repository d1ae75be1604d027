"""Tests for weekly index version totals and the number of rows scanned to compute them."""

from datetime import date, timedelta

from findling.plans.maintenance import weekly_index_versions
from tests.odd_tables import MONDAY, write_tables
from tests.support import rows, count_scanned_rows


def record(record_id, checksum):
    return {"id": record_id, "embedding": [checksum] + [0.0] * 383}


def upsert(week_offset, seq, record_id, checksum):
    return {
        **record(record_id, checksum),
        "seq": seq,
        "received_at": MONDAY + timedelta(weeks=week_offset),
    }


def test_totals_for_all_versions_scan_each_stored_vector_once(spark, tmp_path):
    records = [record(str(i), 1.0) for i in range(50)]
    upserts = [upsert(week, week, str(week), 2.0) for week in range(3)]
    data_dir = write_tables(
        tmp_path, {"vector_records": records, "vector_upserts": upserts}
    )
    totals_df = weekly_index_versions(spark, data_dir)
    assert count_scanned_rows(totals_df, "embedding") == 53
    assert rows(totals_df.drop("week_start")) == [
        (version, 50, version, 50 + version) for version in range(4)
    ]


def test_totals_handle_empty_initial_index_and_late_duplicate_and_invalid_upserts(
    spark, tmp_path, either_size
):
    upserts = [
        *[upsert(0, 5, "a", 2.0**100)] * 2,
        upsert(0, 1, "b", 1.0),
        upsert(1, 9, None, 7.0),
        upsert(1, 10, "b", None),
        upsert(2, 4, "a", 7.0),
        upsert(3, 6, "a", 2.0),
        upsert(3, 2, "c", 4.0),
    ]
    data_dir = write_tables(
        tmp_path,
        {"vector_records": [record("a", float("nan"))], "vector_upserts": upserts},
    )
    # Check idempotency: the second run starts with the first run's versions already in the work directory.
    for _ in range(2):
        assert rows(
            weekly_index_versions(spark, data_dir, work_dir=str(tmp_path / "work"))
        ) == [
            (0, None, 0, 0, 0.0),
            (1, date(2025, 4, 7), 2, 2, 2.0**100),
            (2, date(2025, 4, 21), 2, 2, 2.0**100),
            (3, date(2025, 4, 28), 3, 3, 7.0),
        ]
