"""Jobs for incremental index updates and for auditing loads and indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, sequence

from findling.defaults import INDEX_NAME
from findling.errors import FindlingError
from findling.functions.times import in_utc_week, utc_week
from findling.operators.audits import (
    summarize_index_health,
    load_audit,
    preview_merge,
    find_text_mismatches,
    find_orphaned_records,
)
from findling.operators.records import split_by_validity
from findling.plans.common import (
    UPSERT_COLUMNS,
    job,
    listing,
    read_records_for_write,
    read_valid_records,
    read_valid_upserts,
)
from findling.runtime import alongside, repartition_if_small
from findling.sources.index import IndexSpec
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace


@job
def upsert_vector_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge pending upserts into the stored index by id and quarantine invalid rows.

    The index is initialized from ``vector_records``. For each id, the valid ``vector_upserts`` row with the
    highest ``seq`` replaces the whole record. Returns one row per id, with that ``seq`` as ``last_seq``, or
    null if the id was not upserted.
    """
    workspace = Workspace(spark, work_dir)
    records, invalid_records = split_by_validity(
        read_table(spark, data_dir, "vector_records")
    )
    upserts, invalid_upserts = split_by_validity(
        read_table(spark, data_dir, "vector_upserts")
    )
    index = workspace.index()
    with alongside(
        spark,
        workspace.set_aside,
        "records",
        invalid_upserts.unionByName(invalid_records, allowMissingColumns=True),
    ):
        index.rebuild(repartition_if_small(records, "id"), IndexSpec())
    index.upsert(upserts.select(*UPSERT_COLUMNS), order_by="seq")
    return listing(index.read()).select(
        "id", "title", "publication", "checksum", "last_seq"
    )


@job
def weekly_index_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_weeks: int = 520,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish one index version per week of received upserts, then read back and aggregate every version.

    Version 0 is ``vector_records``. Weeks start on Monday in UTC, and a late-arriving upsert never overwrites
    a higher ``seq``. Returns one row per version, with its total and upserted record counts.
    Each week is a separate load, so upserts from more than ``max_weeks`` distinct weeks raise ``FindlingError``.
    """
    upserts = read_valid_upserts(spark, data_dir)
    min_seq_by_week = dict(
        upserts.groupBy(utc_week("received_at")).agg(F.min("seq")).take(max_weeks + 1)
    )
    weeks = sorted(min_seq_by_week)
    if len(weeks) > max_weeks:
        raise FindlingError(
            f"the upserts were received in more than {max_weeks} different weeks"
        )

    index = Workspace(spark, work_dir).index()
    index.rebuild(read_records_for_write(spark, data_dir), IndexSpec())
    first_version = index.version()
    for week in weeks:
        weekly_upserts = upserts.filter(in_utc_week("received_at", week)).select(
            *UPSERT_COLUMNS
        )
        index.upsert(weekly_upserts, order_by="seq", oldest=min_seq_by_week[week])

    # Aggregate records once per version range, then explode each subtotal to every version in its range.
    subtotals = (
        index.read_history(first_version, listing)
        .groupBy("first_version", "last_version")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(last_seq) AS n_upserted"),
            expr("sum(checksum) AS checksum"),
        )
        .withColumn("version_no", explode(sequence("first_version", "last_version")))
        .withColumn("version_no", col("version_no") - first_version)
    )
    # Empty versions have no subtotal but must still appear in the output.
    versions = spark.range(0, len(weeks) + 1, numPartitions=1).toDF("version_no")
    return (
        versions.unionByName(subtotals, allowMissingColumns=True)
        .groupBy("version_no")
        .agg(
            get(lit([None, *weeks]).cast("array<date>"), "version_no").alias(
                "week_start"
            ),
            expr("coalesce(sum(n_records), 0) AS n_records"),
            expr("coalesce(sum(n_upserted), 0) AS n_upserted"),
            expr("coalesce(sum(checksum), 0D) AS checksum"),
        )
    )


@job
def roll_back_index(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Roll back a load by republishing an earlier index version, and return the before and after snapshots.

    Publishes ``vector_records`` and then ``vector_upserts``, and restores ``version``, by default the one before the
    upserts. Unknown versions are rejected, and no records are copied. Returns one row per ``phase`` and record.
    """
    indexes = Workspace(spark, work_dir).indexes

    def read_published_snapshot(phase: str) -> DataFrame:
        records = listing(indexes.open(INDEX_NAME).read_with_last_seq())
        return records.select(
            lit(phase).alias("phase"),
            "id",
            "title",
            "publication",
            "checksum",
            "last_seq",
        )

    index = indexes.index(INDEX_NAME)
    index.rebuild(read_records_for_write(spark, data_dir), IndexSpec())
    pre_upsert_version = index.version()
    index.upsert(
        read_valid_upserts(spark, data_dir).select(*UPSERT_COLUMNS), order_by="seq"
    )
    before_rollback = read_published_snapshot("before")
    index.roll_back(pre_upsert_version if version is None else version)
    return before_rollback.union(read_published_snapshot("after"))


@job
def prune_withdrawn_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Delete the records of articles withdrawn since last week and return the remaining records.

    An article is withdrawn if its ``source_id`` appears only in ``prior_articles``. Its records are matched by
    text and are retained if a current article has the same text. Writes the deleted ids to ``deleted_ids``.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.index()
    index.rebuild(read_records_for_write(spark, data_dir), IndexSpec())
    exports = read_table(spark, data_dir, "prior_articles"), read_table(
        spark, data_dir, "articles"
    )
    index.delete(
        workspace.store("deleted_ids", find_orphaned_records(index.read(), *exports))
    )
    return listing(index.read()).select("id", "title", "checksum")


@job
def validate_vector_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Validate pending upserts, writing valid rows to ``valid_upserts`` and quarantining invalid ones.

    Returns one row per ``seq`` in ``vector_upserts``. ``reason`` is the first failed check (missing_id,
    missing_vector, wrong_dimension, bad_element), or null for valid rows.
    """
    workspace = Workspace(spark, work_dir)
    upserts = read_table(spark, data_dir, "vector_upserts").selectExpr(
        "*", "array_size(embedding) AS n_elements"
    )
    valid_upserts, invalid_upserts = (
        df.dropDuplicates(["seq"]) for df in split_by_validity(upserts)
    )
    workspace.set_aside("vector_upserts", invalid_upserts)
    stored_upserts = workspace.store("valid_upserts", valid_upserts)
    results = stored_upserts.unionByName(
        workspace.quarantine("vector_upserts").read(), allowMissingColumns=True
    )
    return results.select("seq", "id", "n_elements", "reason")


@job
def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the pending upserts without writing anything.

    Returns one row per id in the merged index, with its ``action``: kept, inserted, unchanged or replaced.
    ``vector_shift`` is the distance between the old and new vectors.
    """
    return preview_merge(
        read_valid_records(spark, data_dir), read_valid_upserts(spark, data_dir)
    )


@job
def audit_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows sent in each upsert batch with the records applied to the index.

    Returns one row per ``batch_id`` in ``vector_upserts``. Input rows are counted as duplicate deliveries,
    invalid, superseded by a later write to the same id, or effective. The four counts sum to ``n_sent``.
    """
    return load_audit(read_table(spark, data_dir, "vector_upserts"))


@job
def describe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for the index dump, per publication and overall.

    Counts the records in ``vector_records`` with a missing title or an invalid, zero or non-unit vector,
    and computes the mean and maximum L2 norm. ``is_total`` marks the grand total row.
    """
    return summarize_index_health(read_table(spark, data_dir, "vector_records"))


@job
def reconcile_index_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and orphaned texts in the index, comparing by text because ids are not stable.

    Returns one row per text whose count differs between ``articles`` and the valid ``vector_records``,
    with its ``status``: not_indexed, orphaned or count_differs.
    """
    return find_text_mismatches(
        read_table(spark, data_dir, "articles"), read_valid_records(spark, data_dir)
    )
