"""Audit reports for exports, indexes and loads. Each report reduces its input before shuffling or joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from findling.defaults import DIMENSION
from findling.functions.text import article_text, has_tokens, text_digest
from findling.functions.vectors import distance, is_valid_vector, vector_length
from findling.operators.joins import lookup_join
from findling.operators.positions import with_positions
from findling.operators.records import is_valid_record, latest_by_key
from findling.runtime import materialize

UNIT_NORM_TOLERANCE = 0.001


def profile_texts(articles: DataFrame, group_col: str = "publication") -> DataFrame:
    """Count the distinct texts and the articles with no title, no subtitle or no tokens in each group."""
    texts = articles.groupBy(group_col, article_text().alias("text")).agg(
        F.expr("count(*) AS n_articles"),
        F.expr("count_if(title IS NULL) AS n_no_title"),
        F.expr("count_if(subtitle IS NULL) AS n_no_subtitle"),
    )
    return texts.groupBy(group_col).agg(
        F.expr("sum(n_articles) AS n_articles"),
        F.expr("sum(n_no_title) AS n_no_title"),
        F.expr("sum(n_no_subtitle) AS n_no_subtitle"),
        F.sum(when(has_tokens("text"), 0).otherwise(col("n_articles"))).alias(
            "n_no_tokens"
        ),
        F.expr("count(*) AS n_distinct_texts"),
        F.expr("bigint(max(length(text))) AS max_chars"),
    )


def compute_id_drift(old_articles: DataFrame, new_articles: DataFrame) -> DataFrame:
    """Compare the positional id of each ``source_id`` across two exports, using the first row of any duplicates."""

    def get_first_occurrences(articles: DataFrame, prefix: str) -> DataFrame:
        digests = articles.select(
            "row_key", "source_id", text_digest(article_text()).alias("text")
        )
        return (
            with_positions(digests, ["row_key"])
            .filter("source_id IS NOT NULL")
            .groupBy("source_id")
            .agg(
                F.expr(f"string(min(position)) AS {prefix}_id"),
                F.expr(f"min_by(text, position) AS {prefix}_text"),
            )
        )

    return (
        get_first_occurrences(old_articles, "old")
        .join(get_first_occurrences(new_articles, "new"), "source_id", "full")
        .selectExpr(
            "source_id",
            "old_id",
            "new_id",
            """CASE WHEN old_id IS NULL THEN 'added'
                    WHEN new_id IS NULL THEN 'removed'
                    WHEN old_id = new_id THEN 'kept'
                    ELSE 'moved' END AS status""",
            "old_text != new_text AS text_changed",
        )
    )


def diff_index_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two index versions by title, returning the columns of ``new`` and a ``change`` for each id in either."""
    old_titles = old.selectExpr("id", "metadata.title AS _old_title", "true AS _in_old")
    change = """CASE WHEN _in_old IS NULL THEN 'added'
                     WHEN _in_new IS NULL THEN 'dropped'
                     WHEN _old_title <=> metadata.title THEN 'same'
                     ELSE 'replaced' END AS change"""
    return old_titles.join(
        new.selectExpr("*", "true AS _in_new"), "id", "full"
    ).selectExpr(*new.columns, change)


def find_orphaned_records(
    records: DataFrame, old_articles: DataFrame, new_articles: DataFrame
) -> DataFrame:
    """Return the ids of records whose text matches a removed article and no remaining article."""
    text = article_text().alias("text")
    old_sources, new_sources = (
        export.select("source_id").distinct() for export in (old_articles, new_articles)
    )
    removed_sources = old_sources.join(new_sources, "source_id", "left_anti")
    removed_articles = lookup_join(
        old_articles, removed_sources, "source_id", spread_by="row_key"
    )
    orphans = (
        removed_articles.select(text)
        .distinct()
        .join(new_articles.select(text).distinct(), "text", "left_anti")
    )
    return lookup_join(
        records.selectExpr("id", "metadata.title AS text"),
        orphans,
        "text",
        spread_by="id",
    ).select("id")


def find_text_mismatches(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Return the texts whose row counts differ between an export and an index."""
    exported = articles.select(
        article_text().alias("text"), lit(True).alias("is_article")
    )
    return (
        exported.union(records.selectExpr("metadata.title", "false"))
        .groupBy("text")
        .agg(
            F.expr("count_if(is_article) AS n_articles"),
            F.expr("count_if(NOT is_article) AS n_records"),
        )
        .filter("n_articles != n_records")
        .selectExpr(
            "*",
            """CASE WHEN n_records = 0 THEN 'not_indexed'
                    WHEN n_articles = 0 THEN 'orphaned'
                    ELSE 'count_differs' END AS status""",
        )
    )


def summarize_index_health(
    records: DataFrame, group_col: str = "publication", dimension: int = DIMENSION
) -> DataFrame:
    """Count untitled records and invalid, zero and non-unit vectors per group, with a grand total row."""
    norm = vector_length(
        when(is_valid_vector("embedding", dimension), col("embedding"))
    )
    count_exprs = {
        "n_records": "count(*)",
        "n_untitled": "count_if(title IS NULL)",
        "n_invalid": "count_if(length IS NULL)",
        "n_zero": "count_if(length = 0)",
        "n_not_unit": f"count_if(abs(length - 1) > {UNIT_NORM_TOLERANCE}D)",
    }
    group_stats = materialize(
        records.select(group_col, "metadata.title", norm.alias("length"))
        .groupBy(group_col)
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("sum(length) AS total_length"),
            F.expr("max(length) AS max_length"),
        )
    )
    totals = group_stats.selectExpr(
        "true AS is_total",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs),
        "sum(total_length) AS total_length",
        "max(max_length) AS max_length",
    )
    return totals.unionByName(
        group_stats.selectExpr("*", "false AS is_total"), allowMissingColumns=True
    ).selectExpr(
        "is_total",
        group_col,
        *count_exprs,
        "try_divide(total_length, n_records - n_invalid) AS mean_length",
        "max_length",
    )


def preview_merge(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Dry-run a merge of valid ``updates`` ordered by ``seq``, returning the action and vector shift for each id."""
    payload = "struct(embedding, metadata.title, publication)"
    latest_updates = latest_by_key(
        updates.selectExpr("id", "seq", f"{payload} AS new"), "id", "seq"
    )
    upsert_counts = materialize(
        updates.groupBy("id").agg(F.expr("count(DISTINCT seq) AS n_upserts"))
    )
    # Null out the payload of records with no update to avoid shuffling their vectors.
    existing = lookup_join(
        records, upsert_counts.selectExpr("id", "true AS touched"), "id", how="left"
    )
    existing = existing.selectExpr("id", f"IF(touched, {payload}, NULL) AS old")
    merged = existing.join(latest_updates.join(upsert_counts, "id"), "id", "full")
    action = """CASE WHEN new IS NULL THEN 'kept'
                     WHEN old IS NULL THEN 'inserted'
                     WHEN old <=> new THEN 'unchanged'
                     ELSE 'replaced' END AS action"""
    shift = distance(
        F.expr("IF(new IS NULL, NULL, old.embedding)"), "new.embedding"
    ).alias("vector_shift")
    return merged.select(
        "id", F.expr(action), F.expr("coalesce(n_upserts, 0) AS n_upserts"), shift
    )


def load_audit(upserts: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Count the duplicate, invalid, superseded and effective rows for each ``batch_id``."""
    writes = materialize(
        upserts.groupBy(
            "batch_id", "seq", "id", is_valid_record(dimension).alias("is_valid")
        ).count()
    )
    batch_counts = writes.groupBy("batch_id").agg(
        F.expr("sum(count) AS n_sent"),
        F.expr("count(*) AS n_writes"),
        F.expr("count_if(is_valid) AS n_valid"),
    )
    latest_writes = (
        writes.filter("is_valid")
        .groupBy("id")
        .agg(F.expr("max_by(batch_id, seq) AS batch_id"))
    )
    return (
        batch_counts.join(
            latest_writes.groupBy("batch_id").agg(F.expr("count(*) AS n_effective")),
            "batch_id",
            "left",
        )
        .fillna(0, "n_effective")
        .selectExpr(
            "batch_id",
            "n_sent",
            "n_sent - n_writes AS n_repeats",
            "n_writes - n_valid AS n_invalid",
            "n_valid - n_effective AS n_superseded",
            "n_effective",
        )
    )
