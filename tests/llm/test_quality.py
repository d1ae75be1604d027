"""Tests for boilerplate line removal and text quality metrics."""

from collections import Counter

from findling.llm.jobs import evaluate_quality
from findling.llm.jobs_sql import QUALITY_RESULTS_SQL
from findling.llm.quality import QualityThresholds, apply_quality_rules
from findling.runtime import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_by_id,
    generate_text,
    table,
    words_of,
)
from tests.support import (
    assert_same_table,
    sort_nulls_first,
    get_physical_plan,
    rows,
    run_sql,
    settings,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FOOTER = "Écrivez-nous and follow us for more"


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_computes_metrics_and_preserves_edge_case_documents(odd_docs):
    result = apply_quality_rules(odd_docs)
    assert result.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert rows(
        result.selectExpr("doc_id", "text", "host", *METRIC_COLUMNS, "NOT kept")
    ) == sort_nulls_first(
        (
            doc_id,
            text,
            "mine",
            *reference_quality_metrics(text),
            reference_quality_metrics(text)[-1],
        )
        for doc_id, text, *_ in sort_by_id(EDGE_CASE_DOCUMENTS)
    )


def test_removes_only_lines_repeated_across_documents_of_same_host(spark, either_size):
    def make_page(doc_id, source, footer=FOOTER, n_words=30):
        return (
            doc_id,
            f"{generate_text(doc_id, n_words)}\n\n{footer}\nend {doc_id}",
            "en",
            source,
        )

    footer_variant = f" {FOOTER.upper().replace(' ', '  ')}\r"
    above_threshold = [
        make_page(n, "busy", footer_variant if n % 2 else FOOTER) for n in range(5)
    ]
    above_threshold += [make_page(n, None) for n in range(5, 11)]
    mostly_boilerplate = [make_page(20, "busy", n_words=4)]
    at_threshold = [make_page(n, "quiet") for n in range(30, 34)] + [
        make_page(34, "quiet", f"{FOOTER}\n{FOOTER}", 90)
    ]
    duplicates = [(n, generate_text("copied", 30), "en", "busy") for n in range(40, 60)]
    result = apply_quality_rules(
        table(spark, above_threshold + mostly_boilerplate + at_threshold + duplicates)
    )
    assert rows(
        result.select("doc_id", "text", "n_lines_removed", "base_failed", "kept")
    ) == [
        *(
            (n, f"{generate_text(n, 30)}\n\nend {n}", 1, False, True)
            for n, *_ in above_threshold
        ),
        (20, f"{generate_text(20, 4)}\n\nend 20", 1, False, False),
        *((n, text, 0, False, True) for n, text, *_ in at_threshold + duplicates),
    ]


def test_threshold_scales_with_host_size_and_mostly_boilerplate_documents_are_rejected(
    spark,
):
    footers = [generate_text("notice", 90)] * 30 + [FOOTER] * 10 + [""] * 60
    documents = [
        (n, f"{generate_text(n, 12)}\n{footer}", "en", "a")
        for n, footer in enumerate(footers)
    ]
    result = apply_quality_rules(
        table(spark, documents), limits=QualityThresholds(max_line_share=0.2)
    )
    assert rows(result.groupBy("n_lines_removed", "kept").count()) == [
        (0, True, 70),
        (1, False, 30),
    ]


def test_default_threshold_is_max_of_five_and_one_in_500_host_documents(spark):
    notice = generate_text("notice", 8)
    footers = [("large", notice)] * 9 + [("large", FOOTER)] * 8 + [("large", "")] * 3983
    footers += [("small", notice)] * 6 + [("small", FOOTER)] * 5
    documents = [
        (n, f"{generate_text(n, 8)}\n{footer}", "en", host)
        for n, (host, footer) in enumerate(footers)
    ]
    result = apply_quality_rules(table(spark, documents)).filter("NOT base_failed")
    assert rows(result.groupBy("source", "n_lines_removed", "kept").count()) == [
        ("large", 0, True, 8),
        ("large", 1, False, 9),
        ("small", 0, True, 5),
        ("small", 1, False, 6),
    ]


def test_small_boilerplate_set_avoids_join_even_when_many_documents_match(spark):
    docs = table(
        spark, [(n, f"{generate_text(n, 30)}\n{FOOTER}", "en", "a") for n in range(200)]
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        result = apply_quality_rules(docs)
    assert "Join" not in get_physical_plan(result)
    assert rows(result.select("doc_id", "text", "kept")) == [
        (n, generate_text(n, 30), True) for n in range(200)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert rows(apply_quality_rules(no_docs)) == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_table(
        evaluate_quality(spark, data_dir).toArrow(),
        run_sql(data_dir, QUALITY_RESULTS_SQL),
    )
