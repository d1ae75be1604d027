"""Tests for text preparation, row numbering and metadata serialization."""

import math
import sys
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from findling.encoders.vocabulary import WordModelEncoder
from findling.functions.literals import decode_metadata, encode_metadata
from findling.functions.text import has_tokens, preview, tokenize, tokens
from findling.learning.token_weights import token_weights
from findling.operators.positions import with_positions
from findling.operators.prepare import plan_batches, prepare
from findling.operators.text_search import find_frequent_searches
from tests.odd_tables import TEXTS
from tests.support import reference_tokenize, get_physical_plan, rows

NON_NULL_TEXTS = [text for text in TEXTS if text is not None]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(text,) for text in NON_NULL_TEXTS], "text string")


@pytest.mark.parametrize(
    ("filler", "expected"),
    [
        ("nan", ["a b", "a nan", "nan nan", " Null  "]),
        ("", ["a b", "a ", " ", " Null  "]),
    ],
)
def test_prepare_fills_nulls_concatenates_text_and_replaces_source_id(
    spark, filler, expected
):
    articles_df = spark.createDataFrame(
        [
            (40, 1, " Null ", ""),
            (7, 1, "a", None),
            (-3, 9, "a", "b"),
            (12, None, None, None),
        ],
        "row_key long, id int, title string, subtitle string",
    )
    assert rows(
        prepare(articles_df, filler=filler).select("id", "metadata.title")
    ) == list(zip("0123", expected))


def test_tokens_are_alphanumeric_runs_for_every_code_point(spark):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    assert tokenize(" ".join(assigned_chars)) == reference_tokenize(
        " ".join(assigned_chars)
    )
    chars_df = spark.createDataFrame(pa.table({"text": assigned_chars}))
    result = chars_df.select(
        "text", tokens("text").alias("tokens"), has_tokens("text").alias("any")
    ).toArrow()
    for text, actual_tokens, has_any in zip(*result.to_pydict().values()):
        assert (actual_tokens, has_any) == (
            reference_tokenize(text),
            bool(actual_tokens),
        )


def test_tokens_column_matches_reference_tokenizer(texts):
    assert rows(texts.select("text", tokens("text"))) == sorted(
        (text, reference_tokenize(text)) for text in NON_NULL_TEXTS
    )


def test_recent_unicode_letters_are_tokenized_consistently(spark, either_size):
    word = "\U00031350\U00031351"
    texts_df = spark.createDataFrame([(word,), (word,), ("other",)], "text string")
    assert dict(rows(token_weights(texts_df, 3)))[word] == pytest.approx(
        1 + math.log(4 / 3)
    )
    assert rows(find_frequent_searches(texts_df.toDF("query_text"), 0.5)) == [(word, 2)]
    encoder = WordModelEncoder(
        spark.createDataFrame([(word, [2.0])], "token string, embedding array<float>"),
        1,
    )
    embedded_df = encoder.embed_with_coverage(texts_df, "text").select(
        "n_known", "embedding"
    )
    assert rows(embedded_df) == [(0, [0.0]), (1, [1.0]), (1, [1.0])]


def test_preview_truncates_by_code_point_and_always_appends_ellipsis(texts):
    assert rows(texts.select("text", preview("text"))) == sorted(
        (text, f"{text[:50]}...") for text in NON_NULL_TEXTS
    )


def test_metadata_round_trip_is_lossless(texts):
    decoded_df = texts.withColumn("cell", encode_metadata("text")).select(
        decode_metadata("cell").alias("decoded")
    )
    assert rows(decoded_df.select("decoded.*")) == [
        (text, None) for text in sorted(NON_NULL_TEXTS)
    ]


def test_decode_metadata_does_not_execute_code(spark, tmp_path):
    # Synthetic inputs: a code injection attempt and an unpaired surrogate escape.
    cells = [
        (f"{{'title': open({str(tmp_path / 'ran')!r}, 'w').name}}",),
        (r"{'title': 'half \ud83d'}",),
    ]
    decoded_df = spark.createDataFrame(cells, "cell string").select(
        decode_metadata("cell").alias("decoded")
    )
    assert rows(decoded_df.select("decoded.*")) == [
        (None, "not_literal"),
        ("half \N{REPLACEMENT CHARACTER}", None),
    ]
    assert not (tmp_path / "ran").exists()


def test_decode_metadata_rejects_empty_set_call_as_non_literal(spark):
    cells_df = spark.createDataFrame(
        [("{'title': 'a', 'x': set()}",), (" {'title': 'set()'}",)], "cell string"
    )
    decoded_df = cells_df.select(decode_metadata("cell").alias("decoded"))
    assert rows(decoded_df.select("decoded.*")) == [
        (None, "not_literal"),
        ("set()", None),
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_positions_are_contiguous_and_partitions_balanced_with_skewed_keys(
    spark, n_partitions
):
    descending_df = spark.range(8999, -1, -1, n_partitions)
    skewed_df = descending_df.selectExpr(
        "id AS expected", "IF(id < 6000, id, id * id * id * id) AS key"
    )
    numbered_df = with_positions(skewed_df, ["key"])
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    partition_counts = rows(
        numbered_df.groupBy(spark_partition_id()).agg(
            expr("count_if(position = expected)")
        )
    )
    assert sum(n_correct for _, n_correct in partition_counts) == 9000
    assert (
        max(n_correct for _, n_correct in partition_counts)
        < 1.3 * 9000 / spark.sparkContext.defaultParallelism
    )


def test_weighted_positions_follow_code_point_order(texts):
    numbered_df = with_positions(
        texts.selectExpr("text", "length(text) AS size"), ["text"], weight="size"
    )
    sorted_texts = sorted(NON_NULL_TEXTS)
    assert rows(numbered_df.drop("size")) == [
        (text, sum(map(len, sorted_texts[:i]))) for i, text in enumerate(sorted_texts)
    ]


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, []), (1, [1]), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])],
)
def test_only_last_batch_can_be_partial(spark, n_rows, sizes):
    batches_df = plan_batches(spark.range(n_rows).selectExpr("2 * id AS row_key"))
    expected = [
        (batch_no, size, len(sizes)) for batch_no, size in enumerate(sizes, start=1)
    ]
    assert rows(batches_df.select("batch_no", "n_rows", "total_batches")) == expected
