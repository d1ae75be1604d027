"""Tests for the text embedding encoders."""

import math

import numpy as np
import pytest

from findling.encoders.hashing import HashEncoder
from findling.encoders.sentence import SentenceEncoder
from findling.encoders.vocabulary import WordModelEncoder
from findling.errors import MissingModelError
from findling.plans.text_search import (
    SENTENCE_MODEL_SETTING,
    sentence_model_index_and_search,
)
from findling.runtime import BROADCAST_BYTES_SETTING
from tests.odd_tables import TEXTS, write_rows
from tests.sentence_model import WINDOW, write_sentence_model
from tests.support import reference_hash_vector, reference_tokenize, rows, settings

WORD_VECTORS = {
    "ethics": [3.0, 0.0],
    "ai": [0.0, 4.0],
    "in": [-1.0, 1.0],
    "filler": [0.0, 0.5],
    "fine": [1.0, 1.0],
}


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(enumerate(TEXTS), "number int, text string")


def word_model(spark, vectors):
    return WordModelEncoder(
        spark.createDataFrame(vectors.items(), "token string, embedding array<float>"),
        2,
    )


def approx_unit_vector(vector):
    return pytest.approx(vector / (np.linalg.norm(vector) or 1), abs=1e-6)


@pytest.mark.parametrize("batch_size", [1, 100])
def test_hash_embeddings_are_independent_of_batch_size(texts, batch_size):
    embedded_df = HashEncoder().embed(texts, "text", batch_size).drop("text")
    assert rows(embedded_df) == [
        (n, None if text is None else list(reference_hash_vector(text)))
        for n, text in enumerate(TEXTS)
    ]


def test_rejects_zero_batch_size(texts):
    with pytest.raises(ValueError, match="batch size"):
        HashEncoder().embed(texts, "text", 0)


@pytest.mark.parametrize(
    "budget", ["0", "300", "1000000"], ids=["joined", "partly joined", "broadcast"]
)
def test_word_model_embeddings_are_independent_of_broadcast_threshold(
    spark, texts, budget
):
    with settings(spark, {BROADCAST_BYTES_SETTING: budget}):
        encoder = word_model(
            spark, {**WORD_VECTORS, "nan": [1.0, math.nan], "what": [1.0]}
        )
        embedded_rows = rows(encoder.embed_with_coverage(texts.dropna(), "text"))
    assert len(embedded_rows) == len(TEXTS) - 1
    for _, text, vector, n_tokens, n_known in embedded_rows:
        known_vectors = [
            WORD_VECTORS[token]
            for token in reference_tokenize(text)
            if token in WORD_VECTORS
        ]
        assert (n_tokens, n_known) == (
            len(reference_tokenize(text)),
            len(known_vectors),
        )
        assert vector == approx_unit_vector(np.sum([[0, 0], *known_vectors], axis=0))


def test_encoder_name_depends_on_weights_but_not_row_order(spark):
    reordered = dict(reversed(WORD_VECTORS.items()))
    modified = {**WORD_VECTORS, "ai": [0.0, 5.0]}
    assert (
        word_model(spark, reordered).name
        == word_model(spark, WORD_VECTORS).name
        != word_model(spark, modified).name
    )


def test_missing_or_empty_word_model_raises(spark, tmp_path):
    path = str(tmp_path / "model_tokens.parquet")
    with pytest.raises(MissingModelError, match="no word model"):
        WordModelEncoder.from_path(spark, path)
    write_rows(tmp_path, "model_tokens", [{"token": "short", "embedding": [1.0]}])
    with pytest.raises(MissingModelError, match="no valid vector"):
        WordModelEncoder.from_path(spark, path)


def test_sentence_model_ignores_padding_and_does_not_truncate_long_texts(tmp_path):
    vectors = write_sentence_model(tmp_path)
    input_texts = ["Ethics in AI", "", "filler " * 100 + "ethics", "what is this"]
    for text, vector in zip(
        input_texts, SentenceEncoder(str(tmp_path)).load()(input_texts), strict=True
    ):
        words = text.lower().split()
        n_windows = max(1, math.ceil(len(words) / (WINDOW - 1)))
        assert vector == approx_unit_vector(
            n_windows * vectors["[CLS]"]
            + sum(vectors.get(word, vectors["[UNK]"]) for word in words)
        )


def test_indexes_and_searches_articles_with_sentence_model(spark, tmp_path):
    write_sentence_model(tmp_path / "model")
    titles = ["filler", "ai in", "what is"]
    write_rows(
        tmp_path,
        "articles",
        [
            {"row_key": n, "title": t, "subtitle": "ethics"}
            for n, t in enumerate(titles)
        ],
    )
    write_rows(
        tmp_path,
        "saved_questions",
        [{"question_id": 1, "query_text": "Ethics in AI"}, {"question_id": 2}],
    )
    with settings(spark, {SENTENCE_MODEL_SETTING: str(tmp_path / "model")}):
        matches = rows(sentence_model_index_and_search(spark, str(tmp_path)))
    assert len(matches) == 3
    assert matches[0] == (1, 1, "1", 1.0, "ai in ethics")


def test_missing_sentence_model_raises(spark, tmp_path):
    with pytest.raises(MissingModelError, match=SENTENCE_MODEL_SETTING):
        sentence_model_index_and_search(spark, str(tmp_path))
    with pytest.raises(MissingModelError, match="no sentence model at"):
        sentence_model_index_and_search(
            spark, str(tmp_path), model_path=str(tmp_path / "absent")
        )
