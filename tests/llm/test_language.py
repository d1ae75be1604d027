"""Tests for language identification. The small corpora use synthetic languages."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from findling.errors import FindlingError
from findling.llm.jobs import identify_languages
from findling.llm.language import LanguageModel
from findling.llm.svm import fit_svm, predict_one_vs_one
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_by_id, generate_text, table
from tests.support import rows, read_table_rows

_NORDIC = ["ska", "ver", "hol", "den", "ing"]
_IBERIAN = ["ora", "mi", "que", "pa", "lu"]
SYLLABLES = {
    "da": [*_NORDIC, "øj", "æg"],
    "nb": [*_NORDIC, "øy", "kk"],
    "sv": [*_NORDIC, "öj", "ck"],
    "es": [*_IBERIAN, "ña", "ón"],
    "pt": [*_IBERIAN, "nha", "ão"],
    "zz": ["語", "本", "の", "は"],
}


def make_language_samples(start_id, n_samples, n_words=25):
    langs = list(SYLLABLES)
    return [
        (n, generate_text(n, n_words, SYLLABLES[langs[n % 6]]), langs[n % 6])
        for n in range(start_id, start_id + n_samples)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [
        (-1, None, "xx"),
        (-2, "123 ...", "yy"),
        (-3, "unlabelled", None),
    ]
    return LanguageModel.train(
        table(spark, make_language_samples(0, 600) + invalid_samples),
        examples_per_language=30,
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.languages == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt"],
        "zz": ["zz"],
    }
    assert len(model.weights) == 3 + 3 + 1
    predictions = model.identify(
        table(spark, make_language_samples(1000, 300))
    ).collect()
    assert all(row.lang in model.languages[row.family] for row in predictions)
    assert sum(row.lang == row.lang_pred for row in predictions) >= 297


def test_edge_case_documents_get_known_language_only_if_they_contain_letters(
    model, odd_docs
):
    predictions = model.identify(odd_docs).collect()
    assert sorted(row.doc_id for row in predictions) == [
        doc_id for doc_id, *_ in sort_by_id(EDGE_CASE_DOCUMENTS)
    ]
    for row in predictions:
        assert row.found == "mine"
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.family, row.score) == ("und", None, 0)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mostly_spanish = f"{generate_text(1, 3000, SYLLABLES['sv'])} {generate_text(2, 100_000, SYLLABLES['es'])}"
    texts = pa.array(["øj", mostly_spanish, "12 ½ _", "ão", None])
    batch_predictions = model.predict(texts).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions[1:3]] == ["es", "und"]
    assert batch_predictions == [
        model.predict(texts[i : i + 1]).to_pylist()[0] for i in range(len(texts))
    ]


def test_training_handles_zero_or_one_label(spark, no_docs):
    docs_df = table(spark, [(1, "some words", "en"), (2, None, "fr")])
    assert (
        rows(
            LanguageModel.train(no_docs).identify(docs_df).select("lang_pred", "score")
        )
        == [("und", 0)] * 2
    )
    assert rows(
        LanguageModel.train(docs_df).identify(docs_df).select("lang_pred", "score")
    ) == [("en", 1), ("und", 0)]
    assert rows(LanguageModel.train(docs_df).identify(no_docs)) == []


def test_training_rejects_too_many_labels(spark):
    with pytest.raises(FindlingError, match="families"):
        LanguageModel.train(
            table(spark, [(n, "text", f"label {n}") for n in range(200)])
        )


def test_svm_minimizes_squared_hinge_objective():
    rng = np.random.default_rng(0)
    labels = np.tile([1, -1], 100)
    features = np.float32(
        0.3 * (rng.normal(size=(200, 5)) + labels[:, None] * [1, 0.5, 0, 0, 0])
    )
    weights = fit_svm(features, labels, cost=1.0)
    hinge_losses = np.maximum(0, 1 - labels * (features @ weights))
    assert weights == pytest.approx(2 * (hinge_losses * labels) @ features, abs=0.1)


def test_one_vs_one_breaks_cyclic_ties_by_worst_case_margin():
    predictions, margins = predict_one_vs_one(
        np.array([[1.0, -2.0, 3.0], [0.0, 0.0, 0.0], [-1.0, -0.1, -0.2]]), 3
    )
    assert (predictions.tolist(), margins.tolist()) == ([1, 0, 2], [-1.0, 0.0, 0.1])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents = read_table_rows(data_dir, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    predictions = rows(identify_languages(spark, data_dir))
    predicted_labels = {
        doc_id: lang for doc_id, is_held_out, lang, *_ in predictions if is_held_out
    }
    assert len(predictions) == len(documents)
    assert predicted_labels.keys() == true_labels.keys()
    assert sum(
        predicted_labels[doc_id] == lang for doc_id, lang in true_labels.items()
    ) >= 0.97 * len(true_labels)

    masked_documents = [
        row | {"lang": "xx", "source": None} if row["doc_id"] in true_labels else row
        for row in documents
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_documents), tmp_path / "documents.parquet"
    )
    assert rows(identify_languages(spark, str(tmp_path))) == predictions
