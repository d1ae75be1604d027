"""Hierarchical language identification: predict the family first, then the language within that family."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, xxhash64

from findling.errors import FindlingError
from findling.llm.arrays import from_binary, mix64, lengths_to_offsets, to_binary
from findling.llm.corpus import (
    map_text_chunks,
    struct_array,
    select_texts,
    unnest_columns,
    nest_columns,
)
from findling.llm.svm import fit_svm, predict_one_vs_one
from findling.llm.words import CHUNK_BYTES, as_bytes, lower_case
from findling.runtime import DEFAULT_BROADCAST_BYTES

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000

# ISO 639 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "malayic": ("id", "ms"),
}

_PREDICTION_SCHEMA = "lang_pred string, family string, score double"
_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_NGRAM_MULTIPLIERS = (
    mix64(np.arange(1, _MAX_NGRAM_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MAX_CLASSIFIERS = DEFAULT_BROADCAST_BYTES // (4 * _N_FEATURES)
# Maps a margin of 1, typical of a training example, to a score of 0.98.
_SCORE_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-one SVM model with the trained ``languages`` per family and one row of ``weights`` per classifier.

    Classifiers for family pairs come first, followed by those for the language pairs within each family.
    """

    languages: dict[str, list[str]]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        label: str = "lang",
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        cost: float = 10.0,
    ) -> "LanguageModel":
        """Fit each binary SVM in its own task on the hashed byte 1- to 4-grams of the full texts.

        Samples at most ``examples_per_language`` texts per language by ``doc_id`` hash, and about as many per
        family. Rows with no label or no letters are ignored.
        """
        spark = docs.sparkSession
        labelled = select_texts(docs, lang=col(label).cast("string")).filter(
            r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
        )
        lang_counts = dict(
            labelled.groupBy("lang").count().limit(_MAX_CLASSIFIERS + 2).collect()
        )
        family_by_lang = {
            lang: name for name, members in families.items() for lang in members
        }
        languages = {}
        for lang in sorted(lang_counts):
            languages.setdefault(family_by_lang.get(lang, lang), []).append(lang)
        n_classifiers = sum(
            math.comb(len(group), 2) for group in (languages, *languages.values())
        )
        if n_classifiers > _MAX_CLASSIFIERS:
            raise FindlingError(
                f"these labels need over {_MAX_CLASSIFIERS} machines; group them into families"
            )
        if not n_classifiers:
            return cls(languages, np.empty((0, _N_FEATURES), np.float32))

        def fit_classifier(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
            examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
            features = from_binary(examples["features"], np.float32)[0].reshape(
                -1, _N_FEATURES
            )
            weights = fit_svm(features, examples["sign"].to_numpy(), cost)
            return pa.table(
                {"machine": [key[0].as_py()], "weights": [weights.tobytes()]}
            )

        quotas = spark.createDataFrame(
            _plan_classifier_examples(languages, examples_per_language)
        )
        train_set = (
            _sample_training_examples(labelled, lang_counts, examples_per_language)
            .join(broadcast(quotas), "lang")
            .filter("rank <= quota")
        )
        weights = np.zeros((n_classifiers, _N_FEATURES), np.float32)
        for classifier_id, weight_bytes in (
            train_set.groupBy("machine")
            .applyInArrow(fit_classifier, "machine long, weights binary")
            .collect()
        ):
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
        return cls(languages, weights)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``family``, and a ``score`` from 0 to 1 that increases with the minimum margins.

        Predictions depend only on the text and require no shuffle. Texts that are null or have no letters get ``und``,
        a null family and a score of 0, as do all texts if the model is empty. Exact ties resolve to the first label
        in language code order.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_text_chunks(
            lambda texts: model.value.predict(texts), _PREDICTION_SCHEMA, "text"
        )
        predictions = (
            nest_columns(docs)
            .select("row", "text", prediction.alias("found"))
            .select("row", "text", "found.*")
        )
        return unnest_columns(
            predictions,
            **{name: col(name) for name in predictions.columns if name != "row"},
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of :meth:`identify` for a batch of texts."""
        labels = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = extract_ngram_features(texts)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            n_classifiers = [
                math.comb(len(group), 2)
                for group in (self.languages, *self.languages.values())
            ]
            family_weights, *language_weights = np.split(
                self.weights, np.cumsum(n_classifiers)[:-1]
            )
            family_ids, family_margins = predict_one_vs_one(
                _margins(features, family_weights), len(self.languages)
            )
            for family_id, ((name, members), weights) in enumerate(
                zip(self.languages.items(), language_weights)
            ):
                rows = np.flatnonzero(has_letter & (family_ids == family_id))
                lang_ids, margins = predict_one_vs_one(
                    _margins(features[rows], weights), len(members)
                )
                labels[rows], family_names[rows] = (
                    np.array(members, object)[lang_ids],
                    name,
                )
                scores[rows] = _confidence(family_margins[rows]) * _confidence(margins)
        return struct_array(
            lang_pred=pa.array(labels, pa.string()),
            family=pa.array(family_names, pa.string()),
            score=scores,
        )


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed n-gram counts, ignoring case and ASCII non-letters."""
    encoded_texts = as_bytes(lower_case(texts))
    padding = b" " * (_MAX_NGRAM_LENGTH - 1)
    joined = padding.join([b"", *encoded_texts, padding]).translate(_LETTERS_ONLY_TABLE)
    offsets = lengths_to_offsets(
        np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
        + len(padding)
    )
    ngrams = np.ndarray(offsets[-1], "<u4", joined, strides=(1,))
    counts = np.zeros(len(encoded_texts) * _N_FEATURES, np.float32)
    for start in range(0, len(ngrams), CHUNK_BYTES):
        chunk = ngrams[start : start + CHUNK_BYTES].copy()
        row_offsets = np.repeat(
            np.arange(len(encoded_texts)) * _N_FEATURES,
            np.diff(offsets.clip(start, start + len(chunk))),
        )
        for buckets in _ngram_buckets(chunk):
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(encoded_texts), _N_FEATURES)
    counts[
        :,
        np.concatenate(_ngram_buckets(np.frombuffer(b" " * _MAX_NGRAM_LENGTH, "<u4"))),
    ] = 0
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _ngram_buckets(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hash buckets for the 1- to 4-byte prefixes of each packed n-gram."""
    return [
        (ngrams & 256**length - 1) * multiplier >> 32 - _FEATURE_BITS
        for length, multiplier in enumerate(_NGRAM_MULTIPLIERS, start=1)
    ]


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum sums in the same order regardless of a text's position in the batch.
    return np.einsum("tf,mf->tm", features, weights)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)


def _plan_classifier_examples(
    languages: dict[str, list[str]], n_examples: int
) -> pa.Table:
    """List the languages in each classifier's positive and negative classes, with an example quota for each."""
    pairs = list(itertools.combinations(languages.values(), 2))
    for members in languages.values():
        pairs += itertools.combinations(([lang] for lang in members), 2)
    return pa.Table.from_pylist(
        [
            {
                "machine": classifier_id,
                "lang": lang,
                "sign": sign,
                "quota": math.ceil(n_examples / len(class_langs)),
            }
            for classifier_id, class_pair in enumerate(pairs)
            for class_langs, sign in zip(class_pair, (1, -1))
            for lang in class_langs
        ]
    )


def _sample_training_examples(
    labelled: DataFrame, lang_counts: dict[str, int], n_examples: int
) -> DataFrame:
    """Sample up to ``n_examples`` texts per language in hash order and return their ``rank`` and ``features``."""
    # Downsample each language first, with some headroom, to keep the window sort small.
    fractions = pa.table(
        {
            "lang": list(lang_counts),
            "share": [
                (1.2 * n_examples + 50) / count for count in lang_counts.values()
            ],
        }
    )
    sampled = (
        labelled.join(
            broadcast(labelled.sparkSession.createDataFrame(fractions)), "lang"
        )
        .withColumn("draw", xxhash64("doc_id") / 2.0**64 + 0.5)
        .filter("draw <= share")
    )

    def encode_features(texts: pa.Array) -> pa.Array:
        return to_binary(
            extract_ngram_features(texts).ravel(),
            np.arange(len(texts) + 1) * _N_FEATURES,
        )

    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked = sampled.select("lang", "text", rank.alias("rank")).filter(
        col("rank") <= n_examples
    )
    return ranked.select(
        "lang",
        "rank",
        map_text_chunks(encode_features, "binary", "text").alias("features"),
    )
