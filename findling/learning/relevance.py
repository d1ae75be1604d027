"""MLlib model, trained on reader ratings, that predicts the probability that a record is relevant to a query."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from findling.functions.matrices import rowwise_dot, row_lengths, to_matrix, to_vectors
from findling.operators.evaluation import RELEVANT_GRADE
from findling.operators.joins import lookup_join

_N_FEATURES = 2
_CERTAINTY_MARGIN = 1e-6


def build_labelled_pairs(
    grades: DataFrame, records: DataFrame, queries: DataFrame
) -> DataFrame:
    """Build the ``features`` and ``relevant`` label for each graded pair of a valid query and a valid record."""

    @arrow_udf("array<double>")
    def dot_and_cosine(query_vectors: pa.Array, record_vectors: pa.Array) -> pa.Array:
        query_matrix = to_matrix(query_vectors)
        record_matrix = to_matrix(record_vectors)
        dots = rowwise_dot(query_matrix, record_matrix)
        norm_products = row_lengths(query_matrix) * row_lengths(record_matrix)
        return to_vectors(
            np.column_stack(
                [dots, dots / np.where(norm_products > 0, norm_products, 1.0)]
            )
        )

    graded_records = lookup_join(
        records.selectExpr("id", "embedding AS vector"), grades, "id"
    )
    return lookup_join(
        graded_records,
        queries.select("query_id", "embedding"),
        "query_id",
        spread_by="id",
    ).select(
        "query_id",
        "id",
        expr(f"grade >= {RELEVANT_GRADE} AS relevant"),
        dot_and_cosine("embedding", "vector").alias("features"),
    )


def train(pairs: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression. One all-zero example per class keeps the fit well-defined for any ratings."""
    dummy_examples = pairs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1", f"array_repeat(0D, {_N_FEATURES})"
    )
    examples = pairs.select("relevant", "features").union(dummy_examples)
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        examples.select(
            expr("double(relevant) AS label"),
            array_to_vector("features").alias("features"),
        )
    )


def predict(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Replace each pair's ``features`` with its ``probability`` of relevance, strictly between 0 and 1."""
    scored = model.transform(pairs.withColumn("features", array_to_vector("features")))
    probability = (
        vector_to_array("probability")[1] * (1 - 2 * _CERTAINTY_MARGIN)
        + _CERTAINTY_MARGIN
    )
    return scored.select(
        *pairs.drop("features").columns, probability.alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the prediction count, mean log loss and ROC AUC."""
    summary = predictions.selectExpr(
        "count(*) AS n_pairs",
        "avg(-ln(IF(relevant, probability, 1 - probability))) AS log_loss",
    ).first()
    labelled = predictions.selectExpr(
        "probability AS rawPrediction", "double(relevant) AS label"
    )
    auc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(labelled)
        if summary.n_pairs
        else None
    )
    return {**summary.asDict(), "auc": auc}
