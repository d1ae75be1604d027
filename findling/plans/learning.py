"""Jobs that train, persist and apply models."""

import logging
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from findling.encoders.vocabulary import WordModelEncoder
from findling.functions.text import article_text
from findling.learning import relevance
from findling.learning.clusters import Clustering
from findling.learning.codes import ProductQuantizer
from findling.learning.projection import Projection
from findling.learning.token_weights import build_weighted_index, load_encoder
from findling.learning.word_vectors import (
    train_word_vectors,
    score_title_subtitle_pairs,
)
from findling.operators.evaluation import get_latest_grades
from findling.operators.text_search import search_index
from findling.plans.common import (
    job,
    read_prepared_articles,
    read_records_for_reuse,
    read_valid_queries,
    read_valid_records,
)
from findling.runtime import materialize, repartition_if_small
from findling.sources import storage
from findling.sources.tables import read_table
from findling.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Hold out one in five keys as the test set.
HOLD_OUT_EVERY = 5


@job
def cluster_index_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 32,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster records by topic with k-means and persist the centroids and cluster assignments.

    Writes the ``cluster_centres`` and ``clustered_records`` tables. Returns one row per valid record, with
    its squared ``distance`` to the cluster centroid.
    """
    workspace = Workspace(spark, work_dir)
    records = read_records_for_reuse(spark, data_dir)
    clustering = Clustering.fit(records, n_clusters)
    workspace.table("cluster_centres").overwrite(clustering.centre_table(spark))
    clustered = workspace.store(
        "clustered_records",
        clustering.assign(records).sortWithinPartitions("cluster_no"),
    )
    return clustered.select("id", "cluster_no", "distance")


@job
def learn_reduced_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_dimensions: int = 64,
    work_dir: str | None = None,
) -> DataFrame:
    """Reduce the index's dimensionality with PCA and persist the reduced vectors and the projection.

    Writes the ``reduced`` index. Returns one row per valid record, splitting its squared distance from the
    mean into the part explained by the principal components (``kept``) and the residual (``lost``).
    """
    index = Workspace(spark, work_dir).index("reduced")
    records = read_records_for_reuse(spark, data_dir)
    Projection.fit(records, n_dimensions).save(index, records)
    return index.read().select("id", "kept", "lost")


@job
def learn_vector_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bytes: int = 48,
    work_dir: str | None = None,
) -> DataFrame:
    """Compress vectors with product quantization and persist the codes and codebooks.

    Intended for indexes too large to store at full precision. Writes the ``coded_index`` table. Returns one
    row per valid record, with its hexadecimal code and squared quantization error.
    """
    table = Workspace(spark, work_dir).table("coded_index")
    records = read_records_for_reuse(spark, data_dir)
    ProductQuantizer.fit(records, n_bytes).save(table, records)
    return table.read().selectExpr(
        "id", "translate(hex(code), 'ABCDEF', 'abcdef') AS code", "squared_error"
    )


@job
def learn_token_weights_and_search(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build an IDF-weighted article index and query it with the saved questions, using the stored weights.

    The weights are fitted on ``articles`` only and are versioned with the index. Returns one row per
    question and match.
    """
    index = Workspace(spark, work_dir).index()
    texts = read_table(spark, data_dir, "articles").select(article_text().alias("text"))
    build_weighted_index(index, read_prepared_articles(spark, data_dir), texts)
    questions = read_table(spark, data_dir, "saved_questions")
    return search_index(index, questions, load_encoder(index), include_metadata=False)


@job
def learn_relevance_model(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression model on relevance labels and score the held-out queries.

    Saves the model and its held-out log loss and AUC under ``models/`` and logs the metrics. Returns one row
    per labelled pair of a held-out query, with the ``relevant`` label and the predicted ``probability``.
    """
    model_dir = Workspace(spark, work_dir).folder(
        f"models/relevance-{uuid.uuid4().hex}"
    )
    grades = get_latest_grades(read_table(spark, data_dir, "relevance_labels"))
    pairs = materialize(
        relevance.build_labelled_pairs(
            grades,
            read_valid_records(spark, data_dir),
            read_valid_queries(spark, data_dir),
        )
    )
    is_held_out = expr(f"query_id % {HOLD_OUT_EVERY} = 0")

    relevance.train(pairs.filter(~is_held_out)).save(f"{model_dir}/model")
    predictions = relevance.predict(
        LogisticRegressionModel.load(f"{model_dir}/model"), pairs.filter(is_held_out)
    )
    metrics = relevance.evaluate_predictions(predictions)
    storage.write_json(spark, f"{model_dir}/held_out.json", metrics)
    log.info("relevance model %s on held-out queries: %s", model_dir, metrics)
    return predictions


@job
def learn_text_encoder(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train word embeddings on the articles and evaluate them on a held-out set.

    Intended for deployments without a pretrained model. Writes the model to the ``text_encoder`` table.
    Each held-out title is scored against its own subtitle and against another article's.
    """
    articles = read_table(spark, data_dir, "articles").select(
        "row_key", "title", "subtitle"
    )
    is_held_out = expr(f"row_key % {HOLD_OUT_EVERY} = 0")
    train_texts = repartition_if_small(
        articles.filter(~is_held_out), "row_key"
    ).selectExpr("concat_ws(' ', title, subtitle) AS text")
    encoder = WordModelEncoder.store(
        Workspace(spark, work_dir).table("text_encoder"),
        train_word_vectors(train_texts),
    )
    return score_title_subtitle_pairs(articles.filter(is_held_out), encoder)
