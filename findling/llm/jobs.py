"""Jobs that run each operator on its full input table with production settings and return comparable columns.

``data_dir`` contains the tables as ``<name>.parquet``. Jobs that write files take an output ``folder``, which
defaults to a new directory under the session's shared directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from findling.errors import MissingModelError
from findling.llm.context_tree import ContextTreeModel
from findling.llm.decontamination import find_contamination
from findling.llm.language import LanguageModel
from findling.llm.near_duplicates import find_near_duplicates
from findling.llm.packing import pack_by_retrieval
from findling.llm.quality import apply_quality_rules
from findling.llm.sharding import plan_shards
from findling.llm.substrings import remove_duplicate_passages
from findling.llm.token_files import read_token_files, write_token_files
from findling.llm.tokenizer import DocumentTokenizer
from findling.llm.unigrams import UnigramModel
from findling.llm.warc import WebArchive
from findling.runtime import new_temp_path
from findling.sources.tables import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def load_tokenizer(spark: SparkSession, path: str | None = None) -> DocumentTokenizer:
    """Load the tokenizer from ``path``, or the default tokenizer from ``TOKENIZER_DIR`` if no path is given."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingModelError(
            f"give a tokenizer file, or set TOKENIZER_DIR to a folder with {TOKENIZER_FILE}"
        )
    return DocumentTokenizer(
        spark, path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's position, token count and token ID checksum."""
    folder = folder or new_temp_path(spark)
    write_token_files(
        read_input(spark, data_dir, "documents"),
        folder,
        load_tokenizer(spark, tokenizer_path),
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def pack_related_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with a checksum of its token IDs."""
    segments = pack_by_retrieval(
        read_input(spark, data_dir, "documents"), load_tokenizer(spark, tokenizer_path)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, look up every URL in the index, and return the matching records' metadata."""
    pages = read_input(spark, data_dir, "pages")
    archive = WebArchive(spark, folder or new_temp_path(spark))
    archive.write(pages)
    records = archive.read(archive.index.find_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining words."""
    deduplicated = remove_duplicate_passages(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% Jaccard similarity threshold."""
    return find_near_duplicates(
        read_input(spark, data_dir, "documents"), shingle_words=4
    )


def score_with_context_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train context tree and unigram models on an 80% split and score all documents with both."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        (_assign_fold(5) == 1).alias("held_out"),
        xxhash64("text").alias("content"),
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = UnigramModel(train_docs)
    tree_model = ContextTreeModel(train_docs, fold_case=True)
    join_keys = ["doc_id", "held_out", "content"]
    scored = tree_model.score(docs).join(
        unigram_model.score(docs).dropDuplicates(join_keys), join_keys
    )
    train_tokens = lit(unigram_model.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document passes once its source's boilerplate is removed."""
    evaluated = apply_quality_rules(read_input(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_left",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and the word-level edit distance."""
    return find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def shard_by_metadata(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of equal byte size by language, source and length.

    ``law`` names the balancing strategy. Byte balancing gives no guarantee when a shard is added, so ``grown_shard``
    is null.
    """
    plan = plan_shards(
        read_input(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        n_shards=n_shards,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
