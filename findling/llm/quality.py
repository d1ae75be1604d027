"""Quality rules that remove per-host boilerplate lines and flag low-content documents."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    xxhash64,
)

from findling.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from findling.llm.corpus import (
    map_text_chunks,
    struct_array,
    unnest_columns,
    nest_columns,
)
from findling.llm.words import TokenizedTexts, as_bytes, lower_case
from findling.operators.joins import lookup_join, salted_join
from findling.runtime import max_broadcast_bytes, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_RESULT_SCHEMA = (
    f"{_METRICS_SCHEMA}, text string, n_lines_removed long, n_words_left long"
)
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_KEY_BYTES = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for :func:`apply_quality_rules`.

    A line is removed if it appears in more than ``max_line_documents`` of its host's documents and in more than the
    fraction ``max_line_share`` of them. A document must have at least ``min_words`` words before and after removal,
    retain the fraction ``min_share_left`` of its words, and have at most ``max_repeat_percent`` percent of them in
    repeated n-grams.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_words: int = 10
    min_share_left: float = 0.2
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from its documents and flag which documents to keep.

    Lines are split on line feeds and compared ignoring case and spacing; blank lines are never removed.
    Documents are counted per value of the ``host`` column, with nulls treated as one separate host.
    Identical texts count as one document, so a widely copied article is left to deduplication instead of being erased.

    Returns every input row, including duplicates, with the cleaned ``text`` and these columns:

    - Computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
      earlier line), ``n_repeat_words`` (words in 5-grams that occur more than once) and ``base_failed``.
    - ``n_lines_removed`` and ``n_words_left``.
    - ``kept``: the document passes the base checks and retains enough words after line removal. A null or empty
      text has no words and therefore fails.
    """
    rows = nest_columns(docs, host=xxhash64(col(host)))
    evaluated = _with_quality_results(rows, limits).select("row", "found.*")

    n_words = col("n_words")
    n_left = col("n_words_left")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_left < limits.min_words) | (
        n_left < limits.min_share_left * n_words
    )
    result_columns = {name: col(name) for name in evaluated.columns if name != "row"}
    return unnest_columns(
        evaluated,
        **result_columns,
        base_failed=base_failed,
        kept=~base_failed & ~too_few_words_left,
    )


def _with_quality_results(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Add a ``found`` struct with each text's metrics and the text with frequent lines removed.

    There are far fewer frequent lines than documents containing them. If their keys are small enough to broadcast,
    the texts are evaluated without a shuffle. Otherwise each document is joined to the keys of its frequent lines.
    """
    spark = rows.sparkSession
    line_keys = map_text_chunks(_nonblank_line_keys, "array<long>", "text", "host")
    hashed = materialize(
        rows.select(
            "doc_id",
            "host",
            xxhash64("text").alias("content"),
            line_keys.alias("lines"),
        )
    )
    lines = hashed.select(
        "doc_id", "host", "content", explode(array_distinct("lines")).alias("line")
    )
    frequent_lines = materialize(_find_frequent_lines(hashed, lines, limits))

    if _KEY_BYTES * frequent_lines.count() <= max_broadcast_bytes(spark):
        broadcast_keys = spark.sparkContext.broadcast(
            distinct(frequent_lines.toArrow()["line"].to_numpy())
        )

        def evaluate_with_broadcast_keys(
            texts: pa.Array, hosts: pa.Array
        ) -> pa.StructArray:
            return _evaluate_texts(texts, hosts, broadcast_keys.value)

        return rows.withColumn(
            "found",
            map_text_chunks(
                evaluate_with_broadcast_keys, _RESULT_SCHEMA, "text", "host"
            ),
        )

    def evaluate_with_joined_keys(
        texts: pa.Array, hosts: pa.Array, joined_keys: pa.Array
    ) -> pa.StructArray:
        return _evaluate_texts(texts, hosts, distinct(joined_keys.flatten().to_numpy()))

    matches = salted_join(
        lines.select("doc_id", "line"), frequent_lines, "line", spread_by="doc_id"
    )
    joined = lookup_join(
        rows,
        matches.groupBy("doc_id").agg(collect_set("line").alias("own")),
        "doc_id",
        how="left",
    )
    return joined.withColumn(
        "found",
        map_text_chunks(
            evaluate_with_joined_keys, _RESULT_SCHEMA, "text", "host", "own"
        ),
    )


def _find_frequent_lines(
    documents: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the key of each ``line`` that exceeds both thresholds for its host. Only hashes are shuffled."""

    def find_frequent_groups(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(count_distinct("content").alias(count_column))
        return counts.filter(col(count_column) > limits.max_line_documents)

    line_counts = find_frequent_groups(lines, "n_holders", "host", "line")
    host_counts = find_frequent_groups(documents, "n_documents", "host")
    joined = lookup_join(line_counts, host_counts, "host", spread_by="line")
    return joined.filter(
        col("n_holders") > limits.max_line_share * col("n_documents")
    ).select("line")


def _hash_lines(
    texts: pa.Array, hosts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line keys (hashed from host and lower-cased words), words per line, and each text's line offsets."""
    words = TokenizedTexts(lower_case(texts))
    bounds = np.sort(
        np.concatenate(
            [words.text_offsets, np.flatnonzero(words.data == ord("\n")) + 1]
        )
    )
    word_offsets = np.searchsorted(words.starts, bounds)
    offsets = np.searchsorted(bounds, words.text_offsets)
    n_words = np.diff(word_offsets)
    positional_hashes = mix64(
        words.hashes() + concat_ranges(np.zeros_like(n_words), n_words).view(np.uint64)
    )
    keys = reduce_segments(np.add, positional_hashes, word_offsets, np.uint64).view(
        np.int64
    )
    return keys + np.repeat(hosts.to_numpy(), np.diff(offsets)), n_words, offsets


def _nonblank_line_keys(texts: pa.Array, hosts: pa.Array) -> pa.Array:
    keys, n_words, offsets = _hash_lines(texts, hosts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_words > 0)[offsets], keys[n_words > 0]
    )


def _evaluate_texts(
    texts: pa.Array, hosts: pa.Array, frequent_keys: np.ndarray
) -> pa.StructArray:
    return struct_array(
        **_compute_metrics(texts), **_remove_lines(texts, hosts, frequent_keys)
    )


def _remove_lines(
    texts: pa.Array, hosts: pa.Array, frequent_keys: np.ndarray
) -> dict[str, object]:
    """Remove the lines whose keys are in ``frequent_keys``, which must be sorted in ascending order."""
    keys, n_words, offsets = _hash_lines(texts, hosts)
    keep_mask = np.searchsorted(frequent_keys, keys) == np.searchsorted(
        frequent_keys, keys, side="right"
    )
    n_removed = reduce_segments(np.add, ~keep_mask, offsets, np.int64)
    cleaned = texts.cast(pa.binary()).to_pylist()
    for text_idx in np.flatnonzero(n_removed):
        text_mask = keep_mask[offsets[text_idx] : offsets[text_idx + 1]]
        cleaned[text_idx] = b"\n".join(
            itertools.compress(cleaned[text_idx].split(b"\n"), text_mask)
        )
    return dict(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        n_lines_removed=n_removed,
        n_words_left=reduce_segments(np.add, n_words * keep_mask, offsets, np.int64),
    )


def _compute_metrics(texts: pa.Array) -> dict[str, object]:
    words = TokenizedTexts(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    word_bytes = reduce_segments(
        np.add, words.ends - words.starts, words.offsets, np.int64
    )
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    )
    return dict(
        n_words=words.counts,
        # Subtract UTF-8 continuation bytes (10xxxxxx) to count code points.
        word_chars=word_bytes - count_per_text(words.data & 0xC0 == 0x80),
        n_symbols=count_per_text(
            np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        n_dup_lines=[len(lines) - len(set(lines)) for lines in nonblank_lines],
        n_repeat_words=_count_repeat_words(words),
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = lengths_to_segment_ids(words.window_counts(REPEAT_WORDS))
    keys = words.window_hashes(REPEAT_WORDS) + text_indices.view(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeated = pc.indices_nonzero(pc.is_in(keys, duplicate_keys)).to_numpy()
    # Windows can overlap, so count only the words not covered by the previous repeated window.
    gaps = np.diff(words.window_starts(REPEAT_WORDS)[repeated], prepend=-REPEAT_WORDS)
    return np.bincount(
        text_indices[repeated], np.minimum(gaps, REPEAT_WORDS), len(words.counts)
    ).astype(np.int64)
