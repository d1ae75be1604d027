"""Read and write a corpus as flat token id files that can be memory-mapped for training.

A folder contains ``manifest.json`` and three little-endian files for each part:

- ``<part>.tokens``: token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``<part>.offsets``: uint64 token offsets into that file, one per document plus a final end offset.
- ``<part>.doc_ids``: document ids, as int64.

The manifest lists the parts in order, each with its ``base``: the total token count of all preceding parts.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from findling.errors import NotPublishedError, WriteConflictError
from findling.llm.arrays import lengths_to_offsets, run_offsets, to_binary
from findling.llm.corpus import select_texts
from findling.llm.tokenizer import DocumentTokenizer
from findling.llm.words import iter_text_chunks
from findling.runtime import ship_package
from findling.sources import storage, task_files

MANIFEST_FILENAME = "manifest.json"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: DocumentTokenizer
) -> int:
    """Tokenize every text, write the token ids in ascending ``doc_id`` order, and return the total token count.

    Each task writes one ``doc_id`` range and returns only its counts, whose prefix sums give the base offsets.
    Task retries are idempotent and the manifest is written last, so readers never see a partial corpus.
    Raises ``WriteConflictError`` if the folder already has a manifest.

    A null or empty text encodes to just the end id. Rows that share a ``doc_id`` are all written, ordered by text.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise WriteConflictError(f"{folder} holds token files already")
    dtype = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}"
        doc_ids = []
        lengths = []

        def encode_batches() -> Iterator[bytes]:
            for batch in itertools.chain([first_batch], batches):
                doc_ids.append(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                for ids, counts in map(
                    tokenizer.encode, iter_text_chunks(batch["text"])
                ):
                    lengths.append(counts)
                    yield ids.astype(dtype).tobytes()

        task_files.write_file(f"{folder}/{name}.tokens", encode_batches())
        offsets = lengths_to_offsets(np.concatenate(lengths))
        task_files.write_file(
            f"{folder}/{name}.offsets", [offsets.astype("<u8").tobytes()]
        )
        task_files.write_file(f"{folder}/{name}.doc_ids", doc_ids)
        yield pa.record_batch(
            {
                "name": [name],
                "n_documents": [len(offsets) - 1],
                "n_tokens": offsets[-1:],
            }
        )

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    part_stats = sorted(
        sorted_docs.mapInArrow(
            write_part, "name string, n_documents long, n_tokens long"
        ).collect()
    )
    base_offsets = list(
        itertools.accumulate((part.n_tokens for part in part_stats), initial=0)
    )
    parts = [
        {**part.asDict(), "base": base} for part, base in zip(part_stats, base_offsets)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": tokenizer.end_id,
        "n_tokens": base_offsets[-1],
        "parts": parts,
    }
    storage.write_json(spark, f"{folder}/{MANIFEST_FILENAME}", manifest)
    return base_offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian uint32 values regardless of the on-disk dtype.
    """
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    if not storage.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise NotPublishedError(f"{folder} holds no finished token files")
    manifest = storage.read_json(spark, f"{folder}/{MANIFEST_FILENAME}")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                part = manifest["parts"][part_index]
                yield from _read_part(
                    f"{folder}/{part['name']}", manifest["dtype"], part["base"]
                )

    part_indices = spark.range(
        0, len(manifest["parts"]), numPartitions=max(1, len(manifest["parts"]))
    )
    return part_indices.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _read_part(
    path_prefix: str, dtype: str, base_offset: int
) -> Iterator[pa.RecordBatch]:
    with _open_memory_mapped(f"{path_prefix}.offsets") as file:
        offsets = np.frombuffer(file.read_buffer(), "<u8").astype(np.int64)
    with _open_memory_mapped(f"{path_prefix}.doc_ids") as file:
        doc_ids = np.frombuffer(file.read_buffer(), "<i8")
    with _open_memory_mapped(f"{path_prefix}.tokens") as file:
        for start, end in itertools.pairwise(
            run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)
        ):
            bounds = offsets[start : end + 1]
            ids = np.frombuffer(
                file.read_buffer((bounds[-1] - bounds[0]) * np.dtype(dtype).itemsize),
                dtype,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary(ids.astype("<u4"), bounds - bounds[0]),
                }
            )


def _open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a file on a mounted file system, falling back to range reads for object stores."""
    if uri.startswith("file:"):
        return pa.memory_map(uri.removeprefix("file:"))
    return task_files.open_file(uri)
