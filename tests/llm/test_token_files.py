"""Tests for tokenization and flat token ID files."""

import itertools
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from findling.errors import MissingModelError, NotPublishedError, WriteConflictError
from findling.llm.jobs import TOKENIZER_FILE, store_token_ids
from findling.llm.token_files import read_token_files, write_token_files
from findling.llm.tokenizer import (
    DocumentTokenizer,
    WholeTextEncoder,
    WordwiseEncoder,
    create_encoder,
)
from tests import support
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_by_id, table
from tests.support import rows, read_table_rows

FRAGMENTS = [
    *"aAJIZ9.,' \n\t\x00\x1c!<|>é̸̌̊̇ Σİ語😀",
    *[
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "unbelievablylongcompoundword",
    ],
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordwiseEncoder(read_tokenizer_definition(TOKENIZER_FILE), capacity=32)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_wordwise_encoder_matches_reference_tokenizer(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        plain_ids(text)[:-1] for text in texts
    ]


def test_whitespace_preserving_tokenizer_uses_whole_text_encoder():
    assert (
        type(create_encoder(read_tokenizer_definition("byte_bpe_50k.json")))
        is WholeTextEncoder
    )
    assert (
        type(create_encoder(read_tokenizer_definition(TOKENIZER_FILE)))
        is WordwiseEncoder
    )


def test_edge_case_documents_round_trip_in_order(
    spark, odd_docs, tokenizer, plain_ids, tmp_path
):
    output_dir = tmp_path / "token files"
    documents = sort_by_id(EDGE_CASE_DOCUMENTS)
    expected = [plain_ids(text) for _, text, *_ in documents]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert write_token_files(odd_docs, str(output_dir), tokenizer) == sum(
            map(len, expected)
        )
    starts = itertools.accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, str(output_dir))) == [
        (document[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for document, start, ids in zip(documents, starts, expected)
    ]

    manifest, mapped_ids = json.loads((output_dir / "manifest.json").read_text()), []
    assert len(manifest["parts"]) > 1
    for part in manifest["parts"]:
        assert part["base"] == sum(map(len, mapped_ids))
        ids = np.memmap(output_dir / f"{part['name']}.tokens", "<u2", "r")
        mapped_ids += np.split(
            ids, np.memmap(output_dir / f"{part['name']}.offsets", "<u8", "r")[1:-1]
        )
    assert [ids.tolist() for ids in mapped_ids] == expected


def test_token_ids_above_uint16_use_wider_dtype(spark, tmp_path):
    large_id_tokenizer = DocumentTokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=70_000
    )
    write_token_files(
        table(spark, [(1, "Hello world")]), str(tmp_path), large_id_tokenizer
    )
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 3, np.array([15496, 995, 70_000], "<u4").tobytes())
    ]


def test_empty_corpus_round_trips_and_cannot_be_overwritten(
    spark, no_docs, tokenizer, tmp_path
):
    with pytest.raises(NotPublishedError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(no_docs, str(tmp_path), tokenizer) == 0
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(WriteConflictError):
        write_token_files(no_docs, str(tmp_path), tokenizer)


def test_task_retry_after_worker_crash_writes_complete_files(
    spark, tokenizer, plain_ids, tmp_path
):
    marker = tmp_path / "has failed"

    class FailOnceTokenizer:
        end_id, largest_id = tokenizer.end_id, tokenizer.largest_id

        def encode(self, texts):
            if not marker.exists():
                marker.touch()
                os._exit(1)
            return tokenizer.encode(texts)

    write_token_files(
        table(spark, [(1, "first text"), (2, "second")]),
        str(tmp_path / "ids"),
        FailOnceTokenizer(),
    )
    stored = rows(
        read_token_files(spark, str(tmp_path / "ids")).select("doc_id", "token_ids")
    )
    assert marker.exists()
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in stored] == [
        plain_ids("first text"),
        plain_ids("second"),
    ]


def test_missing_tokenizer_error_includes_filename(spark, tmp_path):
    with pytest.raises(MissingModelError, match="absent.json"):
        DocumentTokenizer(spark, str(tmp_path / "absent.json"))


def test_job_reports_every_document(spark, data_dir, plain_ids):
    expected, start = [], 0
    for document in sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = plain_ids(document["text"])
        expected.append(
            (document["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert rows(store_token_ids(spark, data_dir)) == expected
