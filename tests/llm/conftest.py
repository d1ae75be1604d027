"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from findling.llm.jobs import TOKENIZER_FILE, load_tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizers library directly and appends the EOS token ID."""
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]
