"""The helpers that find words and pack messages inside a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from findling.llm.arrays import lengths_to_offsets
from findling.llm.blocks import (
    encode_delta_varints,
    pack_flags,
    decode_delta_varints,
    unpack_flags,
)
from findling.llm.words import TokenizedTexts, iter_text_chunks, lower_case
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.none() | st.text("ab\x00 \n\x0b\x1cé ", max_size=40)), st.integers(1, 7)
)
def test_windows_hash_alike_exactly_if_their_words_are_equal(texts, width):
    expected = [
        tuple(own[i : i + width])
        for own in map(words_of, texts)
        for i in range(len(own) - width + 1)
    ]
    hashes = TokenizedTexts(pa.array(texts, pa.string())).window_hashes(width).tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_every_byte_of_a_word_counts_towards_its_hash():
    words = {
        "a" * before + middle + "a" * after
        for before in range(80)
        for after in (0, 1, 9)
        for middle in "ab\x00"
    }
    assert len(set(TokenizedTexts(pa.array(sorted(words))).hashes())) == len(words)


def test_chunks_hold_whole_texts_in_order():
    parts = [
        chunk.to_pylist() for chunk in iter_text_chunks(pa.array(EDGE_CASE_TEXTS), 2000)
    ]
    assert len(parts) > 3
    assert sum(parts, []) == EDGE_CASE_TEXTS


def test_bytes_that_are_not_utf8_can_be_lower_cased():
    # Deliberately corrupted text.
    assert lower_case(pa.array([b"AB\xff"]).view(pa.string())).to_pylist() == [
        "ab\N{REPLACEMENT CHARACTER}"
    ]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(
            st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), min_size=1
        ).map(sorted)
    )
)
def test_ascending_numbers_read_back(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, segments))))
    assert list(
        map(list, decode_delta_varints(encode_delta_varints(values, offsets)))
    ) == [list(values), list(offsets)]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(st.booleans())))
def test_flags_read_back(segments):
    flags = np.array(sum(segments, []), bool)
    lengths = np.array(list(map(len, segments)), np.int64)
    assert unpack_flags(pack_flags(flags, lengths), lengths).tolist() == flags.tolist()
