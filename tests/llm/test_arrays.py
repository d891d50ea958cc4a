"""Property-based tests comparing the array helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import arrays
from playlake.llm.words import hash_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "\x00",
    "\x08",
    "\x0e",
    " ",
    "\t",
    "\r",
    "abcdefg",
    "x" * 15,
]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    words = [word for tokens in tokenized for word in tokens]
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorise_assigns_sorted_codes_even_if_only_low_bits_differ(values):
    unique_indices, codes = arrays.factorise(np.array(values, np.uint64))
    assert [values[i] for i in unique_indices] == sorted(set(values))
    assert [values[unique_indices[code]] for code in codes] == values


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))] * 2)
def test_find_sorted_locates_known_hashes_even_when_clustered(values, other_values):
    known = sorted(set(values))
    hashes = other_values + values[::2]
    hash_indices, known_indices = arrays.find_sorted(
        np.array(known, np.uint64), np.array(hashes, np.uint64)
    )
    expected = [
        (i, known.index(value)) for i, value in enumerate(hashes) if value in known
    ]
    assert list(zip(hash_indices.tolist(), known_indices.tolist())) == expected
