"""Vectorized word tokenization for batches of texts, avoiding a Python call per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playlake.llm.arrays import to_byte_buffer, mix64

# Translation tables that lowercase A-Z. With the first, only ASCII whitespace delimits words; with the second, every
# non-alphanumeric ASCII character does.
WHITESPACE_TABLE = bytes(range(256)).lower()
PUNCTUATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in WHITESPACE_TABLE
)
# Words longer than this many bytes are rare enough to hash individually.
_TYPICAL_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text `i` consists of `codes[bounds[i]:bounds[i + 1]]`, which index `vocabulary`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: list[bytes]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))[
            self.codes
        ]


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split string or binary texts into words, without truncation. Null texts have no words."""
    data, offsets = to_byte_buffer(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    vocabulary = encoded.dictionary.to_pylist()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, b"").as_py())
    return TokenizedTexts(
        np.delete(codes, empty_indices),
        (offsets - np.searchsorted(empty_indices, offsets)).astype(np.int64),
        vocabulary,
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of word starts and exclusive word ends, each of length `len(data) + 1`."""
    is_word_byte = np.r_[
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t")), False
    ]
    follows_word_byte = np.r_[False, is_word_byte[:-1]]
    is_boundary = is_word_byte != follows_word_byte
    is_boundary[offsets] = True
    return is_boundary & is_word_byte, is_boundary & follows_word_byte


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(_find_word_boundaries(data, offsets)[0]), offsets
        )
    )


def hash_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets. Tokenizes like `split_words`, but skips the vocabulary for speed."""
    data, offsets = to_byte_buffer(texts)
    padded = data.tobytes().translate(translation_table) + bytes(8)
    starts, ends = map(
        np.flatnonzero,
        _find_word_boundaries(np.frombuffer(padded, np.uint8, len(data)), offsets),
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes, pending = mix64(lengths.view(np.uint64)), slice(None)
    for block_offset in range(0, _TYPICAL_WORD_BYTES, 8):
        excess_bits = np.maximum(8 * (block_offset + 8 - lengths[pending]), 0).view(
            np.uint64
        )
        hashes[pending] = mix64(
            hashes[pending] ^ uint64_view[starts[pending] + block_offset] << excess_bits
        )
        pending = np.flatnonzero(lengths > block_offset + 8)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(padded[start : start + n])
        for start, n in zip(starts[pending], lengths[pending])
    ]
    return hashes, np.searchsorted(starts, offsets)
