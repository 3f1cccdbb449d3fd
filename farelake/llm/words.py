"""Convert texts to arrays of 64-bit word hashes, using vectorised operations on each slice."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from farelake.llm.columns import readable

SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalnum() else _SPACE for n in range(256)
)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts; text i maps to `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of roughly `max_bytes` of text. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(texts)]))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column in slices small enough to stay in the CPU cache."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply_in_slices(readable("text"))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def hash_whitespace_tokens(texts: pa.Array) -> WordHashes:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    return _hash_words(to_utf8_bytes(pc.ascii_lower(texts)), _WHITESPACE_TO_SPACE)


def hash_normalised_words(
    texts: pa.Array, stem_bytes: Sequence[int] = ()
) -> WordHashes:
    """Hash each lowercased run of Unicode letters, marks and digits.

    Each word's hash is followed by one stem hash per length in `stem_bytes` (1 to 7). A stem is a
    prefix of that many bytes and is hashed differently from whole words. Words shorter than the
    stem length reuse their whole-word hash.
    """
    return _hash_words(_normalise_texts(texts), _PUNCTUATION_TO_SPACE, stem_bytes)


def hash_normalised_chars(texts: pa.Array) -> tuple[WordHashes, np.ndarray]:
    """Return per-character hashes and a mask marking the first character of each word.

    Words are normalised and split as in `hash_normalised_words`.
    """
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE).decode()
        for text in _normalise_texts(texts)
    ]
    code_points = np.frombuffer(" ".join(["", *cleaned]).encode("utf-32-le"), "<u4")
    char_idx = np.flatnonzero(code_points != _SPACE)
    bounds = np.searchsorted(
        char_idx, np.cumsum([0, *(len(text) + 1 for text in cleaned)])
    )
    return (
        WordHashes(mixed(code_points[char_idx].astype(np.uint64)), bounds),
        code_points[char_idx - 1] == _SPACE,
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each n-gram of `size` consecutive word hashes."""
    count = max(len(word_hashes) - size + 1, 0)
    ngrams = word_hashes[:count]
    for offset in range(1, size):
        ngrams = ngrams * _ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return ngrams


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    # Case-fold sharp s and final sigma: uppercasing loses them, and all-caps copies must match.
    return to_utf8_bytes(
        pc.replace_substring(pc.replace_substring(cleaned, "ß", "ss"), "ς", "σ")
    )


def _hash_words(
    texts: list[bytes], translation_table: bytes, stem_bytes: Sequence[int] = ()
) -> WordHashes:
    """Hash each word by splitting it into 8-byte blocks and summing the block hashes."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))

    block_counts = (ends - starts + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    offsets = np.repeat(starts - 8 * first_block, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, block_counts) - offsets).astype(np.uint64)
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)[offsets]
    trimmed_blocks = blocks << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mixed(trimmed_blocks + remaining_bytes * _ODD_MULTIPLIER), first_block
    )
    stems = [
        np.where(
            ends - starts < size, hashes, mixed(blocks[first_block] << (64 - 8 * size))
        )
        for size in stem_bytes
    ]
    return WordHashes(
        np.column_stack([hashes, *stems]).ravel(), bounds * (1 + len(stems))
    )
