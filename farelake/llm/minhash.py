"""b-bit MinHash (Li and Koenig) over word shingles, and similarity comparators that use it."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from farelake.llm.words import distinct, hash_ngrams, mixed, hash_whitespace_tokens

SKETCH_SCHEMA = "n_shingles long, signature binary, bands array<long>"

_SHINGLES_PER_BATCH = 512
_STANDARD_ERRORS = 4.5
_SHINGLES_PER_BITMAP_WORD = 4


class MinHash:
    """Builds sketches to find texts whose shingle sets have Jaccard similarity >= `percent`.

    Each of the `hashes` min-hash values is mixed and truncated to its low `bits`. LSH bands use
    the most rows for which a pair exactly at the threshold shares no band with a probability of
    at most `false_negative_rate`.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        hashes: int = 256,
        bits: int = 2,
        false_negative_rate: float = 1e-5,
    ):
        if bits not in (1, 2, 4, 8) or hashes * bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of each minimum, and a multiple of 64 in all."
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.hashes, self.bits = hashes, bits
        self.signature_bytes = hashes * bits // 8

        threshold = percent / 100
        miss_rates = {
            n: (1 - threshold**n) ** (hashes // n) for n in range(1, hashes + 1)
        }
        self.band_rows = max(
            (n for n, rate in miss_rates.items() if rate <= false_negative_rate),
            default=1,
        )
        self._chance = 0.5**bits
        match_prob = self._chance + (1 - self._chance) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / hashes) / (
            1 - self._chance
        )
        self.lowest_estimate = threshold - _STANDARD_ERRORS * std_error

        rng = np.random.default_rng(0)
        self._factors = rng.integers(1 << 32, size=hashes, dtype=np.uint32) | 1
        self._shifts = rng.integers(1 << 32, size=hashes, dtype=np.uint32)
        shape = (hashes // self.band_rows, self.band_rows)
        self._band_factors = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        self._lowest_bits = np.uint64(((1 << 64) - 1) // ((1 << bits) - 1))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles in a UTF-8 encoded text."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(size)))))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's distinct shingle count, packed signature and LSH band keys."""
        min_hashes = np.full(
            (len(texts), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        shingle_counts = np.zeros(len(texts), np.int64)
        for i, words in enumerate(hash_whitespace_tokens(texts).by_text()):
            shingles = distinct(
                hash_ngrams(words, min(self.shingle_words, max(len(words), 1)))
            )
            shingle_counts[i] = len(shingles)
            shingle_hashes = (mixed(shingles) >> 32).astype(np.uint32)[:, None]
            for start in range(0, len(shingle_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    shingle_hashes[start : start + _SHINGLES_PER_BATCH] * self._factors
                )
                permuted += self._shifts
                np.minimum(min_hashes[i], permuted.min(axis=0), out=min_hashes[i])

        # The low bits of a min-hash depend only on the low bits of its shingle hash, so without
        # mixing two shingles would collide under either every hash function or none.
        low_bytes = mixed(min_hashes.astype(np.uint64)).astype(np.uint8)
        low_bits = (low_bytes[:, :, None] >> np.arange(self.bits, dtype=np.uint8)) & 1
        packed = np.packbits(low_bits.reshape(-1, self.hashes * self.bits), 1, "little")
        bands = min_hashes[:, : self._band_factors.size].reshape(
            -1, *self._band_factors.shape
        )
        band_keys = (bands * self._band_factors).sum(axis=2).view(np.int64)
        columns = {
            "n_shingles": shingle_counts,
            "signature": pa.array(map(bytes, packed), pa.binary()),
            "bands": pa.array(list(band_keys), pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    def estimates(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between `signature` and each of `other_signatures`.

        Signatures are arrays of 64-bit words. Estimates are corrected for chance collisions
        between the low bits of different min-hashes.
        """
        diff_bits = signature ^ other_signatures
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        mismatches = np.bitwise_count(diff_bits & self._lowest_bits).sum(axis=1)
        return (1 - mismatches / self.hashes - self._chance) / (1 - self._chance)


class SignatureComparator:
    """Matches payloads that start with a signature, using estimated similarity alone."""

    def __init__(self, minhash: MinHash, payloads: Sequence[bytes]):
        self._minhash = minhash
        packed = b"".join(payload[: minhash.signature_bytes] for payload in payloads)
        self._signatures = np.frombuffer(packed, "<u8").reshape(len(payloads), -1)

    def likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        estimates = self._minhash.estimates(
            self._signatures[index], self._signatures[candidates]
        )
        order = (-estimates).argsort()
        return candidates[order[estimates[order] >= self._minhash.lowest_estimate]]

    def linked(self, index: int, other_index: int) -> bool:
        return True


class ShingleComparator(SignatureComparator):
    """Matches signature-plus-text payloads, verifying candidates on their full shingle sets.

    The estimate admits many false positives just below the threshold, so each set is also hashed
    into a bitmap. The Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference, which cheaply prunes most of those pairs with no false negatives.
    """

    def __init__(self, minhash: MinHash, payloads: Sequence[bytes]):
        super().__init__(minhash, payloads)
        self._sets = [
            minhash.shingles(payload[minhash.signature_bytes :]) for payload in payloads
        ]
        self._sizes = np.array(list(map(len, self._sets)))
        bits = 64 * (1 + int(self._sizes.mean()) // _SHINGLES_PER_BITMAP_WORD)
        bitmaps = np.zeros((len(payloads), bits), bool)
        for bitmap, shingles in zip(bitmaps, self._sets):
            bitmap[np.fromiter(map(hash, shingles), np.int64) % bits] = True
        self._bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)

    def likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = super().likely(index, candidates)
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        ).sum(axis=1)
        total_sizes = self._sizes[candidates] + self._sizes[index]
        return candidates[self._is_enough((total_sizes - distances) // 2, total_sizes)]

    def linked(self, index: int, other_index: int) -> bool:
        left = self._sets[index]
        right = self._sets[other_index]
        return self._is_enough(len(left & right), len(left) + len(right))

    def _is_enough(self, intersection_size, total_size):
        return 100 * intersection_size >= self._minhash.percent * (
            total_size - intersection_size
        )
