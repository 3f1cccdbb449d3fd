"""An index for approximate matching of passages against sliding windows of a text.

The CGK embedding (Chakraborty, Goldenberg and Koucky) is a random walk over a string: each step
emits the current word, and a random bit derived from the step and word decides whether to advance.
Walks over similar strings resynchronize after an edit, so a small edit distance maps to a small
Hamming distance. A few sampled steps therefore form a locality-sensitive hash (LSH) key, and enough
independent walks reach the target recall. Every collision is then verified by exact edit distance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from farelake.llm.words import WordHashes, distinct, hash_ngrams

_SAMPLED_STEPS = 4
# Passages share a window size if it is at least this fraction of their length.
_WINDOW_RATIO = 0.8
_TRIALS = 200
_SHIFTS = 5
_FILTER_NGRAM_SIZES = (2, 3)
_CELLS_PER_BATCH = 1 << 15


class Match(NamedTuple):
    """A passage found in a text at edit distance `edits`, ending at word `end` (exclusive)."""

    text: int
    passage: int
    end: int
    edits: int


class CgkWalks:
    """Independent CGK walks over fixed-size windows, each with its own sampled steps."""

    def __init__(self, size: int, count: int):
        rng = np.random.default_rng(size)
        # A walk advances every other step on average, so it needs twice as many steps as words.
        num_steps = 2 * size
        self.count = count
        self._coins = (
            rng.integers(1 << 32, size=(num_steps, count, 1), dtype=np.uint32) | 1
        )
        self._factors = (
            rng.integers(1 << 64, size=(num_steps, count, 1), dtype=np.uint64) | 1
        )
        strata = np.arange(_SAMPLED_STEPS) + rng.random((count, _SAMPLED_STEPS))
        sampled = (strata * num_steps / _SAMPLED_STEPS).astype(int)
        self._sampling = [
            np.flatnonzero((sampled == step).any(axis=1)) for step in range(num_steps)
        ]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute an LSH key for each walk (rows) and each window of word hashes (columns)."""
        # Pad each window with a zero sentinel. Its random bit is always 0, so walks stop there.
        symbols = np.pad((windows >> 32).astype(np.uint32) | 1, ((0, 0), (0, 1)))
        positions = np.tile(np.arange(len(symbols)) * symbols.shape[1], (self.count, 1))
        keys = np.zeros(positions.shape, np.uint64)
        for step_seeds, factors, sampled_walks in zip(
            self._coins, self._factors, self._sampling
        ):
            emitted = symbols.take(positions)
            keys[sampled_walks] += emitted[sampled_walks] * factors[sampled_walks]
            positions += (emitted * step_seeds) >> 31
        return keys


def calibrate_walks(
    size: int, passage_length: int, num_edits: int, recall: float
) -> CgkWalks:
    """Return enough walks to reach `recall` for the given passage length and number of edits.

    The embedding's theoretical bound is far too loose for this, so recall is measured on random
    passages with random edits. As in a real search, slightly offset windows can also match.
    """
    rng = np.random.default_rng(0)

    def generate_words(count: int) -> list[int]:
        return rng.integers(1 << 64, size=count, dtype=np.uint64).tolist()

    originals, windows = [], []
    for _ in range(_TRIALS):
        words = generate_words(passage_length)
        originals.append(words[:size])
        for num_deleted, num_inserted in rng.choice(
            [(0, 1), (1, 0), (1, 1)], num_edits
        ):
            position = rng.integers(len(words))
            words[position : position + num_deleted] = generate_words(num_inserted)
        text = (
            generate_words(_SHIFTS // 2) + words + generate_words(num_edits + _SHIFTS)
        )
        windows += [text[shift : shift + size] for shift in range(_SHIFTS)]

    originals, windows, count = (
        np.array(originals, np.uint64),
        np.array(windows, np.uint64),
        1,
    )
    while True:
        walks = CgkWalks(size, count)
        edited_keys = walks.keys(windows).reshape(count, -1, _SHIFTS)
        if (edited_keys == walks.keys(originals)[..., None]).any(
            axis=(0, 2)
        ).mean() >= recall:
            return walks
        count += (count + 1) // 2


def find_best_alignment(
    passage: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `passage` to any span of `words`, and the span's end.

    Uses Myers' bit-vector algorithm: each column of the edit matrix is stored as two bit vectors
    that mark its positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    last_row = len(passage) - 1
    all_rows = (1 << len(passage)) - 1
    vert_pos = all_rows
    vert_neg = 0
    distance = len(passage)
    best = distance, 0
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & all_rows
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows
        vert_neg = horiz_pos << 1 & diag_zero & all_rows
        if distance < best[0]:
            best = distance, end
    return best


class _WindowIndex:
    """LSH tables for the passages that share a window size."""

    def __init__(
        self, passages: dict[int, np.ndarray], edit_percent: int, recall: float
    ):
        lengths = [len(words) for words in passages.values()]
        self.size = min(lengths)
        self.edits = max(lengths) * edit_percent // 100
        self._walks = calibrate_walks(self.size, max(lengths), self.edits, recall)
        keys = self._walks.keys(
            np.array([words[: self.size] for words in passages.values()])
        )
        order = keys.argsort(axis=None)
        self._keys = keys.take(order)
        self._passages = np.fromiter(passages, np.int32)[order % len(passages)]

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of colliding passage-window pairs, as `passage * len(hashes) + start`."""
        batch_size = max(_CELLS_PER_BATCH // self._walks.count, 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            keys = self._walks.keys(
                hashes[batch_starts[:, None] + np.arange(self.size)]
            ).ravel()
            low = np.searchsorted(self._keys[:-1], keys)
            hits = np.flatnonzero(self._keys[low] == keys)
            counts = np.searchsorted(self._keys, keys[hits], side="right") - low[hits]
            ends = np.cumsum(counts)
            entries = np.repeat(low[hits] + counts - ends, counts) + np.arange(
                counts.sum()
            )
            window_starts = np.repeat(batch_starts[hits % len(batch_starts)], counts)
            yield distinct(
                self._passages[entries].astype(np.int64) * len(hashes) + window_starts
            )


class PassageIndex:
    """Finds passages that occur in a text with up to `edit_percent` of their words edited.

    Exact matches are always found. `recall` applies to matches with the maximum number of edits.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], edit_percent: int, recall: float
    ):
        self._passages = passages
        self._edit_percent = edit_percent
        length_buckets: list[dict[int, np.ndarray]] = []
        size = 0
        for passage_id, words in sorted(
            enumerate(passages), key=lambda entry: len(entry[1])
        ):
            if size < _WINDOW_RATIO * len(words):
                size = len(words)
                length_buckets.append({})
            length_buckets[-1][passage_id] = words
        self._classes = [
            _WindowIndex(bucket, edit_percent, recall) for bucket in length_buckets
        ]

        self._filter_bits = (sum(map(len, passages)) + 1).bit_length() + 5
        self._known = np.zeros(1 << self._filter_bits, bool)
        for words in passages:
            for ngram_size in _FILTER_NGRAM_SIZES:
                self._known[self._slots(words, ngram_size)] = True

    def search(self, words: WordHashes) -> list[Match]:
        """Return the closest match for each passage in each text that contains it."""
        # Pad the input, since a match with deletions at the end may be shorter than a window.
        padding = np.zeros(
            max((index.edits for index in self._classes), default=0), np.uint64
        )
        hashes = np.concatenate([words.hashes, padding])
        bounds = words.bounds
        cumulative_hits = {
            ngram_size: np.cumsum(
                np.r_[False, self._known[self._slots(hashes, ngram_size)]],
                dtype=np.int32,
            )
            for ngram_size in _FILTER_NGRAM_SIZES
        }
        collisions = [np.zeros(0, np.int64)]
        for index in self._classes:
            collisions += index.collisions(
                hashes, _find_candidate_starts(cumulative_hits, len(hashes), index)
            )
        passage_ids, starts = np.divmod(
            np.sort(np.concatenate(collisions)), len(hashes)
        )

        best: dict[tuple[int, int], tuple[int, int]] = {}
        for passage_id, low, high in self._stretches(
            passage_ids.tolist(), starts.tolist()
        ):
            passage_words = self._passages[passage_id].tolist()
            first_text, last_text = np.searchsorted(
                bounds[1:-1], [low, high - 1], side="right"
            )
            for text_id in range(first_text, last_text + 1):
                start = max(low, bounds[text_id])
                stop = min(high, bounds[text_id + 1])
                edits, end = find_best_alignment(
                    passage_words, hashes[start:stop].tolist()
                )
                if edits <= self._edits(passage_id):
                    match = edits, int(start + end - bounds[text_id])
                    best[text_id, passage_id] = min(
                        match, best.get((text_id, passage_id), match)
                    )
        return [Match(*pair, end, edits) for pair, (edits, end) in sorted(best.items())]

    def _slots(self, words: np.ndarray, ngram_size: int) -> np.ndarray:
        return (hash_ngrams(words, ngram_size) >> (64 - self._filter_bits)).view(
            np.int64
        )

    def _edits(self, passage_id: int) -> int:
        return len(self._passages[passage_id]) * self._edit_percent // 100

    def _stretches(self, passage_ids: list[int], starts: list[int]) -> list[list[int]]:
        """Return the word spans to verify for each passage, merging any that overlap."""
        spans: list[list[int]] = []
        for passage_id, start in zip(passage_ids, starts):
            margin = 2 * self._edits(passage_id)
            low = start - margin
            high = start + len(self._passages[passage_id]) + margin
            if spans and spans[-1][0] == passage_id and spans[-1][2] >= low:
                spans[-1][2] = high
            else:
                spans.append([passage_id, low, high])
        return spans


def _find_candidate_starts(
    cumulative_hits: dict[int, np.ndarray], num_words: int, index: _WindowIndex
) -> np.ndarray:
    """Return the start offsets of the windows that pass the n-gram count filter.

    `cumulative_hits` holds running counts of the n-grams that occur in any passage. One edit
    changes at most n n-grams, so a window with more misses than its edits allow cannot match.
    """
    num_windows = max(num_words - index.size + 1, 0)
    is_candidate = np.ones(num_windows, bool)
    for ngram_size, counts in cumulative_hits.items():
        num_ngrams = max(index.size - ngram_size + 1, 0)
        if num_ngrams > ngram_size * index.edits:
            is_candidate &= (
                counts[num_ngrams:][:num_windows] - counts[:num_windows]
                >= num_ngrams - ngram_size * index.edits
            )
    return np.flatnonzero(is_candidate)
