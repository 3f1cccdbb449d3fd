"""Tests for tokenization against the tokenizers library and for lossless sequence packing."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm.corpus import TOKENIZER_FILE
from farelake.llm.genetic import Island
from farelake.llm.packing import EvolutionConfig, assemble_sequences, pack_chunks
from farelake.llm.tokens import tokenize_into_chunks
from tests.builders import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate lengths that form triplets summing to 100, a packing that best fit alone misses."""
    rng = np.random.default_rng(8)
    first = rng.integers(38, 50, num_bins)
    second = rng.integers(25, 32, num_bins)
    return np.concatenate([first, second, 100 - first - second])


@pytest.mark.parametrize("by_word", [True, False])
def test_unpacked_sequences_match_reference_token_ids(spark, by_word):
    rng = random.Random(9)
    fragments = [
        *"aBéßİΣµ,.!'s1 \n\x1c\xa0\u0301😀中",
        "<|endoftext|>",
        "'ll",
        "word",
        "  ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(10, 300)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        )

    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_file(), 1, 256, by_word
    )
    sequences = assemble_sequences(
        pack_chunks(chunks_df, 256, EvolutionConfig(shard_pieces=500))
    ).collect()
    unpacked = Counter()
    for _, length, packed, doc_ids, offsets in sequences:
        token_ids = np.frombuffer(packed, "<u4")
        assert len(token_ids) == length <= 256 and offsets[0] == 0
        unpacked.update(
            (n, *chunk.tolist())
            for n, chunk in zip(doc_ids, np.split(token_ids, offsets[1:]))
        )
    assert unpacked == expected
    assert len(sequences) <= 1.01 * sum(sequence.length for sequence in sequences) / 256


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_chunks(
            documents(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            1,
            8,
            by_word=True,
        )


def test_offspring_assigns_each_item_once_and_inherits_a_donor_bin():
    def group_items_by_bin(packing) -> set[frozenset]:
        return {
            frozenset(np.flatnonzero(packing == n)) for n in range(packing.max() + 1)
        }

    lengths = make_triplet_lengths(40)
    island = Island(lengths, 100, seed=[1])
    donor = np.arange(120) % 40
    (receiver,) = island.founders(1)
    for _ in range(20):
        child = island.offspring(receiver, donor)
        assert all(
            0 < lengths[list(items)].sum() <= 100 for items in group_items_by_bin(child)
        )
        assert child.min() == 0 and group_items_by_bin(child) & group_items_by_bin(
            donor
        )


def test_genetic_packing_beats_best_fit_and_is_deterministic(spark):
    lengths = make_triplet_lengths(60)
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths.tolist())), "number long, length long"
    )
    runs = [
        collect_rows(pack_chunks(chunks_df, 100, EvolutionConfig(children=300)))
        for _ in range(2)
    ]
    (best_fit,) = Island(lengths, 100, seed=[0]).founders(1)
    assert runs[0] == runs[1]
    assert 60 <= len({sequence for _, _, sequence, _ in runs[0]}) < best_fit.max() + 1


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack_chunks(
            tokenize_into_chunks(documents(spark, []), tokenizer_file(), 1, 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.createDataFrame([(0,), (8,), (9,), (None,)], "length long"), 8
        )
