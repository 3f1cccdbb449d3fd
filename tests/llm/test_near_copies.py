"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake import runtime
from farelake.llm.components import connected_components
from farelake.llm.minhash import MinHash
from farelake.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_duplicate_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for tokens in (text.encode().lower().split() for text in texts):
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    return [(n, len(shingle_sets[n]), label, n == label) for n, label in labels.items()]


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("block_texts", [512, 12], ids=["whole groups", "in blocks"])
def test_duplicate_groups_match_brute_force(spark, block_texts):
    rng = random.Random(1)
    chain = [words("chain", 80)]
    while len(chain) < 25:
        chain.append(apply_random_edits(chain[-1], 3, rng))
    variants = [
        apply_random_edits(words("crowd", 80), rng.randint(1, 6), rng)
        for _ in range(150)
    ]
    texts = [" ".join(tokens) for tokens in chain + variants] + [
        generate_text(n) for n in range(30)
    ]
    texts += [
        "a b c d e",
        "A  b\tC\nd e f",
        "p q r s",
        "p q r s t",
        "Word",
        "word",
        "É",
        "é",
    ] * 2
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(2), block_texts
    )
    assert collect_rows(result_df) == brute_force_duplicate_groups(texts, 2)


def test_high_shuffle_partition_count_does_not_add_files_to_small_stages(
    spark, monkeypatch
):
    original_store, file_counts = runtime.store, []

    def store_and_count_files(df, path):
        stored_df = original_store(df, path)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(runtime, "store", store_and_count_files)
    rng = random.Random(3)
    cores = spark.sparkContext.defaultParallelism
    variants = [
        apply_random_edits(words("crowd", 80), rng.randint(1, 6), rng)
        for _ in range(60)
    ]
    texts = [" ".join(tokens) for tokens in variants]
    texts += [generate_text(n) + suffix for n in range(100) for suffix in ("", " more")]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with runtime.session_settings(spark, shuffle_conf):
        actual = collect_rows(
            find_near_duplicates(documents(spark, enumerate(texts)), MinHash(2), 40)
        )
    assert actual == brute_force_duplicate_groups(texts, 2)
    # Only the sketches and the two block comparisons use the full shuffle partition count.
    assert sum(count > cores for count in file_counts) <= 3


def test_short_texts_at_exact_similarity_threshold_are_duplicates(spark):
    texts = []
    for n, (shared_shingles, total_shingles) in enumerate(
        [(4, 5)] * 1500 + [(8, 10)] * 500
    ):
        tokens = [f"w{n}x{index}" for index in range(total_shingles + 1)]
        texts += [" ".join(tokens[: shared_shingles + 1]), " ".join(tokens)]
    expected = brute_force_duplicate_groups(texts, 2)
    assert sum(is_kept for *_, is_kept in expected) == len(texts) // 2
    assert (
        collect_rows(
            find_near_duplicates(documents(spark, enumerate(texts)), MinHash(2))
        )
        == expected
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(1, hashes=2048, bits=bits)
    shifts = np.array([0, 100, 500, 1000])
    texts = [" ".join(map(str, range(shift, shift + 1000))) for shift in shifts]
    packed = minhash.sketches(pa.array(texts)).field("signature").to_pylist()
    signatures = np.array([np.frombuffer(signature, "<u8") for signature in packed])
    assert len(packed[0]) == 2048 * bits // 8
    exact_jaccard = (1000 - shifts) / (1000 + shifts)
    assert minhash.estimates(signatures[0], signatures) == pytest.approx(
        exact_jaccard, abs=0.06
    )


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(100, 300), 2) for _ in range(120)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(collect_rows(components_df)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, generate_text("no id") + " more"),
        (8, generate_text("tie")),
        (8, generate_text("tie") + " more"),
        (9, ""),
    ]
    docs_df = documents(spark, make_edge_case_rows() + extra_rows)
    assert collect_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "n_shingles > 0"
    ) == [
        (None, 7, True),
        *((n, n, False) for n in (1, 2, 3)),
        *((n, n, True) for n in (4, 5, 5, 6, 6, 7, 8, 8)),
        (9, 9, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_values(deduplicated_df, "doc_id") == [1, 2, 3, 4, 5, 6, 6, 7, 8, 9]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
