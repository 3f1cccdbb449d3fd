"""Test exact deduplication against reference counts computed in Python."""

from collections import Counter

from pyspark.sql.functions import col

from farelake.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import assert_built_in_only, documents, make_edge_case_rows

# One hot key accounts for a third of the rows; the rest form groups of varying sizes.
SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else f"{1000 // (n % 997 + 1)} {n % 2}")
    for n in range(3000)
]


def test_deduplication_matches_reference_counts_on_skewed_data(spark):
    counts = Counter(text for _, text in SKEWED_ROWS)
    max_ids = {text: n for n, text in SKEWED_ROWS}
    docs_df = documents(spark, SKEWED_ROWS)
    groups_df = find_exact_duplicates(docs_df, counters=8)
    assert collect_rows(groups_df.drop("digest")) == [
        (n, max_ids[text], counts[text], n == max_ids[text]) for n, text in SKEWED_ROWS
    ]
    assert collect_values(
        drop_exact_duplicates(docs_df, counters=8), "doc_id"
    ) == sorted(max_ids.values())
    assert_built_in_only(groups_df)


def test_heavy_hitters_match_texts_above_frequency_threshold(spark):
    digests_df = documents(spark, SKEWED_ROWS).select(
        "doc_id", col("text").alias("digest")
    )
    counts = Counter(text for _, text in SKEWED_ROWS)
    for num_counters in (3, 8):
        expected = {
            text: count
            for text, count in counts.items()
            if count > 3000 / (num_counters + 1)
        }
        actual = collect_rows(
            find_heavy_hitters(digests_df, num_counters), "digest", "group_size"
        )
        assert expected and dict(actual) == expected


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (None, ""), (7, "A"), (8, "a"), (9, "a ")]
    )
    assert collect_rows(find_exact_duplicates(docs_df).drop("digest")) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(5, 5, 2, True)] * 2,
        *((n, n, 1, True) for n in (6, 6, 7, 8, 9)),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(
        collect_values(deduped_df, "digest")
    ) == {"own"}
    assert collect_values(deduped_df, "doc_id") == [None, 2, 3, 4, 5, 6, 6, 7, 8, 9]


def test_handles_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
