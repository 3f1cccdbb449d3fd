"""Test contamination detection against a reference edit distance, using a synthetic benchmark."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.cgk import PassageIndex, find_best_alignment
from farelake.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
)
from farelake.llm.words import hash_normalised_words, hash_whitespace_tokens
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)


def min_edit_distance(passage: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != passage_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(passage, text):
    assert find_best_alignment(passage, text)[0] == min_edit_distance(passage, text)


@given(st.lists(st.text("aAbé \n\0😀", max_size=40), max_size=6))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hash_arrays = hash_whitespace_tokens(pa.array(texts, pa.string())).by_text()
    token_lists = [text.encode().lower().split() for text in texts]
    assert list(map(len, hash_arrays)) == list(map(len, token_lists))
    pairs = {
        pair
        for hashes, tokens in zip(hash_arrays, token_lists)
        for pair in zip(hashes.tolist(), tokens)
    }
    assert (
        len(pairs)
        == len({token_hash for token_hash, _ in pairs})
        == len({token for _, token in pairs})
    )


def test_search_meets_recall_target_at_max_edit_distance():
    rng = random.Random(6)
    items = [words(n, rng.randint(10, 60)) for n in range(300)]
    texts = []
    for n, item in enumerate(items):
        mutated = list(item)
        for _ in range(len(item) // 5):
            pos = rng.randrange(len(mutated))
            deletions, insertions = rng.choice([(0, 1), (1, 0), (1, 1)])
            mutated[pos : pos + deletions] = ["edit"] * insertions
        texts.append(
            words((n, "before"), n % 30) + mutated + words((n, "after"), n % 7)
        )

    def hash_word_lists(word_lists):
        return hash_normalised_words(pa.array(map(" ".join, word_lists)))

    matches = PassageIndex(hash_word_lists(items).by_text(), 20, recall=0.99).search(
        hash_word_lists(texts)
    )
    assert len(matches) >= 0.97 * len(items)
    for match in matches:
        assert match.text == match.passage
        assert match.edits == min_edit_distance(items[match.passage], texts[match.text])


def test_single_and_sharded_indexes_report_same_leaks(spark):
    item = words("item", 19) + ["straße"]
    long_item = words("long item", 200)
    items = [(1, " ".join(item)), (2, " ".join(long_item)), (3, "too short"), (4, None)]
    items += [(1, " ".join(item)), (None, generate_text("nameless", 10))]
    texts = [
        f"{generate_text('lead', 5)} «{'!! '.join(item).upper()}»",
        " ".join(item[:7] + item[9:]),
        " ".join(item[:12]),
        " ".join(item[12:]) + " too short",
        " ".join(long_item[45:105]),
        generate_text("nameless", 10),
    ]
    expected_leaks = [
        [(1, 0, 25, 0)],
        [(1, 0, 18, 2)],
        [],
        [],
        [(2, 1, 55, 0)],
        [(None, 0, 10, 0)],
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    for config in (ContaminationConfig(), ContaminationConfig(index_bytes=600)):
        leaks_df = find_leaks(docs_df, benchmark(spark, items), config)
        assert collect_rows(leaks_df) == [
            (n, bool(leaks), leaks) for n, leaks in enumerate(expected_leaks)
        ]


def test_items_with_few_words_or_no_spaces_match_at_character_level(spark):
    question = "一列火车每小时行驶八十公里，三个半小时后它离开车站有多远"
    clauses = "甲有五本书，乙有七支笔，丙有两把伞，丁有九张纸，谁的东西最多"
    items = [
        (1, question),
        (2, "Donaudampfschifffahrt Kapitänsmütze"),
        (3, clauses),
        (4, "你好"),
    ]
    texts = [
        f"题目：请问{question}呢",
        question.replace("八", "六").replace("它", ""),
        "Die DONAUDAMPFSCHIFFFAHRT-KAPITÄNSMÜTZE fehlt",
        f"已知{clauses}呢",
        f"你好，{question[:12]}",
        None,
    ]
    expected_leaks = [
        [(1, 0, 3, 0)],
        [(1, 0, 2, 2)],
        [(2, 0, 3, 0)],
        [(3, 0, 5, 0)],
        [],
        [],
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)).coalesce(1), benchmark(spark, items)
    )
    assert collect_rows(leaks_df) == [
        (n, bool(leaks), leaks) for n, leaks in enumerate(expected_leaks)
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = documents(spark, make_edge_case_rows())
    benchmark_df = benchmark(
        spark,
        [(1, " ".join(words("long", 150_000)[-15:])), (2, generate_text("twice", 20))],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and collect_values(clean_df, "doc_id") == [
        None,
        1,
        2,
        3,
        6,
        6,
    ]
    assert (
        collect_values(drop_contaminated(docs_df, benchmark(spark, [])), "doc_id")
        == EDGE_CASE_IDS
    )
    assert (
        collect_values(
            drop_contaminated(docs_df, benchmark(spark, [(1, "?")])), "doc_id"
        )
        == EDGE_CASE_IDS
    )
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0


def test_invalid_utf8_bytes_act_as_word_delimiters(spark):
    # The invalid byte is synthetic corruption.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat('a b c', string(X'FF'), 'd e') AS text"
    )
    assert find_leaks(docs_df, benchmark(spark, [(1, "a b c d e")])).first().leaks == [
        (1, 0, 5, 0)
    ]
