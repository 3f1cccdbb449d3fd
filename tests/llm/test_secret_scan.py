"""Tests for secret scanning against Python regex and entropy references. All keys are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from farelake.llm.secret_scan import max_window_entropy, scan_secrets
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    assert_built_in_only,
    documents,
    make_edge_case_rows,
)

MIXED_KEY = "q7Zk2Rv9XbT4mWc8YhL3pNf6GsJ1dA5u"


def pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_spans_match_python_regex_with_code_point_offsets(spark):
    fragments = [
        "token",
        "API_key",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é\n",
        "AKIA",
        "Q7" * 7,
    ]
    fragments += ["0a1b2c3d", "9f", "token=", "AKIA12345678", "passwd = '"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    result_df = scan_secrets(documents(spark, enumerate(texts)))
    actual = collect_rows(
        result_df, "doc_id", "filter(spans, one -> one.kind <> 'entropy')"
    )
    assert actual == [(n, pattern_spans(text)) for n, text in enumerate(texts)]
    assert {span.kind for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_built_in_only(result_df)


def test_max_sliding_window_entropy_matches_reference(spark):
    def compute_entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabcdef", k=length)) for length in range(7, 60)]
    entropy_df = spark.createDataFrame(texts, "string").select(
        max_window_entropy(col("value"), "abcdef", 8)
    )
    assert [bits for (bits,) in entropy_df.collect()] == pytest.approx(
        [
            max(
                (compute_entropy(text[n : n + 8]) for n in range(len(text) - 7)),
                default=None,
            )
            for text in texts
        ]
    )


def test_masks_high_entropy_strings_unless_allowlisted(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean and internationalisation2021review",
        f"sha256-{MIXED_KEY} {MIXED_KEY}EXAMPLE 3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e3f4a5b",
        "Aa1" * 20,
    ]
    masked_by_input = {
        f"😀 {MIXED_KEY}\ufeff.": "😀 [ENTROPY]\ufeff.",
        f"{'y' * 200}{MIXED_KEY}{'z' * 200}": "[ENTROPY]",
        "ID_9F3A7C1E5B8D2046FA9C3E7B1D5084A2 end": "ID_[ENTROPY] end",
        f"a token={MIXED_KEY} and {'0' * 16}": "a [ASSIGN] and [HEX]",
    }
    docs_df = documents(spark, enumerate([*non_secrets, *masked_by_input]))
    assert collect_rows(scan_secrets(docs_df), "doc_id", "text") == list(
        enumerate([*non_secrets, *masked_by_input.values()])
    )
    assert (
        MIXED_KEY
        not in scan_secrets(docs_df, allow_list=()).filter("doc_id = 1").first().text
    )


def test_keys_shorter_than_window_are_scored_over_full_length(spark):
    keys = [MIXED_KEY[:length] for length in range(16, 24)]
    keys += [*map(str.lower, keys), *map(str.upper, keys)]
    non_secrets = [
        MIXED_KEY[:15],
        "Aa1" * 7,
        "international2021",
        "SessionSettings2021",
    ]
    result_df = scan_secrets(documents(spark, enumerate(keys + non_secrets)))
    assert collect_rows(result_df, "doc_id", "text") == list(
        enumerate(["[ENTROPY]"] * len(keys) + non_secrets)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    many_secrets_row = (7, "é 0000000000000000" * 30_000)
    actual = collect_rows(
        scan_secrets(documents(spark, [*make_edge_case_rows(), many_secrets_row])),
        "doc_id",
        "size(spans)",
        "text",
    )
    assert [row[:2] for row in actual] == [
        *((n, 0) for n in EDGE_CASE_IDS),
        (7, 30_000),
    ]
    assert actual[1][2] == "" and actual[-1][2] == "é [HEX]" * 30_000
    assert scan_secrets(documents(spark, [])).count() == 0
