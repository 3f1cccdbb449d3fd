"""Tests for hand-written URL rules and the classifier on held-out hosts. All URLs are synthetic."""

import numpy as np

from farelake.llm.url_filter import Rule, UrlModel, fit_url_model, classify_urls
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import assert_built_in_only, generate_text, with_clashing_columns

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "a.test", "/"),
    Rule("block", "test", "/ab"),
]
BLOCK_ALL_MODEL = UrlModel(np.array([1.0, 0.0]))


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    expected = {
        "https://M.Example.ORG/en/12?q#f": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?x=/en/1": ("example.org", "", None, "block"),
        "http://a.test/ab": ("a.test", "/ab", "test/ab", "block"),
        "http://É.org:80/x://y\n": ("É.org:80", "/x://y\n", None, "block"),
        "example.org/en/1": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(
        pages(spark, enumerate(expected)), RULES, BLOCK_ALL_MODEL
    )
    assert collect_rows(classified_df.drop("score")) == [
        (n, *row) for n, row in enumerate(expected.values())
    ]
    assert_built_in_only(classified_df)


def test_model_generalises_to_unseen_hosts_and_paths(spark):
    def make_url(n: int) -> str:
        host, path = [("casino", "news"), ("times", "buy-pills"), ("times", "news")][
            min(n % 5, 2)
        ]
        return f"https://{generate_text(n, 1)}{host}.example/{path}/{n}"

    training_rows = [(make_url(n), n % 5 < 2) for n in range(200)] + [
        (None, True),
        ("x://y", None),
    ]
    model = fit_url_model(
        spark.createDataFrame(training_rows, "url string, blocked boolean"), 150
    )
    classified_df = classify_urls(
        pages(spark, ((n, make_url(n)) for n in range(200, 400))), [], model
    )
    assert collect_rows(classified_df, "page_id", "verdict") == [
        (n, "block" if n % 5 < 2 else "allow") for n in range(200, 400)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    untrained_model = fit_url_model(
        spark.createDataFrame([], "url string, blocked boolean")
    )
    edge_cases_df = pages(
        spark, [(None, ""), (1, "x://y/" + "é" * 200_000), (2, "x://y"), (2, "x://y")]
    )
    classified_df = classify_urls(edge_cases_df, RULES, untrained_model)
    assert collect_rows(classified_df, "page_id", "verdict") == [
        (n, "allow") for n in (None, 1, 2, 2)
    ]
    assert collect_values(classified_df, "score") == [0.5] * 4
    assert classify_urls(pages(spark, []), RULES, untrained_model).count() == 0
