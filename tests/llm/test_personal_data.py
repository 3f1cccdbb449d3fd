"""Tests for PII redaction against Python regexes and hand-computed results. All PII is fake."""

import random
import re

from farelake.llm.personal_data import sanitise
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    assert_built_in_only,
    documents,
    make_edge_case_rows,
)


def entity_spans(text: str) -> list[tuple]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        digits = get_reversed_digits(value)
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0

    entity_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in entity_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_spans_match_python_regex_with_code_point_offsets(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "x",
        " ",
        "-",
        "😀",
        "+1",
        "(555)",
        "255",
        "256",
    ]
    fragments += [
        "0000000000",
        "1.2.",
        "3.4",
        "4111 1111 1111 1111",
        "\n",
        "+44 20 7946",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    result_df = sanitise(documents(spark, enumerate(texts)))
    actual = collect_rows(
        result_df, "doc_id", "filter(spans, one -> one.kind <> 'term')"
    )
    assert actual == [(n, entity_spans(text)) for n, text in enumerate(texts)]
    assert {span.kind for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_built_in_only(result_df)


def test_redacts_terms_by_disclosure_risk(spark):
    # The email is in 2 of 64 documents (5 bits), and a term must disclose less than 4 bits. A term
    # near both occurrences is thus redacted if it is in at most 4 documents: `lane`, not `road`.
    pii_text = "Harwick of Zyx lane road: ada@example.org"
    texts = [
        f"{pii_text} of{' ' * 99}Quill HARWICK",
        pii_text,
        "lane road",
        "lane road",
        "road",
    ]
    texts += ["Zed 10.0.0.1"] + ["of harbour"] * 58
    docs_df = documents(spark, enumerate(texts))
    masked = "har* of   road: [EMAIL]"
    expected = [
        f"{masked} of{' ' * 99}Quill har*",
        masked,
        *texts[2:5],
        " [IP]",
        *texts[6:],
    ]
    assert collect_rows(sanitise(docs_df, reach=30), "doc_id", "text") == list(
        enumerate(expected)
    )
    assert (
        sanitise(docs_df, min_support=2).filter("doc_id = 5").first().text == "Zed [IP]"
    )


def test_counts_cooccurrences_anywhere_in_document(spark):
    # `Quill` is in 4 of 64 documents, so it is redacted only if both IP co-occurrences are counted.
    filler = " of" * 200
    texts = [
        f"Zyx{filler} ada@example.org",
        "Quill 10.0.0.1",
        f"Quill{filler} 10.0.0.1",
    ]
    texts += ["请问bo@example.net", "Quill", "Quill"] + ["of"] * 58
    expected = [f"{filler} [EMAIL]", " [IP]", f"{filler} [IP]", "[EMAIL]", *texts[4:]]
    actual = collect_rows(
        sanitise(documents(spark, enumerate(texts))), "doc_id", "text", "spans.kind"
    )
    assert [text for _, text, _ in actual] == expected
    assert actual[0][2] == ["email", "term"]


def test_handles_edge_case_rows(spark):
    long_rows = [
        (7, "a" * 300_000 + " @"),
        (8, "1" * 300_000),
        (9, "a@b" + ".c" * 100_000),
    ]
    duplicate_rows = [(None, "a@b.c")] * 2
    result_df = sanitise(
        documents(spark, make_edge_case_rows() + long_rows + duplicate_rows)
    )
    assert collect_rows(result_df, "size(spans)", "doc_id") == [
        *((0, n) for n in (*EDGE_CASE_IDS, 7, 8)),
        *((1, n) for n in (None, None, 9)),
    ]


def test_redacts_document_with_thousands_of_contacts(spark):
    lines = [f"Name{n} at user{n}@example.org\n" for n in range(10_000)]
    docs_df = documents(
        spark, [(0, "".join(lines)), *((n, "at") for n in range(1, 50))]
    )
    assert sanitise(docs_df).filter("doc_id = 0").first().text == " at [EMAIL]\n" * len(
        lines
    )


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0
