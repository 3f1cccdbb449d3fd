"""Detect credentials in text using regex patterns and Shannon entropy.

A sliding window is applied to each long run of characters from a single character class. The run
is flagged if the entropy of any window reaches the class's threshold. Runs shorter than the window
are scored as a whole. The scan is a single projection of built-in functions and needs no shuffle.
"""

import re
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from farelake.llm.columns import let, empty_if_null
from farelake.llm.spans import (
    find_matches,
    find_pattern_spans,
    redact_spans,
    sort_spans,
    span,
)

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"


class CharacterClass(NamedTuple):
    """The alphabet, required character patterns (`mixes`) and entropy threshold of a secret type.

    `min_bits` is the threshold for a full `window`. For shorter runs of at least `shortest`
    characters, it is scaled in proportion to the maximum possible entropy, log2(length).
    """

    alphabet: str
    mixes: tuple[str, ...]
    window: int
    min_bits: float
    shortest: int = 16


CHARACTER_CLASSES = (
    CharacterClass(hexdigits, ("[0-9]", "[A-Fa-f]"), 32, 3.0),
    CharacterClass(digits + ascii_uppercase, ("[0-9]", "[A-Z]"), 20, 3.5),
    CharacterClass(digits + ascii_lowercase, ("[0-9]", "[a-z]"), 24, 3.8),
    CharacterClass(
        digits + ascii_letters + "+/_-", ("[0-9]", "[a-z]", "[A-Z]"), 24, 4.1
    ),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, placeholders and alphabets.
ALLOW_LIST = (
    "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(1|256|384|512)-",
    "example|placeholder|dummy|xxxxxx",
    "01234567|abcdefgh",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id`, the detected `spans` sorted by start, and the redacted `text` for each row.

    The span kinds are `assign` (a name such as password assigned a value of 12 or more characters),
    `access` (a cloud access key ID), `hex` (16 or more hex digits) and `entropy`. Spans with the
    same start appear in that order. A candidate that matches an `allow_list` pattern, ignoring
    case, produces no `entropy` span; the other kinds are never suppressed.

    Null text is treated as empty and has no spans. Rows are processed independently, so null or
    duplicate IDs and duplicate rows pass through, and empty input gives empty output. Other
    columns are ignored.
    """
    text = col("text")
    spans = concat(
        find_pattern_spans(text, "assign", _ASSIGNMENT_PATTERN, _has_long_value),
        find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        find_pattern_spans(text, "hex", _HEX_PATTERN),
        _find_entropy_spans(text, classes, allow_list),
    )
    return (
        docs.select("doc_id", empty_if_null("text").alias("text"))
        .withColumn("spans", sort_spans(spans, lambda s: s["start"]))
        .select("doc_id", "spans", redact_spans(text, col("spans")).alias("text"))
    )


def max_window_entropy(run: Column, alphabet: str, window: int | Column) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `run`.

    Given character counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Each
    step changes two counts, so only those terms of the sum are updated. Returns null if the run
    is shorter than `window`.
    """

    def increment_delta(count: Column) -> Column:
        """Return the change in sum(c log2 c) when `count` is incremented by one."""
        return (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrease = when(leaving >= 0, increment_delta(counts[leaving] - 1)).otherwise(
            0.0
        )
        delta = when(
            entering != leaving, increment_delta(counts[entering]) - decrease
        ).otherwise(0.0)
        new_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        total = acc["total"] + delta
        return make_state(
            new_counts, total, least(acc["least"], when(step["full"], total))
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("entering"),
                coalesce(get(symbols, i - window), lit(-1)).alias("leaving"),
                (i >= window - 1).alias("full"),
            ),
        )

    symbols = transform(split(run, ""), lambda char: position(char, lit(alphabet)) - 1)
    initial = make_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    return (
        log2(lit(window))
        - aggregate(let(symbols, build_steps), initial, slide_window)["least"] / window
    )


def _has_long_value(assignment: Column) -> Column:
    return (
        length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= _MIN_VALUE_LENGTH
    )


def _build_candidate_pattern(*classes: CharacterClass) -> str:
    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    min_length = min(
        min(char_class.shortest, char_class.window) for char_class in classes
    )
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Extract candidates in a single scan, then search them for each class's high-entropy runs."""
    candidates = find_matches(text, _build_candidate_pattern(*classes))
    if allow_list:
        allow_pattern = "(?i)" + "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    spans = transform(
        candidates,
        lambda match: array_distinct(
            concat(
                *(_find_high_entropy_runs(match, char_class) for char_class in classes)
            )
        ),
    )
    return flatten(spans)


def _find_high_entropy_runs(candidate: Column, char_class: CharacterClass) -> Column:
    def is_high_entropy(run: Column) -> Column:
        has_required_chars = run["value"].rlike(
            "^" + "".join(f"(?=.*?{pattern})" for pattern in char_class.mixes)
        )
        window = least(run["end"] - run["start"], lit(char_class.window))
        min_bits = char_class.min_bits * (log2(window) / log2(lit(char_class.window)))
        return has_required_chars & (
            max_window_entropy(run["value"], char_class.alphabet, window) >= min_bits
        )

    offset = candidate["start"]
    runs = F.filter(
        find_matches(candidate["value"], _build_candidate_pattern(char_class)),
        is_high_entropy,
    )
    return transform(
        runs, lambda run: span("entropy", offset + run["start"], offset + run["end"])
    )
