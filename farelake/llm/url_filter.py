"""Allow or block URLs using rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Features,
scores, loss and gradient are all built-in expressions; only the fixed-size weight vector is held
on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from farelake.llm.columns import encode_fixed_width, let, empty_if_null
from farelake.llm.fitting import minimise
from farelake.runtime import materialize

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_INTERCEPT_INDEX = 0


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: the intercept followed by one weight per hash bucket."""

    weights: np.ndarray

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a URL with these features should be blocked."""
        # Send the weights as one string in a single JVM call; Spark constant-folds it to an array.
        weights_csv = lit(",".join(f"{weight:.9g}" for weight in self.weights))
        weights = split(weights_csv, ",").cast("array<double>")
        return aggregate(
            features, lit(0.0), lambda acc, x: acc + weights[x["slot"]] * x["value"]
        )


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 2000,
    num_buckets: int = 1 << 14,
    penalty: float = 1e-4,
    tolerance: float = 1e-3,
) -> UrlModel:
    """Fit a model on the `url` and boolean `blocked` columns, with one aggregation per step.

    At most `max_examples` distinct rows are sampled by hash. Rows containing nulls are dropped.
    With no training examples, every URL scores 0.5.
    """
    sample = (
        labelled_urls.select("url", col("blocked").cast("int"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url", "blocked"))
        .limit(max_examples)
    )
    examples = materialize(
        sample.select("blocked", *_extract_host_and_path()).select(
            "blocked", _build_ngram_features(num_buckets).alias("features")
        )
    )
    num_examples = max(examples.count(), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit, blocked = col("odds"), col("blocked")
        log_loss = greatest(logit, lit(0)) + log1p(exp(-F.abs(logit))) - blocked * logit
        feature_sums = (
            examples.withColumn("odds", UrlModel(weights).log_odds(col("features")))
            .withColumns({"error": _sigmoid(logit) - blocked, "surprise": log_loss})
            .select("error", "surprise", inline("features"))
            .groupBy("slot")
            .agg(F.sum(col("error") * col("value")), F.sum("surprise"))
        )
        loss = penalty / 2 * (weights @ weights)
        gradient = penalty * weights
        for feature_idx, gradient_sum, loss_sum in feature_sums.collect():
            gradient[feature_idx] += gradient_sum / num_examples
            if feature_idx == _INTERCEPT_INDEX:
                loss += loss_sum / num_examples
        return loss, gradient

    return UrlModel(minimise(objective, np.zeros(num_buckets + 1), tolerance))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `score` for each row.

    The longest matching rule applies, and block rules win ties. If no rule matches, the URL is
    blocked when its score (the model's predicted probability) exceeds `threshold`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. Rows are
    processed independently, so null or duplicate IDs and duplicate rows pass through, and empty
    input gives empty output. Other columns are ignored.
    """
    score = _sigmoid(model.log_odds(_build_ngram_features(len(model.weights) - 1)))
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    return (
        pages.select("page_id", *_extract_host_and_path())
        .withColumns({"fitting": _match_longest_rule(rules), "score": score})
        .select(
            "page_id",
            "host",
            "path",
            concat("fitting.host", "fitting.path").alias("rule"),
            coalesce("fitting.verdict", model_verdict).alias("verdict"),
            "score",
        )
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(empty_if_null("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        dotted_host = concat(lit("."), col("host"))
        host_matches = dotted_host.endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rule_array = array(*(struct(*map(lit, rule)) for rule in ranked_rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return get(F.filter(typed_rules, matches_url), 0)


def _build_ngram_features(num_buckets: int) -> Column:
    """Build hashed n-gram features as structs of `slot` (the feature index) and `value`.

    Host and path are normalised separately, so they carry equal weight regardless of length.
    """

    def make_feature(index: Column, value: Column) -> Column:
        return struct(index.alias("slot"), value.alias("value"))

    def hash_char_ngrams(col_name: str, code_points: Column, size: int) -> Column:
        starts = sequence(
            lit(0), greatest(length(code_points) - 4 * size, lit(0)), lit(4)
        )
        return transform(
            starts,
            lambda start: F.hash(
                lit(col_name), substr(code_points, start + 1, lit(4 * size))
            ),
        )

    def to_features(hashes: Column) -> Column:
        value = 1 / sqrt(F.size(hashes))
        return transform(
            hashes, lambda h: make_feature(pmod(h, lit(num_buckets)) + 1, value)
        )

    def featurise(col_name: str) -> Column:
        padded = encode_fixed_width(concat(lit("^"), col(col_name), lit("$")))
        hashes = let(
            padded,
            lambda code_points: concat(
                *(hash_char_ngrams(col_name, code_points, n) for n in NGRAM_SIZES)
            ),
        )
        return let(hashes, to_features)

    return concat(
        array(make_feature(lit(_INTERCEPT_INDEX), lit(1.0))),
        featurise("host"),
        featurise("path"),
    )
