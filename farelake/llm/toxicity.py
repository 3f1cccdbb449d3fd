"""Grade the severity of toxic text with a cumulative-link ordinal regression.

Each text is a sparse binary bag of words. Its score s is the sum of its word weights, and ordered
thresholds map the score to grades: P(grade > k) = sigmoid(s - threshold k). Weights are
non-negative, so padding an insult with harmless words cannot lower its score. Stems (the first few
bytes of each word) are also features, so variants of a word share evidence and unseen variants are
still detected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count_if, desc, explode, sqrt

from farelake.llm.fitting import sample_labelled_docs, minimise, sigmoid
from farelake.llm.words import (
    WordHashes,
    distinct,
    apply_text_udf,
    hash_normalised_words,
)
from farelake.runtime import materialize

_MIN_DOC_FREQUENCY = 2
# A rough estimate is enough, as the result depends only on sqrt(log(vocabulary size)).
_NEW_WORDS_PER_TEXT = 50
_FILTER_BITS = 20
# Decay exponent and floor for a word's penalty as its evidence exceeds the chance level.
_EVIDENCE_POWER = 6
_MIN_PENALTY = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes, their weights, and the thresholds between grades in ascending order."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    stem_bytes: tuple[int, ...] = ()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        text_idx, word_idx = _find_occurrences(
            hash_normalised_words(texts, self.stem_bytes), self.vocabulary
        )
        scores = np.bincount(text_idx, self.weights[word_idx], len(texts))
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 1024,
    penalty: float = 0.1,
    stem_bytes: tuple[int, ...] = (4, 6),
) -> SeverityModel:
    """Fit a severity model on `labels`, which has `doc_id` and an integer `label` (0 is non-toxic).

    At most `max_examples` documents are sampled by hash. Spark selects the `max_words` words most
    associated with high grades, and only their indices are collected for fitting. `penalty` is the
    ridge penalty for a word whose z-score equals the maximum expected by chance across all words.
    `stem_bytes` lists the stem lengths and may be empty. If the labels have a single grade, the
    model always predicts it; with no labelled documents, it always predicts grade 0.
    """
    if not all(1 <= size <= 7 for size in stem_bytes):
        raise ValueError("A stem has from 1 to 7 bytes.")
    # Deduplicate by text; otherwise every word of a heavily duplicated toxic text would look toxic.
    grouped_by_text = sample_labelled_docs(docs, labels, max_examples).groupBy("text")
    sample = materialize(
        grouped_by_text.agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        empty = np.zeros(0)
        return SeverityModel(
            empty.view(np.uint64), empty, empty, np.array([*label_counts] or [0])
        )
    vocabulary, evidence = _select_vocabulary(
        sample, label_counts, max_words, stem_bytes
    )

    def to_word_indices(texts: pa.Array) -> pa.Array:
        text_idx, word_idx = _find_occurrences(
            hash_normalised_words(texts, stem_bytes), vocabulary
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, word_idx.astype(np.int32))

    features_df = sample.select(
        "draw", "label", apply_text_udf(to_word_indices, "array<int>").alias("words")
    )
    table = features_df.toArrow().sort_by("draw")
    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    words = table["words"].combine_chunks()
    occurrences = words.value_parent_indices().to_numpy(), words.flatten().to_numpy()
    penalties = penalty * np.maximum(evidence**-_EVIDENCE_POWER, _MIN_PENALTY)
    weights, thresholds = _fit_ordinal_regression(*occurrences, levels, penalties)
    return SeverityModel(vocabulary, weights, thresholds, grades, stem_bytes)


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return `doc_id`, `severity`, `grade`, `toxic` and `probabilities` for each row.

    `severity` is the expected grade, `grade` is the median predicted grade (the lower on a tie),
    and `toxic` is true if `grade` is above 0. `probabilities` is in the order of the model's
    grades. Null or empty text has no words and gets the model's minimum severity. Rows are
    processed independently, so null or duplicate IDs and duplicate rows pass through, and empty
    input gives empty output. Other columns are ignored.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        median = model.grades[(np.cumsum(probs, axis=1) >= 0.5).argmax(axis=1)]
        columns = {
            "severity": pa.array(probs @ model.grades, pa.float64()),
            "grade": pa.array(median, pa.int32()),
            "toxic": pa.array(median > 0),
            "probabilities": pa.array(list(probs), pa.list_(pa.float64())),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "severity double, grade int, toxic boolean, probabilities array<double>"
    result = docs.select(
        "doc_id", apply_text_udf(predict_batch, schema).alias("graded")
    )
    return result.select("doc_id", "graded.*")


def _distinct_word_hashes(stem_bytes: tuple[int, ...]) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes_by_text = hash_normalised_words(texts, stem_bytes).by_text()
        return pa.array(
            [distinct(hashes).view(np.int64) for hashes in hashes_by_text],
            pa.list_(pa.int64()),
        )

    return apply_text_udf(hash_batch, "array<bigint>")


def _select_vocabulary(
    sample: DataFrame,
    label_counts: dict[int, int],
    max_words: int,
    stem_bytes: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Select the words most over-represented in texts above some grade, ranked by z-score.

    Returns the sorted word hashes and their z-scores, divided by the maximum expected by chance
    across all words. `label_counts` maps each grade to its number of texts.
    """
    total = sum(label_counts.values())
    doc_freq = F.count("*")

    def z_score_above(grade: int) -> Column:
        base_rate = (
            sum(count for label, count in label_counts.items() if label > grade) / total
        )
        std_error = sqrt((doc_freq + _MIN_DOC_FREQUENCY) * base_rate * (1 - base_rate))
        return (count_if(col("label") > grade) - base_rate * doc_freq) / std_error

    max_z_score = array_max(array(*map(z_score_above, sorted(label_counts)[:-1])))
    top_words = (
        sample.select("label", explode(_distinct_word_hashes(stem_bytes)).alias("word"))
        .groupBy("word")
        .agg(doc_freq.alias("texts"), max_z_score.alias("excess"))
        .filter(f"texts >= {_MIN_DOC_FREQUENCY} AND excess > 0")
        .orderBy(desc("excess"), "word")
        .limit(max_words)
        .toArrow()
    )
    expected_max_z = np.sqrt(2 * np.log(total * _NEW_WORDS_PER_TEXT))
    word_hashes = top_words["word"].to_numpy().view(np.uint64)
    order = word_hashes.argsort()
    return word_hashes[order], top_words["excess"].to_numpy()[order] / expected_max_z


def _find_occurrences(
    word_hashes: WordHashes, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs as two parallel arrays."""
    hashes, bounds = word_hashes
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[vocabulary >> (64 - _FILTER_BITS)] = True
    candidate_idx = np.flatnonzero(prefix_filter[hashes >> (64 - _FILTER_BITS)])
    word_idx = np.searchsorted(vocabulary[:-1], hashes[candidate_idx])
    text_idx = np.searchsorted(bounds, candidate_idx, side="right") - 1
    pairs = (text_idx * len(vocabulary) + word_idx)[
        vocabulary[word_idx] == hashes[candidate_idx]
    ]
    return np.divmod(distinct(pairs), len(vocabulary))


def _fit_ordinal_regression(
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    levels: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Weights are parameterised as squares to keep them non-negative. Gaps between thresholds are
    parameterised as exponentials to keep the thresholds ordered.
    """
    num_words = len(penalties)
    num_thresholds = levels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_words] ** 2, np.cumsum(
            [params[num_words], *np.exp(params[num_words + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(text_idx, weights[word_idx], len(levels))
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) sigmoid(-lower) (1 - exp(lower - upper))
        width = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)).sum()
        grad_upper = -sigmoid(-upper) - (1 - width) / width
        grad_lower = sigmoid(lower) + (1 - width) / width
        grad_weights = (
            np.bincount(word_idx, -(grad_upper + grad_lower)[text_idx], num_words)
            + 2 * penalties * weights
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.exp(params[num_words + 1 :]),
        ]
        gradient = np.concatenate([2 * params[:num_words] * grad_weights, grad_gaps])
        return loss + penalties @ weights**2, gradient

    return unpack_params(
        minimise(
            objective,
            np.concatenate([np.full(num_words, 0.1), np.zeros(num_thresholds)]),
        )
    )
