"""Score text quality by comparing compression under two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. The difference between a text's
two compressed sizes, normalised by its length, is converted to a probability by a logistic
regression fitted on labelled texts held out from both dictionaries.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length

from farelake.llm.fitting import sample_labelled_docs, minimise, sigmoid
from farelake.llm.words import apply_text_udf, to_utf8_bytes
from farelake.runtime import materialize

MIN_SCORE = 0.3

_COMPRESSION_LEVEL = 5
# Short matches capture style, such as punctuation and its surrounding spaces.
_MIN_MATCH_LENGTH = 3
# Compress in chunks because back-references within a long text outweigh dictionary matches.
_CHUNK_BYTES = 1024
# Added to every length so that a difference of a byte or two cannot dominate a short text's score.
_DAMPING_BYTES = 64
_DICTIONARY_BYTES = 1 << 17
_TEXT_PER_DICTIONARY_BYTE = 4
_MIN_TRAINED_DICTIONARY_BYTES = 1 << 12
_CALIBRATION_STRIDE = 3
_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the `text` column is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _compute_compression_features(
                        to_utf8_bytes(texts), self.dictionaries
                    )
                    @ self.weights
                )
            )

        return apply_text_udf(score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 1 << 25,
) -> QualityModel:
    """Fit a model from `labels`, which has `doc_id` and `label` (1 for good, 0 for bad).

    Samples by hash at most `max_examples` documents and `max_bytes` of text in total. Duplicate
    texts count once. With only one class, all texts score near that class; with no labelled
    documents, they score 0.5.
    """
    examples = _collect_within_budget(
        materialize(sample_labelled_docs(docs, labels, max_examples)), max_bytes
    )
    line_doc_freq = Counter(
        line for text in examples for line in set(text.splitlines())
    )
    dictionaries, holdout = [], []
    for good in (False, True):
        texts = [text for text, label in examples.items() if (label > 0) == good]
        holdout.append(texts[::_CALIBRATION_STRIDE])
        del texts[::_CALIBRATION_STRIDE]
        dictionaries.append(
            _train_dictionary(
                [_extract_unique_lines(text, line_doc_freq) for text in texts]
            )
        )

    bad, good = holdout
    features = _compute_compression_features(bad + good, tuple(dictionaries))
    # Platt scaling smooths targets away from 0 and 1, keeping weights finite for separable classes.
    targets = np.repeat(
        [1 / (len(bad) + 2), 1 - 1 / (len(good) + 2)], [len(bad), len(good)]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + _PENALTY * (
            weights @ weights
        )
        return loss, features.T @ (sigmoid(logits) - targets) + 2 * _PENALTY * weights

    return QualityModel(
        tuple(dictionaries), minimise(objective, np.zeros(features.shape[1]))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a quality `score` from 0 to 1 for its full text.

    Null or blank text is treated as empty, with a compressed size of zero. Rows are scored
    independently, so null or duplicate ids and duplicate rows pass through. Empty input produces
    empty output. Other columns are ignored.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns."""
    return docs.filter(model.score() >= min_score)


def _collect_within_budget(sample: DataFrame, max_bytes: int) -> dict[bytes, int]:
    """Collect a text-to-label mapping in sample order, skipping texts that exceed the budget."""
    sample_keys = []
    for sample_key, size in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        if size <= max_bytes:
            sample_keys.append(sample_key)
            max_bytes -= size
    selected_keys = sample.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    table = sample.join(broadcast(selected_keys), "draw").toArrow().sort_by("draw")
    return dict(zip(to_utf8_bytes(table["text"]), table["label"].to_pylist()))


def _extract_unique_lines(text: bytes, line_doc_freq: Counter) -> bytes:
    """Return the deduplicated lines that appear in no other text.

    Otherwise a dictionary would memorise boilerplate and bias the score of any text containing it.
    """
    return b"\n".join(
        line for line in dict.fromkeys(text.splitlines()) if line_doc_freq[line] == 1
    )


def _chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    size = min(_DICTIONARY_BYTES, sum(map(len, texts)) // _TEXT_PER_DICTIONARY_BYTE)
    if size < _MIN_TRAINED_DICTIONARY_BYTES:
        return b"\n".join(texts)
    samples = [chunk for text in texts for chunk in _chunks(text)]
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compression_features(
    texts: list[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Compute an intercept, the normalised compressed size difference and two corrections per text.

    A highly repetitive text benefits from neither dictionary, so its difference is near zero. The
    smaller compressed size distinguishes it from a good text that both compress about equally.
    The chunk count accounts for the fixed header per chunk, avoiding length bias on short texts.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=_DICTIONARY_BYTES,
        min_match=_MIN_MATCH_LENGTH,
    )
    compressors = [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        for dictionary in map(zstandard.ZstdCompressionDict, dictionaries)
    ]
    features = np.ones((len(texts), 4))
    for row, text in zip(features, map(bytes.strip, texts)):
        chunks, length = _chunks(text), len(text) + _DAMPING_BYTES
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        )
        row[1:] = (
            bad_size - good_size,
            min(bad_size, good_size),
            _DAMPING_BYTES * len(chunks),
        )
        row[1:] /= length
    return features
