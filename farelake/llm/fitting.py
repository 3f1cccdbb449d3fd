"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from farelake.llm.columns import empty_if_null

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-8


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents as `text`, `label` and a deterministic hash, `draw`.

    `labels` holds `doc_id` and `label`. Null labels and ids are excluded. Duplicate ids resolve to
    the highest label and the first text in sort order.
    """
    sampled_labels = (
        labels.filter("label IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", empty_if_null("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", xxhash64("doc_id").alias("draw"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def minimise(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise `objective` with L-BFGS until the relative loss decrease is at most `tolerance`.

    `objective` returns the loss and its gradient at a point.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        direction = -_compute_lbfgs_step(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            if (step_size := step_size / 4) < _MIN_STEP_SIZE:
                return x
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        else:
            history.clear()
        if loss - new_loss <= tolerance * abs(loss):
            return x + step
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
