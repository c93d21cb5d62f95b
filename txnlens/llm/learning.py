"""Shared training utilities for the text classifiers: bounded sampling and L-BFGS optimization."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.rows import sanitize_text
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_LINE_SEARCH_STEPS = 30


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Materialize up to ``per_class`` distinct texts per label as ``text_id, text, label``.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels that are null, not 0 or 1, or refer
    to unknown documents are ignored, as are texts with conflicting labels. Duplicate texts count
    once, and the sample is deterministic because it is selected by text hash.
    """
    require_columns(documents, ["doc_id", "text"], "Training")
    require_columns(labels, ["doc_id", "label"], "Training")
    label = F.col("label").try_cast("double")
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    text_labels = materialize(
        texts.drop("text")
        .join(labels.select("doc_id", "label").where(label.isin(0, 1)), "doc_id")
        .groupBy("text_id")
        .agg(F.avg(label).alias("label")),
        "labelled-texts",
    )
    negatives, positives = (
        text_labels.where(label == value).orderBy("text_id").limit(per_class)
        for value in (0, 1)
    )
    sample = texts.join(F.broadcast(negatives.union(positives)), "text_id")
    return materialize(
        sample.select("text_id", "text", label.cast("int")).distinct(), "sample"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimize a convex function using L-BFGS (Liu and Nocedal, 1989).

    ``objective`` returns the loss and its gradient.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not loss - new_loss > _CONVERGENCE_TOLERANCE * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / (np.linalg.norm(gradient) or 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
