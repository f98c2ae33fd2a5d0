"""Shared training utilities for model-based filters: bounded, deterministic sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from tillwatch.llm.arrays import limit_arrow_batches
from tillwatch.session import checkpoint_to_parquet

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` rows, taking those with the smallest `draw` (a hash of `key`).

    A hash threshold first filters the input to slightly more than `max_rows` rows, so only those are sorted. Rows
    are deduplicated by key so that duplicate and null keys cannot dominate the sample.
    """
    fraction = (1.1 * max_rows + 100) / max(1, df.count())
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(key), 1))
    return (
        hashed_df.filter(col("draw") < fraction * 2.0**63)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return the `text`, `label` and `draw` of at most `max_rows` labelled documents. Only sampled texts are shuffled.

    `labels_df` has `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, as are labels with no
    matching document. If an id has multiple labels or texts, the maximum is used.
    """
    limit_arrow_batches(docs_df.sparkSession)
    valid_labels_df = labels_df.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    ids_df = valid_labels_df.unionByName(
        docs_df.select("doc_id", lit(True).alias("present")), allowMissingColumns=True
    )
    per_id_df = ids_df.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("present").alias("present")
    )
    sample_df = bounded_sample(
        checkpoint_to_parquet(per_id_df.dropna().drop("present")), "doc_id", max_rows
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("draw", "label").agg(F.max("text").alias("text"))


def collect_within_budget(
    sample_df: DataFrame, row_size: Column, budget: int
) -> pa.Table:
    """Collect the rows of a `bounded_sample` in `draw` order while their cumulative size is at most `budget`."""
    cumulative_df = sample_df.withColumn(
        "running_size", F.sum(row_size).over(Window.orderBy("draw"))
    )
    return cumulative_df.filter(col("running_size") <= budget).toArrow().sort_by("draw")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def base_log_odds(labels: np.ndarray, prior: float) -> float:
    """Return the log odds of label 1, with `prior` as one pseudo-observation to keep them finite even without labels."""
    return float(
        np.log((labels.sum() + prior) / (len(labels) - labels.sum() + 1 - prior))
    )


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find a local minimum using L-BFGS. `objective` must return a value and its gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(point + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return point
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        improvement = value - new_value
        if step @ gradient_delta > 1e-12:
            history.append((step, gradient_delta))
        else:
            history.clear()
        point = point + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(1.0, abs(value)):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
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
