"""Interpretable rules over credit score, excess amount and speed, learned as the leaves of a small decision tree.

Splits are restricted to the candidate thresholds listed here. A single Spark pass can therefore aggregate any
ledger into counts on a fixed-size grid, and the tree is grown from those counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds, zeroifnull

from tillwatch.functions.numbers import finite_or_null, sql_double
from tillwatch.functions.times import utc_literal
from tillwatch.functions.verdicts import is_fraud
from tillwatch.operators.timeline import moving_limit
from tillwatch.reports.backtest import get_labelled_history
from tillwatch.rules import STANDARD_RULES

NEUTRAL_SCORE = 500
ZERO_ELAPSED_SPEED = 1000

# Candidate split thresholds, in score points, currency units and km/s. They include those of the manual rules.
THRESHOLDS = {
    "score": (0, 99, 149, 199, 249, 299, 399, 499, 599, 699, 799, 900),
    "excess": (
        -1000,
        -300,
        -100,
        -30,
        -10,
        -1,
        0,
        1,
        10,
        20,
        30,
        50,
        75,
        100,
        150,
        200,
        300,
        500,
        1000,
        10_000,
    ),
    "speed": (0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.25, 0.5, 1, 2, 5, 10, 100, 999),
}
# Chi-squared statistic that a split must exceed, corresponding to a p-value of about 0.001.
MIN_SPLIT_GAIN = 11.0

_COUNT_CONDITIONS = {
    "train_rows": "train",
    "train_fraud": "train AND fraud",
    "test_rows": "NOT train",
    "test_fraud": "NOT train AND fraud",
}
_RULE_SCHEMA = pa.schema(
    [
        ("rule_no", pa.int32()),
        *(
            (f"{feature}_{bound}", pa.float64())
            for feature in THRESHOLDS
            for bound in ("low", "high")
        ),
        ("flags_fraud", pa.bool_()),
        *((name, pa.int64()) for name in _COUNT_CONDITIONS),
    ]
)


def build_rule_features(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    train_until: str,
) -> DataFrame:
    """Return `score`, `excess` over the limit, `speed`, `fraud` and `train` for each labelled transaction."""
    history_size = STANDARD_RULES.history_size
    history = get_labelled_history(ledger, cards, scores, postcodes, [history_size])
    return history.withColumn(
        "excess", col("amount") - moving_limit(history_size, STANDARD_RULES.sigmas)
    ).select(
        expr(f"coalesce(score, {NEUTRAL_SCORE}) AS score"),
        zeroifnull(F.round(finite_or_null("excess"), 6)).alias("excess"),
        expr(
            f"coalesce(if(elapsed_s = 0, {ZERO_ELAPSED_SPEED}, try_divide(distance_km, elapsed_s)), 0) AS speed"
        ),
        is_fraud().alias("fraud"),
        (timestamp_seconds("txn_s") < utc_literal(train_until)).alias("train"),
    )


def learn_rules(features: DataFrame, max_rules: int = 16) -> DataFrame:
    """Learn up to `max_rules` rules from the training rows of `build_rule_features`, with row counts per rule.

    A rule matches a row if `<feature>_low` < feature <= `<feature>_high` for all three features, where a null
    bound means unbounded. Every possible row matches exactly one rule.
    """
    leaves = [_Leaf(count_by_grid_cell(features).toArrow().to_pandas())]
    while (
        len(leaves) < max_rules
        and (best_leaf := max(leaves, key=lambda leaf: leaf.evidence)).evidence
        > MIN_SPLIT_GAIN
    ):
        index = leaves.index(best_leaf)
        leaves[index : index + 1] = best_leaf.halves()
    _flag_fraud_leaves(leaves)
    rules = [
        {
            "rule_no": rule_no,
            "flags_fraud": leaf.flags_fraud,
            **leaf.bounds,
            **leaf.counts,
        }
        for rule_no, leaf in enumerate(_prune_leaves(leaves), start=1)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules, _RULE_SCHEMA)
    )


def count_by_grid_cell(features: DataFrame) -> DataFrame:
    """Bin each feature by how many thresholds it exceeds and count rows and frauds per cell (at most 4,095 cells)."""
    bin_columns = [
        expr(
            " + ".join(
                f"int({feature} > {sql_double(threshold)})" for threshold in thresholds
            )
        ).alias(feature)
        for feature, thresholds in THRESHOLDS.items()
    ]
    return features.groupBy(*bin_columns).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )


@dataclass(eq=False)
class _Leaf:
    """A tree leaf covering a rectangular region of grid cells, with its best split on the training data."""

    cells: pd.DataFrame
    bounds: dict[str, float] = field(default_factory=dict)
    parent: _Leaf | None = None
    flags_fraud: bool = False

    def __post_init__(self) -> None:
        self.counts = {name: int(self.cells[name].sum()) for name in _COUNT_CONDITIONS}
        splits = [
            (gain, feature, index)
            for feature in THRESHOLDS
            for index, gain in self._chi_squared(feature).items()
        ]
        self.evidence, self.measure, self.index = max(splits, default=(0, None, None))

    def halves(self) -> list[_Leaf]:
        threshold = THRESHOLDS[self.measure][self.index]
        left_mask = self.cells[self.measure] <= self.index
        return [
            _Leaf(
                self.cells[left_mask],
                self.bounds | {f"{self.measure}_high": threshold},
                self,
            ),
            _Leaf(
                self.cells[~left_mask],
                self.bounds | {f"{self.measure}_low": threshold},
                self,
            ),
        ]

    def _chi_squared(self, feature: str) -> pd.Series:
        row_count = self.counts["train_rows"]
        fraud_count = self.counts["train_fraud"]
        if fraud_count in (0, row_count):
            return pd.Series()
        fraud_rate = fraud_count / row_count
        training_cells = self.cells[self.cells.train_rows > 0]
        left_counts = (
            training_cells.groupby(feature)[["train_rows", "train_fraud"]]
            .sum()
            .cumsum()
            .iloc[:-1]
        )
        expected_variance = (
            left_counts.train_rows
            * (1 - left_counts.train_rows / row_count)
            * fraud_rate
            * (1 - fraud_rate)
        )
        return (
            left_counts.train_fraud - fraud_rate * left_counts.train_rows
        ) ** 2 / expected_variance


def _flag_fraud_leaves(leaves: list[_Leaf]) -> None:
    """Flag leaves in descending order of fraud rate until the training F1 score stops improving."""
    leaf_counts = [
        (leaf.counts["train_fraud"], leaf.counts["train_rows"], leaf) for leaf in leaves
    ]
    true_positives = 0
    f1_denominator = sum(fraud_count for fraud_count, _, _ in leaf_counts)
    for fraud_count, row_count, leaf in sorted(
        leaf_counts, key=lambda counts: -counts[0] / max(counts[1], 1)
    ):
        if fraud_count * f1_denominator <= true_positives * row_count:
            break
        leaf.flags_fraud = True
        true_positives = true_positives + fraud_count
        f1_denominator = f1_denominator + row_count


def _prune_leaves(leaves: list[_Leaf]) -> list[_Leaf]:
    """Merge sibling leaves with the same prediction, producing fewer rules that flag the same rows."""
    pruned = []
    for leaf in leaves:
        while (
            pruned
            and pruned[-1].parent is leaf.parent
            and pruned[-1].flags_fraud == leaf.flags_fraud
        ):
            leaf = leaf.parent
            leaf.flags_fraud = pruned.pop().flags_fraud
        pruned.append(leaf)
    return pruned
