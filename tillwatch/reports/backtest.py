"""Backtest the fraud rules on historical transactions against the verdicts recorded in the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull

from tillwatch.functions.numbers import positive_or_null, total
from tillwatch.functions.times import HOUR
from tillwatch.functions.verdicts import has_verdict, is_fraud
from tillwatch.operators.profiles import get_min_card_scores
from tillwatch.operators.screening import FLAG_COLUMNS, rule_low_score
from tillwatch.operators.timeline import (
    exceeds_speed_limit,
    with_card_history,
    moving_limit,
    over_moving_limit,
)
from tillwatch.rules import STANDARD_RULES, Rules


def moving_ucl(ledger: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute the moving average and upper control limit (UCL) in effect just before each transaction."""
    history_size = rules.history_size
    return with_card_history(ledger, [history_size]).select(
        "row_id",
        "card_id",
        zeroifnull(f"history_{history_size}.rows").alias("history_rows"),
        col(f"history_{history_size}.mean").alias("moving_avg"),
        moving_limit(history_size, rules.sigmas).alias("ucl"),
        over_moving_limit(history_size, rules.sigmas).alias("over_ucl"),
    )


def impossible_travel_audit(
    ledger: DataFrame, postcodes: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return transactions whose travel speed since the card's previous genuine transaction exceeds the limit."""
    flagged = with_card_history(ledger, postcodes=postcodes).filter(
        exceeds_speed_limit(rules.max_kmps)
    )
    return flagged.select(
        "row_id", "card_id", "status", "previous_row_id", "elapsed_s", "distance_km"
    )


def get_labelled_history(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    history_sizes: Sequence[int],
) -> DataFrame:
    """Return the `with_card_history` rows that have a recorded verdict, with their card's `score`."""
    return with_card_history(
        ledger, history_sizes, postcodes, get_min_card_scores(cards, scores)
    ).filter(has_verdict())


def build_backtest_flags(rules: Rules) -> dict[str, Column]:
    """Build the three rule predicates for `get_labelled_history` rows, keyed by flag name. Nulls count as false."""
    predicates = (
        rule_low_score(rules),
        over_moving_limit(rules.history_size, rules.sigmas),
        exceeds_speed_limit(rules.max_kmps),
    )
    return {
        flag: _is_true(predicate) for flag, predicate in zip(FLAG_COLUMNS, predicates)
    }


def rule_backtest(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and for the three combined (`any`)."""
    flag_counts = _aggregate_by_flags(
        get_labelled_history(ledger, cards, scores, postcodes, [rules.history_size]),
        build_backtest_flags(rules),
    )
    per_rule = flag_counts.withColumn("any", expr(" OR ".join(FLAG_COLUMNS))).unpivot(
        ["fraud", "txn_rows"], [*FLAG_COLUMNS, "any"], "rule_name", "flagged"
    )
    return (
        per_rule.groupBy("rule_name")
        .agg(*_confusion_matrix_aggs())
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
            "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
        )
    )


def threshold_sweep(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    history_sizes: Sequence[int] = (5, 10, 20),
    sigmas: Sequence[float] = (2, 3, 4),
    min_scores: Sequence[int] = (150, 200, 250),
    max_kmhs: Sequence[float] = (450, 900, 1800),
) -> DataFrame:
    """Measure fraud caught and genuine spending blocked by the combined rules for every parameter combination.

    Rows are pre-aggregated by the rule variants that flag them. This leaves at most a few thousand groups
    regardless of ledger size, and only those are exploded over the parameter grid.
    """
    # One dict per rule, mapping each variant's parameters (as SQL select expressions) to its predicate.
    variants_by_rule = (
        {
            f"{n} AS history_size, {k} AS sigmas": over_moving_limit(n, k)
            for n in history_sizes
            for k in sigmas
        },
        {
            f"{min_score} AS min_score": col("score") < min_score
            for min_score in min_scores
        },
        {f"{kmh} AS max_kmh": exceeds_speed_limit(kmh / HOUR) for kmh in max_kmhs},
    )
    predicates = {
        params: _is_true(predicate)
        for variants in variants_by_rule
        for params, predicate in variants.items()
    }
    flag_names = {params: f"flag_{index}" for index, params in enumerate(predicates)}
    history = get_labelled_history(ledger, cards, scores, postcodes, history_sizes)
    grid = _aggregate_by_flags(
        history,
        {flag_names[params]: predicate for params, predicate in predicates.items()},
    )
    for rule_index, variants in enumerate(variants_by_rule):
        variant_structs = ", ".join(
            f"struct({params}, {flag_names[params]} AS hit_{rule_index})"
            for params in variants
        )
        grid = grid.selectExpr("*", f"inline(array({variant_structs}))")
    grid = grid.withColumn("flagged", expr("hit_0 OR hit_1 OR hit_2"))
    return grid.groupBy("history_size", "sigmas", "min_score", "max_kmh").agg(
        *_confusion_matrix_aggs(),
        total(expr("if(flagged AND fraud, spend, NULL)")).alias("caught_amount"),
        total(expr("if(flagged AND NOT fraud, spend, NULL)")).alias("blocked_amount"),
    )


def _is_true(predicate: Column) -> Column:
    return coalesce(predicate, lit(False))


def _aggregate_by_flags(history: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Aggregate row counts and spending by recorded verdict and combination of `flags`.

    A zero-count placeholder row is always appended, so reports keep all their rows even for an empty ledger.
    """
    grouped = history.groupBy(
        is_fraud().alias("fraud"),
        *(predicate.alias(name) for name, predicate in flags.items()),
    )
    flag_counts = grouped.agg(
        count("*").alias("txn_rows"), F.sum(positive_or_null("amount")).alias("spend")
    )
    return flag_counts.unionByName(
        history.sparkSession.sql("SELECT 0L AS txn_rows"), allowMissingColumns=True
    )


def _confusion_matrix_aggs() -> list[Column]:
    conditions = {
        "true_pos": "flagged AND fraud",
        "false_pos": "flagged AND NOT fraud",
        "false_neg": "NOT flagged AND fraud",
        "true_neg": "NOT flagged AND NOT fraud",
    }
    return [
        expr(f"sum(if({condition}, txn_rows, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
