"""Drift and coverage checks to run before publishing card profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, isnull, when

from tillwatch.functions.numbers import finite_or_null, positive_or_null
from tillwatch.operators.changes import get_card_holders, classify_score_change
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.operators.profiles import (
    last_n_genuine,
    compute_ucl_and_location,
    get_min_member_scores,
)
from tillwatch.operators.screening import (
    geocode,
    select_profile_columns,
    with_travel_distance,
)
from tillwatch.operators.shaping import skew_join
from tillwatch.rules import STANDARD_RULES, Rules


def profile_drift(
    lookup: DataFrame,
    rebuilt: DataFrame,
    postcodes: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Report how publishing `rebuilt` would change the UCL, score status and location of each card in both tables."""
    stored = select_profile_columns(lookup).withColumnsRenamed(
        {"ucl": "old_ucl", "score": "old_score"}
    )
    return with_travel_distance(
        geocode(rebuilt.join(stored, "card_id"), postcodes)
    ).select(
        "card_id",
        "old_ucl",
        col("ucl").alias("new_ucl"),
        (finite_or_null("ucl") / positive_or_null("old_ucl")).alias("ucl_ratio"),
        classify_score_change("score", rules).alias("score_change"),
        col("distance_km").alias("moved_km"),
        expr("unix_seconds(txn_ts) - unix_seconds(last_ts) AS time_shift_s"),
    )


def profile_coverage_gaps(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    transactions: DataFrame,
    postcodes: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """List registered or transacting cards with no usable profile, with the first cause (`gap`) and activity counts."""
    card_occurrences = (
        ledger.selectExpr("card_id", "1 AS ledger_rows", "0 AS messages")
        .union(transactions.selectExpr("card_id", "0", "1"))
        .union(cards.selectExpr("card_id", "0", "0"))
    )
    card_activity = (
        card_occurrences.filter("card_id IS NOT NULL")
        .groupBy("card_id")
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            F.sum("messages").alias("messages"),
        )
    )
    holders = skew_join(
        get_card_holders(cards), get_min_member_scores(scores), "member_id", "left"
    )
    score_coverage = holders.groupBy("card_id").agg(
        bool_or(isnotnull("score")).alias("has_score")
    )
    recent_txns = last_n_genuine(ledger, rules.history_size)
    history = compute_ucl_and_location(
        recent_txns, rules.sigmas, count("*").alias("trusted")
    )
    gap_reason = (
        when(isnull("has_score"), "no_member")
        .when(~col("has_score"), "no_score")
        .when(isnull("trusted"), "no_genuine")
        .when(isnull("ucl"), "no_ucl")
        .when(isnull("txn_ts") | isnull("latitude"), "no_position")
    )
    joined = card_activity.join(score_coverage, "card_id", "left").join(
        enrich_with_location(history, postcodes), "card_id", "left"
    )
    return joined.select(
        "card_id", gap_reason.alias("gap"), "ledger_rows", "messages"
    ).filter("gap IS NOT NULL")
