"""Build card profiles: the credit score, spending limit and last trusted position of each card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, stddev_pop, when

from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import parse_timestamp
from tillwatch.functions.verdicts import is_genuine
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.shaping import skew_join
from tillwatch.rules import STANDARD_RULES, Rules

PROFILE_COLUMNS = ("card_id", "ucl", "postcode", "txn_ts", "score")

# To break ties within a second, streamed rows rank as newer than batch-loaded rows, and later messages or lines
# as newer than earlier ones. Columns that the ledger does not have are skipped.
_RECENCY_COLUMNS = ("txn_ts", "seq", "file_name", "line_no", "row_id")


def card_score(cards: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join cards to scores on `member_id`, returning `card_id` and `score` for every match."""
    return skew_join(cards, scores, "member_id").select("card_id", "score")


def get_min_member_scores(scores: DataFrame) -> DataFrame:
    """Return the minimum `score` of each member in `scores`, or null if all their scores are null."""
    return (
        scores.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(F.min("score").alias("score"))
    )


def get_min_card_scores(cards: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each card's minimum `score` across its members, possibly null. Omit cards without a score row."""
    card_scores = card_score(
        cards.filter("card_id IS NOT NULL"), get_min_member_scores(scores)
    )
    return card_scores.groupBy("card_id").agg(F.min("score").alias("score"))


def get_genuine_history(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to genuine transactions and add `txn_ts`."""
    return ledger.filter(is_genuine()).withColumn(
        "txn_ts", parse_timestamp("transaction_dt")
    )


def last_n_genuine(
    ledger: DataFrame, n: int = STANDARD_RULES.history_size
) -> DataFrame:
    """Return each card's latest `n` genuine rows, ranked from 1 in `recency`. Invalid timestamps rank last."""
    genuine = get_genuine_history(ledger.filter("card_id IS NOT NULL"))
    newest_first = [desc(name) for name in _RECENCY_COLUMNS if name in genuine.columns]
    return top_per_group(genuine, ["card_id"], newest_first, n, "recency")


def card_ucl(
    recent_txns: DataFrame, sigmas: float = STANDARD_RULES.sigmas
) -> DataFrame:
    """Compute each card's upper control limit (UCL), along with the count and mean of its finite amounts."""
    amount = finite_or_null("amount")
    return recent_txns.groupBy("card_id").agg(
        count(amount).cast("int").alias("amount_count"),
        avg(amount).alias("mean_amount"),
        _ucl_expr(sigmas),
    )


def last_location(recent_txns: DataFrame) -> DataFrame:
    """Return the postcode and timestamp of each card's latest row in `recent_txns`, even if they are null."""
    return recent_txns.filter("recency = 1").select(
        "card_id", "postcode", "transaction_dt", "txn_ts"
    )


def compute_ucl_and_location(
    recent_txns: DataFrame, sigmas: float, *extra_aggs: Column
) -> DataFrame:
    """Compute each card's UCL, last location and any `extra_aggs` in a single aggregation."""
    latest_exprs = (
        f"max_by({name}, -recency) AS {name}"
        for name in ("postcode", "transaction_dt", "txn_ts")
    )
    return recent_txns.groupBy("card_id").agg(
        _ucl_expr(sigmas), *map(expr, latest_exprs), *extra_aggs
    )


def card_profile(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build a profile for every card that has a score row and a genuine transaction.

    The ledger is shuffled once, after each task has reduced it to the latest rows per card. If the ledger
    contains verdicts, `streamed_rows` counts how many of those rows came from the scorer.
    """
    extra_aggs = (
        [count("seq").cast("int").alias("streamed_rows")]
        if "seq" in ledger.columns
        else []
    )
    recent_txns = last_n_genuine(ledger, rules.history_size)
    return compute_ucl_and_location(recent_txns, rules.sigmas, *extra_aggs).join(
        get_min_card_scores(cards, scores), "card_id"
    )


def _ucl_expr(sigmas: float) -> Column:
    # If all amounts are equal, use that exact amount: rounding error in the mean could decline the next such payment.
    amount = finite_or_null("amount")
    limit = avg(amount) + stddev_pop(amount) * sigmas
    return (
        when(F.min(amount) == F.max(amount), F.max(amount))
        .otherwise(limit)
        .alias("ucl")
    )
