"""Reports on verdicts written by the live scorer or returned by a replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    unix_seconds,
    when,
)

from tillwatch.functions.numbers import positive_or_null, total
from tillwatch.functions.times import utc_date
from tillwatch.functions.verdicts import has_verdict, is_fraud, is_genuine
from tillwatch.operators.screening import FLAG_COLUMNS


def late_transactions(verdicts: DataFrame) -> DataFrame:
    """Return messages dated at or before the card's last genuine one. `only_cause` means no other rule fired."""
    late_txns = verdicts.filter("elapsed_s <= 0").withColumn(
        "only_cause", expr("NOT (low_score OR over_ucl)")
    )
    return late_txns.selectExpr(
        "seq",
        "card_id",
        "txn_ts",
        "last_ts",
        "-elapsed_s AS behind_s",
        "last_seq",
        "only_cause",
    )


def rule_hit_breakdown(verdicts: DataFrame) -> DataFrame:
    """Aggregate messages, cards and amounts by arrival date and `cause`: fired rules, 'none' or the unscored reason."""
    fired_rules = concat_ws("+", *(when(col(flag), flag) for flag in FLAG_COLUMNS))
    cause = (
        when(is_fraud(), fired_rules)
        .when(is_genuine(), "none")
        .otherwise(col("reason"))
    )
    received_date = utc_date(unix_seconds("received_at"))
    return verdicts.groupBy(
        received_date.alias("received_date"), cause.alias("cause"), "status"
    ).agg(
        count("*").alias("messages"),
        count_distinct("card_id").alias("cards"),
        total("amount").alias("total_amount"),
    )


def card_lockouts(verdicts: DataFrame, min_declines: int = 3) -> DataFrame:
    """Find each card's streaks of at least `min_declines` consecutive declines, and the message that ended each.

    A decline does not update the card's last location, so a streak and the genuine message that ends it are
    exactly the messages scored against the same `last_seq`. A plain groupBy therefore finds them without sorting.
    Publishing resets `last_seq`, so the verdicts must come from a single replay or fall between two publishes.
    """
    declined_seq = when(is_fraud(), col("seq"))
    streaks = verdicts.filter(has_verdict()).groupBy(
        "card_id", col("last_seq").alias("position")
    )
    return (
        streaks.agg(
            F.min(declined_seq).alias("first_seq"),
            F.max(declined_seq).alias("last_seq"),
            count(declined_seq).alias("declines"),
            *(count_if(flag).alias(f"{flag}_hits") for flag in FLAG_COLUMNS),
            F.min(when(is_genuine(), col("seq"))).alias("cleared_seq"),
        )
        .filter(col("declines") >= min_declines)
        .drop("position")
    )


def clock_lockouts(verdicts: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Find terminals with forward clock skew and measure the false declines they cause.

    A genuine message dated more than `tolerance_s` after its arrival sets the card's last transaction time in the
    future, so the card is declined at every terminal until then. `declines` counts the messages declined for this
    reason alone, and `declined_amount` sums their spending.
    """
    false_declines = verdicts.filter(
        "elapsed_s <= 0 AND NOT low_score AND NOT over_ucl"
    )
    decline_stats = false_declines.groupBy(col("last_seq").alias("seq")).agg(
        count("*").alias("declines"),
        F.sum(positive_or_null("amount")).alias("declined_amount"),
    )
    accepted = verdicts.filter(is_genuine()).selectExpr(
        "seq",
        "pos_id",
        "card_id",
        "unix_seconds(txn_ts) - unix_seconds(received_at) AS ahead_s",
    )
    future_dated = accepted.filter(col("ahead_s") > tolerance_s).join(
        decline_stats, "seq", "left"
    )
    return future_dated.groupBy("pos_id").agg(
        count("*").alias("accepted_ahead"),
        F.max("ahead_s").alias("max_ahead_s"),
        expr("count(DISTINCT if(declines > 0, card_id, NULL)) AS locked_cards"),
        total("declines").alias("declines"),
        total("declined_amount").alias("declined_amount"),
    )


def changed_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the messages whose verdict differs between two replays of the same backlog.

    `position_differs` flags cascading effects, where earlier changes altered the card's last postcode or timestamp.
    """
    before = old.selectExpr(
        "seq", "card_id", "amount", "status AS old_status", "last_postcode", "last_ts"
    )
    after = new.selectExpr(
        "seq",
        "status AS new_status",
        "last_postcode AS new_postcode",
        "last_ts AS new_ts",
    )
    return (
        before.join(after, "seq")
        .filter("old_status != new_status")
        .withColumn(
            "position_differs",
            expr("last_postcode != new_postcode OR last_ts != new_ts"),
        )
        .select(
            "seq", "card_id", "amount", "old_status", "new_status", "position_differs"
        )
    )
