"""Fraud reports by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    sqrt,
    trunc,
    unix_date,
    zeroifnull,
)

from tillwatch.functions.numbers import total
from tillwatch.functions.times import format_month, utc_date
from tillwatch.functions.verdicts import has_verdict
from tillwatch.operators.event_time import filter_valid_event_time
from tillwatch.operators.postcodes import filter_known_state, enrich_with_location
from tillwatch.operators.ranking import top_per_group
from tillwatch.reports.measures import (
    defrauded_card_id,
    fraud_amount,
    fraud_cards,
    fraud_rate,
    fraud_rows,
    txn_rows,
)
from tillwatch.rules import NOISE_MARGIN


def fraud_geo_rollup(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Roll up fraud counts, rates and amounts by month, state and city. `grain` identifies the subtotal level."""
    txns = enrich_with_location(
        filter_valid_event_time(ledger.filter(has_verdict())),
        postcodes,
        ("state_name", "city"),
    )
    dimensions = ("txn_month", "state_name", "city")
    # Pre-aggregate, because the rollup expands each input row into four.
    counts = txns.groupBy(
        trunc(utc_date("txn_s"), "month").alias("txn_month"),
        *dimensions[1:],
        defrauded_card_id().alias("victim")
    ).agg(txn_rows(), fraud_rows(), fraud_amount())
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'total' END"
    )
    rollup = (
        counts.withColumn("txn_month", format_month("txn_month"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("txn_rows").alias("txn_rows"),
            F.sum("fraud_rows").alias("fraud_rows"),
            count_distinct("victim").alias("fraud_cards"),
            total("fraud_amount").alias("fraud_amount"),
        )
    )
    return rollup.selectExpr(
        "grain",
        *dimensions,
        "txn_rows",
        "fraud_rows",
        "fraud_rows / txn_rows AS fraud_rate",
        "fraud_cards",
        "fraud_amount"
    )


def daily_fraud_trend(
    ledger: DataFrame,
    postcodes: DataFrame,
    baseline_days: int = 10,
    sigmas: float = 3.0,
) -> DataFrame:
    """Count fraud per state and day, with a rolling 7-day rate and a `spike` flag for counts above the control limit.

    The limit is the mean plus `sigmas` standard deviations over the preceding `baseline_days`. It is computed
    from sums, so missing days count as zero without gap filling.
    """
    txns = filter_known_state(
        filter_valid_event_time(ledger.filter(has_verdict())), postcodes
    )
    daily_stats = txns.groupBy("state_name", utc_date("txn_s").alias("txn_date")).agg(
        txn_rows(), fraud_rows()
    )
    state_window = Window.partitionBy("state_name").orderBy(unix_date("txn_date"))
    week_window = state_window.rangeBetween(-6, 0)
    baseline_window = state_window.rangeBetween(-baseline_days, -1)
    # Decimals keep the sums of squares exact, so a constant baseline has a standard deviation of exactly zero.
    fraud_count = col("fraud_rows").cast("decimal(15, 0)")
    baseline_sum = zeroifnull(F.sum(fraud_count).over(baseline_window)).cast(
        "decimal(18, 0)"
    )
    scaled_variance = (
        zeroifnull(F.sum(fraud_count * fraud_count).over(baseline_window))
        * baseline_days
        - baseline_sum * baseline_sum
    )
    daily_stats = daily_stats.select(
        "*",
        (
            F.sum("fraud_rows").over(week_window) / F.sum("txn_rows").over(week_window)
        ).alias("rate_7d"),
        ((baseline_sum + sqrt(scaled_variance) * sigmas) / baseline_days).alias(
            "fraud_limit"
        ),
    )
    return daily_stats.withColumn(
        "spike", col("fraud_rows") - col("fraud_limit") > NOISE_MARGIN
    )


def terminal_fraud_ranking(
    ledger: DataFrame, postcodes: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` terminals in each state, ranked by number of defrauded cards."""
    txns = filter_known_state(
        ledger.filter(has_verdict() & isnotnull("pos_id")), postcodes
    )
    terminal_stats = txns.groupBy("state_name", "pos_id").agg(
        txn_rows(), fraud_rows(), fraud_cards(), fraud_rate()
    )
    sort_order = [desc("fraud_cards"), desc("fraud_rows"), "pos_id"]
    ranked = top_per_group(
        terminal_stats.filter("fraud_rows > 0"), ["state_name"], sort_order, top_n
    )
    return ranked.select("state_name", "rank_no", *terminal_stats.columns[1:])
