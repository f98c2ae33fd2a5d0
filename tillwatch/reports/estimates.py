"""Approximate distinct counts and quantiles from fixed-size sketches, for groups too large to aggregate exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import format_month, utc_date
from tillwatch.functions.verdicts import has_verdict
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.postcodes import filter_known_state
from tillwatch.reports.measures import defrauded_card_id, txn_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_card_sketches(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of active and defrauded cards per state and day."""
    txns = filter_known_state(card_uses(ledger), postcodes)
    return txns.groupBy("state_name", utc_date("txn_s").alias("txn_date")).agg(
        txn_rows(),
        hll_sketch_agg("card_id", SKETCH_BITS).alias("active_cards"),
        hll_sketch_agg(defrauded_card_id(), SKETCH_BITS).alias("fraud_cards"),
    )


def active_cards_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches into daily, monthly and all-time card count estimates per state."""
    period_labels = array(
        col("txn_date").cast("string"), format_month("txn_date"), lit("all")
    )
    per_period = sketches.withColumn("period_label", explode(period_labels))
    return per_period.groupBy("state_name", "period_label").agg(*_merge_sketch_aggs())


def active_cards_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the daily sketches in an inclusive date range into card count estimates per state."""
    return (
        sketches.filter(col("txn_date").between(start_date, end_date))
        .groupBy("state_name")
        .agg(*_merge_sketch_aggs())
    )


def amount_quantiles(ledger: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate amount quantiles per verdict and postcode. A null postcode marks the verdict's overall row.

    Each quantile is an observed amount with a relative rank error of at most 1 / `accuracy`.
    """
    txns = ledger.filter(has_verdict() & isnotnull(finite_or_null("amount")))
    postcode_keys = expr(
        "explode(if(postcode IS NULL, array(NULL), array(postcode, NULL)))"
    )
    quantiles = (
        txns.withColumn("postcode", postcode_keys)
        .groupBy("status", "postcode")
        .agg(
            txn_rows(),
            percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
                "amounts"
            ),
        )
    )
    quantile_cols = (
        get("amounts", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return quantiles.select("status", "postcode", "txn_rows", *quantile_cols)


def _merge_sketch_aggs() -> list[Column]:
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("active_cards", "fraud_cards")
    )
    return [F.sum("txn_rows").alias("txn_rows"), *estimates]
