"""Unsupervised anomaly scoring of transactions against per-card baselines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillwatch.functions.geo import EARTH_RADIUS_KM, CARTESIAN_EXPRS
from tillwatch.functions.numbers import finite_or_null, sql_double
from tillwatch.functions.times import DAY, HOUR, period_start
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.operators.shaping import skew_join

# Smoothing priors for cards with little history: five pseudo-observations with this log-amount variance,
# a travel range of about 100 km, and roughly a one-in-three chance of a second transaction within the hour.
_PRIOR_ROWS = 5
_PRIOR_LOG_VARIANCE = 0.5
_PRIOR_RANGE_KM = 100
_PRIOR_TRANSACTIONS_PER_HOUR = 0.3


def transaction_anomaly_score(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Compute `anomaly_score` for each row with a card, a finite amount and a valid time; higher is more anomalous.

    A card's baseline covers amount, location (centroid and variance) and transaction frequency. The score sums
    log(1 + d) over the three, where d is the row's deviation from the baseline, normalized by the card's own
    spread. The logarithm prevents any single deviation from dominating the score.

    Duplicate rows from retried writes count once. Baselines are pre-aggregated by card and hour, so a
    high-volume card's transactions are never shuffled to a single task.
    """
    transactions = card_uses(
        ledger.drop("status").filter(isnotnull(finite_or_null("amount")))
    )
    transactions = enrich_with_location(transactions, postcodes).withColumns(
        {
            "hour": period_start("txn_s", HOUR),
            "log_amount": F.expr("log1p(abs(amount))"),
            **{axis: F.expr(km_expr) for axis, km_expr in CARTESIAN_EXPRS.items()},
        }
    )
    squared_distance_expr = " + ".join(
        f"pow({axis} - centre_{axis}, 2)" for axis in CARTESIAN_EXPRS
    )
    deviation_exprs = (
        "pow(log_amount - usual_amount, 2) / amount_variance",
        f"coalesce(({squared_distance_expr}) / place_variance, 0)",
        "(uses - 1) / usual_uses",
    )
    score_expr = " + ".join(f"log1p({deviation})" for deviation in deviation_exprs)
    baselines = _compute_card_baselines(
        transactions.select(
            "card_id", "txn_s", "pos_id", "hour", "log_amount", *CARTESIAN_EXPRS
        ).distinct()
    )
    return skew_join(transactions, baselines, ["card_id", "hour"]).selectExpr(
        "row_id", "card_id", f"{score_expr} AS anomaly_score"
    )


def _compute_card_baselines(transactions: DataFrame) -> DataFrame:
    """Return the transaction count (`uses`) per card and hour, with the card's all-time baseline statistics."""
    sum_exprs = {
        "rows": "1",
        "logs": "log_amount",
        "squares": "pow(log_amount, 2)",
        "placed": "int(x IS NOT NULL)",
    }
    sum_exprs |= {axis: axis for axis in CARTESIAN_EXPRS}
    # Multiples of 1/1024 sum exactly in floating point, so the scores do not depend on row order.
    exact_sums = (
        F.expr(f"sum(rint({expr} * 1024) / 1024) AS {name}")
        for name, expr in sum_exprs.items()
    )
    hourly_totals = transactions.groupBy("card_id", "hour").agg(*exact_sums)
    card_window = Window.partitionBy("card_id")
    card_totals = hourly_totals.select(
        "card_id",
        "hour",
        col("rows").alias("uses"),
        (F.max("hour").over(card_window) - F.min("hour").over(card_window) + DAY).alias(
            "active_s"
        ),
        *(F.sum(name).over(card_window).alias(f"all_{name}") for name in sum_exprs),
    )
    centroid_squared_norm = " + ".join(
        f"pow(centre_{axis}, 2)" for axis in CARTESIAN_EXPRS
    )
    return card_totals.selectExpr(
        "card_id",
        "hour",
        "uses",
        "all_logs / all_rows AS usual_amount",
        f"""(greatest(all_squares - all_logs * usual_amount, 0) + {_PRIOR_ROWS * _PRIOR_LOG_VARIANCE})
            / (all_rows + {_PRIOR_ROWS}) AS amount_variance""",
        *(
            f"try_divide(all_{axis}, all_placed) AS centre_{axis}"
            for axis in CARTESIAN_EXPRS
        ),
        f"{sql_double(EARTH_RADIUS_KM**2 + _PRIOR_RANGE_KM**2)} - ({centroid_squared_norm}) AS place_variance",
        f"all_rows * {HOUR} / active_s + {_PRIOR_TRANSACTIONS_PER_HOUR} AS usual_uses",
    )
