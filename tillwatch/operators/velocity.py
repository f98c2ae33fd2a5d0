"""Card velocity features over the trailing windows before each transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    greatest,
    lag,
    lit,
    size,
    zeroifnull,
)

from tillwatch.functions.numbers import positive_or_null
from tillwatch.functions.times import DAY, HOUR, period_start
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.shaping import broadcast_if_small
from tillwatch.operators.trailing import aggregate_sweep_line

# Range frames cost O(rows per card * rows per frame), so cards above this row count use a sweep line instead.
MAX_ROWS_FOR_FRAMES = 2_000
_MAX_BROADCAST_CARDS = 5_000_000
_SUM_COLUMNS = ("uses_1h", "uses_24h", "spend_24h", "terminals_24h")


def card_velocity(ledger: DataFrame) -> DataFrame:
    """For each row with a card and a valid timestamp, aggregate the card's activity strictly before that second.

    Returns `uses_1h`, `uses_24h`, `spend_24h`, `terminals_24h` (distinct) and `since_previous_s`. Typical cards
    use one shuffle and range frames. High-volume cards (hot keys) are pre-aggregated per second, or per terminal
    and day, before any window function is applied.
    """
    row_counts = ledger.groupBy("card_id").count()
    hot_cards = broadcast_if_small(
        row_counts.filter(f"count > {MAX_ROWS_FOR_FRAMES}").select("card_id"),
        _MAX_BROADCAST_CARDS,
    )
    velocity_df = _compute_velocity_by_window(
        card_uses(ledger.join(hot_cards, "card_id", "left_anti"))
    ).unionByName(
        _compute_velocity_by_sweep(
            card_uses(ledger.join(hot_cards, "card_id", "left_semi"))
        )
    )
    return velocity_df.selectExpr(
        "row_id", "card_id", *_SUM_COLUMNS, "txn_s - previous_s AS since_previous_s"
    )


def _compute_velocity_by_window(uses: DataFrame) -> DataFrame:
    card_window = Window.partitionBy("card_id").orderBy("txn_s")
    hour_window, day_window, unbounded_window = (
        card_window.rangeBetween(start, -1)
        for start in (-HOUR, -DAY, Window.unboundedPreceding)
    )
    return uses.withColumns(
        {
            "uses_1h": count("*").over(hour_window),
            "uses_24h": count("*").over(day_window),
            "spend_24h": zeroifnull(F.sum(positive_or_null("amount")).over(day_window)),
            "terminals_24h": size(collect_set("pos_id").over(day_window)),
            "previous_s": F.max("txn_s").over(unbounded_window),
        }
    )


def _compute_velocity_by_sweep(uses: DataFrame) -> DataFrame:
    markers = _build_usage_markers(uses)
    for daily_markers in _build_daily_markers(uses):
        markers = markers.unionByName(daily_markers, allowMissingColumns=True)
    return uses.join(
        aggregate_sweep_line(markers, "card_id", DAY, _SUM_COLUMNS, ["previous_s"]),
        ["card_id", "txn_s"],
    )


def _build_usage_markers(uses: DataFrame) -> DataFrame:
    """Build three markers per transaction: at its event time, and when it leaves the 1-hour and 24-hour windows."""
    hour_ends_same_day = f"pmod(txn_s, {DAY}) + {HOUR} < {DAY}"
    markers = expr(f"""stack(3,
            txn_s,          true,              1,                             1,    spend, txn_s,
            txn_s + {HOUR}, {hour_ends_same_day}, if({hour_ends_same_day}, -1, 1),  NULL, NULL,  NULL,
            txn_s + {DAY},  false,             NULL,                          1,    spend, NULL
        ) AS (at, opens, uses_1h, uses_24h, spend_24h, previous_s)""")
    return uses.withColumn("spend", positive_or_null("amount")).select(
        "card_id", markers
    )


def _build_daily_markers(uses: DataFrame) -> list[DataFrame]:
    """Build markers to count distinct terminals and to carry a card's last transaction time to its next active day."""
    daily_visits = uses.groupBy(
        "card_id", "pos_id", period_start("txn_s", DAY).alias("day")
    ).agg(F.min("txn_s").alias("first_s"), F.max("txn_s").alias("last_s"))
    # Avoid double-counting a terminal while its last visit from the previous day is still in the window.
    previous_expiry = (
        lag("last_s").over(Window.partitionBy("card_id", "pos_id").orderBy("day")) + DAY
    )
    terminal_markers = daily_visits.withColumn(
        "first_s", greatest("first_s", previous_expiry)
    ).selectExpr(
        "card_id",
        "if(pos_id IS NULL, 0, 1) AS terminals_24h",
        f"stack(2, first_s, true, last_s + {DAY}, false) AS (at, opens)",
    )
    active_days = daily_visits.groupBy("card_id", "day").agg(
        F.min("first_s").alias("at"), F.max("last_s").alias("last_s")
    )
    previous_txn_s = lag("last_s").over(Window.partitionBy("card_id").orderBy("day"))
    return [
        terminal_markers,
        active_days.select(
            "card_id",
            "at",
            lit(False).alias("opens"),
            previous_txn_s.alias("previous_s"),
        ),
    ]
