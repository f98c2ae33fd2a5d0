"""Trailing time-window aggregations that run in linear time with bounded window partitions.

A sliding range frame re-aggregates the whole frame for every row and needs all rows of a key in one task.
This module instead buckets time into periods of the window length. Any trailing window is then a prefix of
the current period plus a suffix of the previous one, both running aggregates. Events are pre-aggregated per
second, so a window partition holds at most two rows per second of one period, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, inline, zeroifnull

from tillwatch.functions.times import period_start


def aggregate_trailing_window(
    events: DataFrame,
    key: str,
    window_s: int,
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """For each `key` and `txn_s`, compute sums and maxima over the key's events 1 to `window_s` seconds earlier."""
    boundaries = inline(
        expr(
            f"array(struct(txn_s AS at, true AS opens), struct(txn_s + {window_s} AS at, false AS opens))"
        )
    )
    return aggregate_sweep_line(
        events.select(key, *sum_cols, *max_cols, boundaries),
        key,
        window_s,
        sum_cols,
        max_cols,
    )


def aggregate_sweep_line(
    markers: DataFrame,
    key: str,
    window_s: int,
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute sums (0 if empty) and maxima of the active markers at each `key` and `txn_s` with an opening marker.

    Each marker has a time `at`, in seconds. If `opens` is true, it is active after `at` until the end of its
    `window_s`-second period. Otherwise it is active from the start of its period through `at`, inclusive.
    """
    aggregates = {**dict.fromkeys(sum_cols, F.sum), **dict.fromkeys(max_cols, F.max)}
    per_second_df = markers.groupBy(key, "at", "opens").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    per_second_df = per_second_df.withColumn("period", period_start("at", window_s))
    period_window = Window.partitionBy(key, "period")
    forward_window = period_window.orderBy("at", "opens").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reverse_window = period_window.orderBy(desc("at"), "opens").rowsBetween(
        Window.unboundedPreceding, -1
    )

    active_aggregates = {}
    for name, agg_fn in aggregates.items():
        opening_agg = agg_fn(expr(f"if(opens, {name}, NULL)")).over(forward_window)
        closing_agg = agg_fn(expr(f"if(opens, NULL, {name})")).over(reverse_window)
        if name in sum_cols:
            active_aggregates[name] = zeroifnull(opening_agg) + zeroifnull(closing_agg)
        else:
            active_aggregates[name] = greatest(opening_agg, closing_agg)
    return (
        per_second_df.withColumns(active_aggregates)
        .filter("opens")
        .selectExpr(key, "at AS txn_s", *aggregates)
    )
