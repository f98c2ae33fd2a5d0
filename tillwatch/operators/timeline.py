"""Compute point-in-time rule inputs for past transactions, based on the statuses in the ledger."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    equal_null,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.numbers import finite_or_null, sql_double
from tillwatch.functions.verdicts import is_genuine
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.postcodes import COORDINATES, enrich_with_location
from tillwatch.operators.slices import KeySlices
from tillwatch.rules import NOISE_MARGIN


def with_card_history(
    ledger: DataFrame,
    history_sizes: Sequence[int] = (),
    postcodes: DataFrame | None = None,
    card_attributes: DataFrame | None = None,
    event_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ledger rows that have a card and a valid timestamp, with card history features added in one shuffle.

    Args:
        history_sizes: the window sizes for `with_rolling_stats`.
        postcodes: adds coordinates, and `previous_row_id`, `elapsed_s` and `distance_km` relative to the
            previous genuine row by time and `row_id`. Rows with an unknown postcode get nulls and are never
            used as the previous row.
        card_attributes: one row per `card_id`, whose columns are left joined.
        event_conditions: the conditions for `with_latest_prior_events`.
    """
    event_conditions = event_conditions or {}
    slices = KeySlices.fit(ledger, "card_id", ["txn_s", "row_id"], card_uses)
    df = card_uses(ledger)
    lead_in_conditions = [is_genuine(), *event_conditions.values()]
    lead_in_keys = lead_in_conditions
    if postcodes is not None:
        df = enrich_with_location(df, postcodes)
        lead_in_keys = [*lead_in_conditions, isnotnull("latitude")]
    df = slices.with_lead_in(
        df, reduce(or_, lead_in_conditions), max(history_sizes, default=1), lead_in_keys
    )
    df = df.repartition(*slices.group)
    if postcodes is not None:
        df = _with_previous_position(df, slices)
    df = with_latest_prior_events(df, slices, event_conditions)
    if history_sizes:
        df = with_rolling_stats(df, slices, history_sizes)
    if card_attributes is not None:
        df = df.join(slices.replicate(card_attributes), slices.group, "left")
    return df.filter("NOT lead_in").drop("slice", "lead_in")


def with_rolling_stats(
    df: DataFrame, slices: KeySlices, history_sizes: Sequence[int]
) -> DataFrame:
    """For each size n, add `history_<n>`: the `rows`, `mean` and `deviation` of the last n genuine amounts.

    Only rows strictly earlier in the first `slices.order` column are included; the column is null if there are
    none. Statistics are taken at the last genuine row of each timestamp and forward-filled to later timestamps.
    """
    time_col = slices.order[0]
    df = df.withColumns({"_genuine": is_genuine(), "_amount": finite_or_null("amount")})
    genuine_window = slices.window("_genuine")
    stats_cols = []
    for size in history_sizes:
        rolling_window = genuine_window.rowsBetween(1 - size, Window.currentRow)
        stats = struct(
            least(row_number().over(genuine_window), lit(size)).alias("rows"),
            avg("_amount").over(rolling_window).alias("mean"),
            stddev_pop("_amount").over(rolling_window).alias("deviation"),
        )
        stats_cols.append(stats.alias(f"history_{size}"))
    is_last_at_timestamp = ~equal_null(lead(time_col).over(genuine_window), time_col)
    df = df.withColumn(
        "_after", when(col("_genuine") & is_last_at_timestamp, struct(*stats_cols))
    )
    df = df.withColumn(
        "_before", last("_after", ignorenulls=True).over(_preceding_window(slices))
    )
    return df.select("*", "_before.*").drop("_genuine", "_amount", "_after", "_before")


def with_latest_prior_events(
    df: DataFrame, slices: KeySlices, conditions: Mapping[str, Column]
) -> DataFrame:
    """For each named condition, add the time and any coordinates of the latest strictly earlier matching row."""
    if not conditions:
        return df
    event = struct(
        *dict.fromkeys(
            [
                *slices.order,
                "txn_s",
                *(name for name in COORDINATES if name in df.columns),
            ]
        )
    )
    window = _preceding_window(slices)
    return df.withColumns(
        {
            name: F.max(when(condition, event)).over(window)
            for name, condition in conditions.items()
        }
    )


def moving_limit(history_size: int, sigmas: float) -> Column:
    """Return the upper control limit just before a `with_card_history` row; null if its history has no finite amount."""
    return expr(
        f"history_{history_size}.mean + {sql_double(sigmas)} * history_{history_size}.deviation"
    )


def over_moving_limit(history_size: int, sigmas: float) -> Column:
    """Flag rows where the amount exceeds `moving_limit`; null if either is missing."""
    return finite_or_null("amount") - moving_limit(history_size, sigmas) > NOISE_MARGIN


def exceeds_speed_limit(max_kmps: float) -> Column:
    """Flag `with_card_history` rows with impossible travel from the previous genuine row; null if there is none."""
    return expr(
        f"elapsed_s = 0 OR try_divide(distance_km, elapsed_s) > {sql_double(max_kmps)}"
    )


def _preceding_window(slices: KeySlices) -> WindowSpec:
    return (
        Window.partitionBy(*slices.group)
        .orderBy(slices.order[0])
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _with_previous_position(df: DataFrame, slices: KeySlices) -> DataFrame:
    has_location = isnotnull("latitude")
    position = when(
        is_genuine() & has_location, struct("row_id", "txn_s", *COORDINATES)
    )
    window = slices.window().rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(
        "_previous", when(has_location, last(position, ignorenulls=True).over(window))
    )
    return df.withColumns(
        {
            "previous_row_id": col("_previous.row_id"),
            "elapsed_s": expr("txn_s - _previous.txn_s"),
            "distance_km": great_circle_km(
                *COORDINATES, "_previous.latitude", "_previous.longitude"
            ),
        }
    ).drop("_previous")
