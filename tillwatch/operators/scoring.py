"""Stateful scoring in arrival order, where each genuine verdict updates the card's trusted position.

Cards are independent, so scoring is one shuffle by card followed by a sequential scan of each sorted partition
(see `tillwatch.operators.walk`). A hot card, one with a large share of all messages, is split into slices that
are scanned in parallel. This requires each slice's entry state, which `_resolve_entry_states` computes exactly.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_seconds,
)

from tillwatch import schemas
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.screening import (
    classify,
    geocode,
    select_profile_columns,
    rule_low_score,
    rule_over_ucl,
    travel_speed,
    unscored_reason,
)
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.operators.slices import KeySlices
from tillwatch.operators.walk import (
    FixedLimit,
    MovingLimit,
    RenewedLimit,
    walk_messages,
    walk_to_slice_ends,
)
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.session import checkpoint

_PASSES_BEFORE_STAYING_PUT = 3
_PASSES_BEFORE_WIDENING = 6
_RENEWAL_STATE_SCHEMA = "STRUCT<renewal_no: INT, ucl: DOUBLE, recent: ARRAY<STRUCT<second: BIGINT, amount: DOUBLE>>>"


def replay_score(
    messages: DataFrame,
    lookup: DataFrame,
    postcodes: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Score a backlog of raw messages, returning one verdict per message along with its rule inputs."""
    slices = KeySlices.fit(messages, "card_id", ["seq"], parse_transactions)
    return score_in_order(
        parse_transactions(repartition_for_parallelism(messages)),
        lookup,
        postcodes,
        rules,
        slices,
    )


def score_in_order(
    transactions: DataFrame,
    lookup: DataFrame,
    postcodes: DataFrame,
    rules: Rules = STANDARD_RULES,
    slices: KeySlices | None = None,
    recent_amounts: DataFrame | None = None,
    recent_rows: DataFrame | None = None,
) -> DataFrame:
    """Score each card's transactions in `seq` order, starting from `lookup`. Returns `schemas.VERDICT` rows.

    Args:
        transactions: parsed messages. The optional `imported_score` column overrides the lookup's score
            where it is not null.
        slices: slice boundaries of hot cards by `seq`; fitted to `transactions` by default.
        recent_amounts: `card_id` and `amounts`, oldest first. If given, the limit is recomputed after every
            genuine verdict, and the lookup's limit applies only while a card has no amounts.
        recent_rows: `card_id`, its `recent` genuine rows as `second` and `amount`, oldest first, and the
            `renewed_ucl` computed from them. If given, limits are renewed whenever the transactions'
            zero-based `renewal_no` increases.
    """
    slices = slices or KeySlices.fit(transactions, "card_id", ["seq"])
    profiles = select_profile_columns(lookup).withColumn("listed", lit(True))
    limit_cls = FixedLimit
    if recent_amounts is not None:
        profiles = profiles.join(recent_amounts, "card_id", "left")
        limit_cls = MovingLimit
    elif recent_rows is not None:
        profiles = profiles.join(recent_rows, "card_id", "left")
        limit_cls = RenewedLimit
    rows = _with_initial_state(
        transactions, profiles, postcodes, rules, slices, limit_cls
    )
    if slices.cuts is not None:
        hot_rows = _with_initial_state(
            *map(slices.busy, (transactions, profiles)),
            postcodes,
            rules,
            slices,
            limit_cls,
        )
        candidates = checkpoint(
            _filter_candidates(hot_rows, rules, limit_moves=limit_cls is not FixedLimit)
        )
        rows = _apply_entry_states(
            rows,
            _resolve_entry_states(
                candidates, slices, partial(walk_to_slice_ends, rules, limit_cls)
            ),
        )
    rows = _in_walking_order(rows)
    scanned = rows.mapInArrow(
        partial(walk_messages, rules, limit_cls), rows.drop("basis").schema.toNullable()
    )
    scanned = scanned.withColumns(
        {
            "last_postcode": col("trusted.postcode"),
            "last_ts": timestamp_seconds("trusted.second"),
            "last_seq": col("trusted.seq"),
        }
    )
    return classify(travel_speed(scanned), rules).select(
        *schemas.parse_fields(schemas.VERDICT)
    )


def _with_initial_state(
    transactions: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    rules: Rules,
    slices: KeySlices,
    limit_cls: type[FixedLimit],
) -> DataFrame:
    """Build the scan input by joining each transaction to its card's initial state from the lookup."""
    rows = slices.assign(transactions).join(
        slices.replicate(profiles), slices.group, "left"
    )
    scan_condition = "reason IS NULL"
    renewal_no = "0"
    basis_cols = []
    if limit_cls is MovingLimit:
        basis_cols = [
            expr("CAST(coalesce(amounts, array()) AS ARRAY<DOUBLE>) AS basis")
        ]
    elif limit_cls is RenewedLimit:
        # A renewal can fill in a missing limit, and even unscored messages must report the current limit.
        rows = rows.withColumn(
            "ucl", expr("if(renewal_no > 0, coalesce(renewed_ucl, ucl), ucl)")
        )
        scan_condition = "listed IS NOT NULL"
        renewal_no = "renewal_no"
        basis_cols = [
            expr(
                f"CAST(struct(0, NULL, coalesce(recent, array())) AS {_RENEWAL_STATE_SCHEMA}) AS basis"
            )
        ]
    if "imported_score" in transactions.columns:
        rows = rows.withColumn(
            "score", expr("if(listed, coalesce(imported_score, score), NULL)")
        )
    rows = geocode(rows, postcodes).withColumn("reason", unscored_reason())
    return rows.select(
        "seq",
        "received_at",
        *schemas.parse_fields(schemas.PAYLOAD),
        "txn_ts",
        "ucl",
        "score",
        "reason",
        "slice",
        expr(f"{renewal_no} AS renewal_no"),
        expr(f"{scan_condition} AS followed"),
        # Partition messages that the scan skips by `seq` rather than by card, so they are spread evenly.
        expr(f"if({scan_condition}, card_id, seq) AS lane"),
        rule_low_score(rules).alias("low_score"),
        _position_struct("txn_ts").alias("here"),
        _position_struct("last_ts", "last_").alias("trusted"),
        *basis_cols,
        expr("CAST(NULL AS DOUBLE) AS distance_km"),
    )


def _position_struct(time_col: str, prefix: str = "") -> Column:
    fields = ", ".join(
        prefix + name for name in ("latitude", "longitude", "postcode", "seq")
    )
    schema = "STRUCT<second: BIGINT, latitude: DOUBLE, longitude: DOUBLE, postcode: INT, seq: BIGINT>"
    return expr(f"CAST(struct(unix_seconds({time_col}), {fields}) AS {schema})")


def _in_walking_order(rows: DataFrame, width: int = 1) -> DataFrame:
    """Repartition and sort so that each group of `width` consecutive slices is scanned as one sequence."""
    rows = rows.withColumn("stretch", expr(f"slice DIV {width}"))
    return rows.repartition("lane", "stretch").sortWithinPartitions("lane", "seq")


def _filter_candidates(rows: DataFrame, rules: Rules, limit_moves: bool) -> DataFrame:
    """Filter to the messages that could be accepted, and drop the columns that the scan does not need.

    Any location reachable from a later trusted position is also reachable from an earlier one. Under a fixed
    limit, messages within it can therefore be deduplicated by card, timestamp and postcode, keeping the first.
    """
    rows = rows.filter("reason IS NULL AND NOT low_score")
    if not limit_moves:
        rows = first_per_group(
            rows.filter(~rule_over_ucl(rules)),
            ["card_id", "txn_ts", "postcode"],
            ["seq"],
        )
    return rows.drop(
        "received_at",
        "member_id",
        "pos_id",
        "postcode",
        "transaction_dt",
        "txn_ts",
        "score",
    )


def _resolve_entry_states(
    candidates: DataFrame, slices: KeySlices, scan_fn: Callable
) -> DataFrame:
    """Compute the exact entry state of each slice of the hot cards by fixed-point iteration.

    All slices are scanned in parallel from estimated entry states, and their exit states give the next estimate.
    At convergence every slice starts in the previous slice's exit state, which matches the sequential result.
    Two scans agree from the first message that both accept, so two or three passes are typical, and a moving limit
    takes a few more. As a fallback for cards with long-range dependencies, the number of slices scanned as one
    sequence doubles whenever several passes have failed to halve the number of unconverged slices.
    """
    estimate = candidates.select("card_id", "slice", *_state_columns(candidates)).limit(
        0
    )
    width, unconverged_counts = 1, []
    for pass_no in count(1):
        scan_input = _in_walking_order(_apply_entry_states(candidates, estimate), width)
        exit_states = scan_input.mapInArrow(scan_fn, estimate.schema.toNullable())
        entry_states = checkpoint(_propagate_exit_states(exit_states, slices))
        changed_states = (
            estimate.union(entry_states)
            .groupBy(*entry_states.columns)
            .count()
            .filter("count = 1")
        )
        unconverged_counts.append(
            changed_states.select(*slices.group).distinct().count()
        )
        if width > slices.most_cuts or unconverged_counts[-1] == 0:
            return entry_states
        if (
            pass_no >= _PASSES_BEFORE_WIDENING
            and 2 * unconverged_counts[-1]
            > unconverged_counts[-_PASSES_BEFORE_WIDENING]
        ):
            width *= 2
        estimate = (
            _guess_stationary_states(entry_states, changed_states)
            if pass_no == _PASSES_BEFORE_STAYING_PUT
            else entry_states
        )


def _propagate_exit_states(exit_states: DataFrame, slices: KeySlices) -> DataFrame:
    """Derive each slice's entry state: the latest exit state of earlier slices, since trusted time only increases."""
    state = struct(*_state_columns(exit_states)).alias("state")
    latest_exits = exit_states.groupBy(*slices.group).agg(
        F.max(struct("trusted.second", -col("slice"), state)).alias("exit")
    )
    all_slices = slices.replicate(slices.cuts.selectExpr("busy_key AS card_id"))
    preceding_window = (
        Window.partitionBy("card_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states = all_slices.join(latest_exits, slices.group, "left").withColumn(
        "exit", F.max("exit").over(preceding_window)
    )
    return entry_states.filter("exit IS NOT NULL").select(
        "card_id", "slice", "exit.state.*"
    )


def _guess_stationary_states(
    entry_states: DataFrame, changed_states: DataFrame
) -> DataFrame:
    """Estimate entry states assuming that each card stays in its last exactly known state.

    This helps cards used so often, in locations so far apart, that travel between them always fails the speed
    rule. A scan that starts such a card in the wrong location stays there and never converges with the correct
    scan, and a moving limit can get stuck in the same way. The first entry state that changed is exact, so it is
    forward-filled into later slices, which keep only their own timestamp.
    """
    frontier = changed_states.groupBy("card_id").agg(F.min("slice").alias("last_exact"))
    state_exprs = {
        name: expr(
            f"last(if(slice > last_exact, NULL, {name}), true) OVER (PARTITION BY card_id ORDER BY slice)"
        )
        for name in _state_columns(entry_states)
    }
    state_exprs["trusted"] = state_exprs["trusted"].withField(
        "second", col("trusted.second")
    )
    return checkpoint(
        entry_states.join(frontier, "card_id", "left")
        .withColumns(state_exprs)
        .drop("last_exact")
    )


def _apply_entry_states(rows: DataFrame, entry_states: DataFrame) -> DataFrame:
    """Override the initial state of the slices in `entry_states`, which has at most one row per slice boundary."""
    state_exprs = {
        name: coalesce(f"entry.{name}", name) for name in _state_columns(rows)
    }
    entry_states = entry_states.select(
        "card_id", "slice", struct(*state_exprs).alias("entry")
    )
    return (
        rows.join(broadcast(entry_states), ["card_id", "slice"], "left")
        .withColumns(state_exprs)
        .drop("entry")
    )


def _state_columns(rows: DataFrame) -> list[str]:
    return [name for name in ("trusted", "basis") if name in rows.columns]
