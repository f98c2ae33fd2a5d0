"""Tests for time window boundaries in reports, with hand-computed expected values."""

from datetime import date, datetime, timedelta

from tests.building import AWAY, START, create_df, make_ledger_row, create_postcode_dim
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.functions.geo import KM_PER_DEGREE
from tillwatch.functions.times import DAY, HOUR
from tillwatch.network.terminals import cards_at_risk, common_point_of_purchase
from tillwatch.operators import velocity
from tillwatch.reports.backtest import (
    impossible_travel_audit,
    moving_ucl,
    rule_backtest,
    threshold_sweep,
)
from tillwatch.reports.geography import daily_fraud_trend
from tillwatch.reports.members import score_history


def test_velocity_includes_window_start_and_excludes_current_second(spark, monkeypatch):
    transactions = {
        "a": (0, 1),
        "b": (0, 2),
        "c": (HOUR, 1),
        "d": (HOUR + 1, None),
        "e": (DAY, 3),
        "f": (DAY + 1, 3),
    }
    rows = [
        make_ledger_row(row_id, second, 10.0, pos_id=pos_id)
        for row_id, (second, pos_id) in transactions.items()
    ]
    expected = [
        ("a", 1, 0, 0, 0.0, 0, None),
        ("b", 1, 0, 0, 0.0, 0, None),
        ("c", 1, 2, 2, 20.0, 2, HOUR),
        ("d", 1, 1, 3, 30.0, 2, 1),
        ("e", 1, 0, 4, 40.0, 2, DAY - HOUR - 1),
        ("f", 1, 1, 3, 30.0, 2, 1),
    ]
    for max_rows in (0, 100):
        monkeypatch.setattr(velocity, "MAX_ROWS_FOR_FRAMES", max_rows)
        assert_rows_equal(
            velocity.card_velocity(create_df(spark, schemas.LEDGER, rows)), expected
        )


def test_moving_ucl_uses_only_strictly_earlier_genuine_rows(spark):
    rows = [
        make_ledger_row("a", 0, 10.0),
        make_ledger_row("b", 0, 30.0),
        make_ledger_row("c", 1, 50.0, "FRAUD"),
        make_ledger_row("d", 1, None),
        make_ledger_row("e", 2, 50.01),
    ]
    assert_rows_equal(
        moving_ucl(create_df(spark, schemas.LEDGER, rows)).drop("card_id"),
        [
            ("a", 0, None, None, None),
            ("b", 0, None, None, None),
            ("c", 2, 20.0, 50.0, False),
            ("d", 2, 20.0, 50.0, None),
            ("e", 3, 20.0, 50.0, True),
        ],
    )


def test_travel_audit_measures_from_last_known_genuine_location(spark):
    rows = [
        make_ledger_row("a", 0),
        make_ledger_row("b", 100, postcode=99999),
        make_ledger_row("c", 444, status="FRAUD", postcode=AWAY),
        make_ledger_row("d", 445, postcode=AWAY),
        make_ledger_row("e", 445, postcode=AWAY),
    ]
    flagged_df = impossible_travel_audit(
        create_df(spark, schemas.LEDGER, rows), create_postcode_dim(spark)
    )
    assert_rows_equal(
        flagged_df,
        [("c", 1, "FRAUD", "a", 444, KM_PER_DEGREE), ("e", 1, "GENUINE", "d", 0, 0.0)],
    )


def test_backtests_return_all_report_rows_for_empty_ledger(spark):
    empty_dfs = [
        create_df(spark, schema, [])
        for schema in (schemas.LEDGER, schemas.CARD_MEMBER, schemas.MEMBER_SCORE)
    ]
    rule_names = ["low_score", "over_ucl", "too_fast", "any"]
    assert_rows_equal(
        rule_backtest(*empty_dfs, create_postcode_dim(spark)),
        [(name, 0, 0, 0, 0, None, None) for name in rule_names],
    )
    assert threshold_sweep(*empty_dfs, create_postcode_dim(spark)).count() == 81


def test_fraud_limit_counts_missing_days_as_zero(spark):
    days = [0] * 10 + [10, 11]
    rows = [
        make_ledger_row(str(i), day * DAY, status="FRAUD") for i, day in enumerate(days)
    ]
    trend_df = daily_fraud_trend(
        create_df(spark, schemas.LEDGER, rows), create_postcode_dim(spark)
    )
    assert_rows_equal(
        trend_df.select("txn_date", "fraud_limit", "spike"),
        [
            (date(2024, 5, 1), 0.0, True),
            (date(2024, 5, 11), 10.0, False),
            (date(2024, 5, 12), 1.0, False),
        ],
    )


def test_score_history_skips_unchanged_scores_and_orders_late_changes_by_event_time(
    spark,
):
    events = [
        (1, 700, 1),
        (2, 650, 5),
        (3, 600, 3),
        (4, 100, 5),
        (5, 600, 5),
        (6, 500, 8),
        (7, None, 9),
    ]
    changes = [
        (seq, 7, score, START + timedelta(hours=hour), START)
        for seq, score, hour in events
    ]
    versions_df = score_history(
        create_df(spark, schemas.MEMBER_SCORE, [(7, 700), (7, 800)]),
        create_df(spark, schemas.MEMBER_SCORE_CHANGE, changes),
    )
    v2_start = datetime(2024, 5, 1, 3)
    v3_start = datetime(2024, 5, 1, 8)
    assert_rows_equal(
        versions_df,
        [
            (7, 1, 700, None, v2_start),
            (7, 2, 600, v2_start, v3_start),
            (7, 3, 500, v3_start, None),
        ],
    )


def test_common_point_of_purchase_looks_back_one_second_to_fourteen_days_from_first_fraud(
    spark,
):
    fraud_delays = {1: 1, 2: 14 * DAY, 3: DAY, 4: 0, 5: 14 * DAY + 1}
    rows = [
        make_ledger_row(f"visit{card_id}", 0, card_id=card_id)
        for card_id in [*fraud_delays, 6]
    ] + [make_ledger_row("after", 1, card_id=7)]
    rows += [
        make_ledger_row(f"fraud{card_id}", delay, status="FRAUD", card_id=card_id)
        for card_id, delay in fraud_delays.items()
    ]
    ledger_df = create_df(spark, schemas.LEDGER, rows)
    suspect_terminals_df = common_point_of_purchase(ledger_df)
    assert_rows_equal(
        suspect_terminals_df.select("pos_id", "cards", "victim_cards"), [(9, 7, 3)]
    )
    assert_rows_equal(
        cards_at_risk(ledger_df, suspect_terminals_df).select("card_id"), [(6,)]
    )
