"""Tests for reports on a small synthetic issuer dataset, with hand-computed expected rows."""

import hashlib
from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.building import (
    AWAY,
    HOME,
    SOUTH,
    ZIP_CODES,
    create_df,
    make_ledger_row,
    make_message_rows,
    payload,
    format_timestamp,
)
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.cli import QUERIES
from tillwatch.functions.geo import KM_PER_DEGREE
from tillwatch.functions.times import DAY
from tillwatch.reports.ledger_audit import review_sample

TABLES = {
    "zip_codes": ZIP_CODES,
    # Card 2 is shared by members 7 and 8. Member 9 has no score, and card 4 has no member.
    "card_member": [
        (1, 7, None, format_timestamp(-100 * DAY), None, None),
        (2, 7, None, format_timestamp(DAY), None, None),
        (2, 8, None, None, None, None),
        (3, 9, None, None, None, None),
        (5, 7, None, None, None, None),
    ],
    "member_score": [(7, 700), (8, 150), (8, 450)],
    "card_lookup": [
        (1, 100.0, HOME, format_timestamp(0), 700),
        (2, 40.0, HOME, format_timestamp(0), 220),
    ],
    "card_transactions": [
        make_ledger_row("a", -20 * DAY, 10.0),
        make_ledger_row("b", 600, 30.0, postcode=AWAY),
        make_ledger_row("c", 700, 500.0, "FRAUD", pos_id=8),
        make_ledger_row("d", -60, 20.0, card_id=2),
        make_ledger_row("e", 800, 200.0, "FRAUD", card_id=2, pos_id=8),
        make_ledger_row("f", 900, None, "FRAUD", card_id=3, postcode=SOUTH),
        make_ledger_row(
            "g", 900, 5.0, "genuine", card_id=4, postcode=99999, pos_id=None
        ),
        make_ledger_row("h", 950, 7.0, "FRAUD"),
    ],
    # Message 1 is future-dated but accepted, which causes 2 and 3 to be declined. Messages 3 and 4 exceed the UCL.
    "pos_messages": make_message_rows(
        [
            payload(1000),
            payload(400, amount=20.0),
            payload(1000, amount=300.0),
            payload(1100, amount=120.0),
            payload(1050),
            payload(60, card_id=2, amount=30.0),
            payload(60, card_id=4),
            "{",
        ]
    ),
}
MAY_1 = date(2024, 5, 1)
AHEAD = datetime(2024, 5, 1, 0, 16, 40)
EXPECTED = {
    "late_transactions": [
        (2, 1, datetime(2024, 5, 1, 0, 6, 40), AHEAD, 600, 1, True),
        (3, 1, AHEAD, AHEAD, 0, 1, False),
    ],
    "card_lockouts": [(1, 2, 4, 3, 0, 2, 2, 5)],
    "clock_lockouts": [(9, 2, 1045, 1, 1, 20.0)],
    "rule_hit_breakdown": [
        (MAY_1, "none", "GENUINE", 3, 2, 130.0),
        (MAY_1, "too_fast", "FRAUD", 1, 1, 20.0),
        (MAY_1, "over_ucl+too_fast", "FRAUD", 1, 1, 300.0),
        (MAY_1, "over_ucl", "FRAUD", 1, 1, 120.0),
        (MAY_1, "no_profile", "UNSCORED", 1, 1, 50.0),
        (MAY_1, "bad_payload", "UNSCORED", 1, 0, 0.0),
    ],
    "rule_change_impact": [
        (4, 1, 120.0, "FRAUD", "GENUINE", False),
        (5, 1, 50.0, "GENUINE", "FRAUD", True),
        (6, 2, 30.0, "GENUINE", "FRAUD", False),
    ],
    "profile_drift": [
        (1, 100.0, 50.0, 0.5, "none", KM_PER_DEGREE, 600),
        (2, 40.0, 20.0, 0.5, "blocked", 0.0, -60),
    ],
    "profile_coverage_gaps": [
        (3, "no_score", 1, 0),
        (4, "no_member", 1, 1),
        (5, "no_genuine", 0, 0),
    ],
    "ledger_quality_report": [
        ("2024-04", 2, 0, 0, 0, 0, 0, 0, 0),
        ("2024-05", 6, 1, 1, 1, 1, 1, 1, 0),
    ],
    "fraud_geo_rollup": [
        ("city", "2024-04", "North", "Home", 2, 0, 0.0, 0, 0.0),
        ("state", "2024-04", "North", None, 2, 0, 0.0, 0, 0.0),
        ("month", "2024-04", None, None, 2, 0, 0.0, 0, 0.0),
        ("city", "2024-05", "North", "Home", 3, 3, 1.0, 2, 707.0),
        ("city", "2024-05", "North", "Away", 1, 0, 0.0, 0, 0.0),
        ("city", "2024-05", "South", "Far", 1, 1, 1.0, 1, 0.0),
        ("state", "2024-05", "North", None, 4, 3, 0.75, 2, 707.0),
        ("state", "2024-05", "South", None, 1, 1, 1.0, 1, 0.0),
        ("month", "2024-05", None, None, 5, 4, 0.8, 3, 707.0),
        ("total", None, None, None, 7, 4, 4 / 7, 3, 707.0),
    ],
    "terminal_fraud_ranking": [
        ("North", 1, 8, 2, 2, 2, 1.0),
        ("North", 2, 9, 4, 1, 1, 0.25),
        ("South", 1, 9, 1, 1, 1, 1.0),
    ],
    "member_exposure": [
        (7, 700, 3, 140.0, 60.0, 707.0, 2),
        (8, 150, 1, 40.0, 20.0, 200.0, 1),
        (9, None, 1, 0.0, 0.0, 0.0, 1),
    ],
    "fraud_by_score_and_tenure": [
        ("600_up", "new", 1, 1, 0, 0.0),
        ("600_up", "first_year", 3, 1, 2, 2 / 3),
        ("under_200", "before_issue", 2, 1, 1, 0.5),
        ("unknown", "unknown", 1, 1, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def issuer_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("issuer"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, issuer_dir, name):
    assert_rows_equal(QUERIES[name](spark, issuer_dir), EXPECTED[name])


def test_review_sample_selects_lowest_hashes_and_weights_sum_to_stratum_size(spark):
    row_ids = [f"row {i}" for i in range(25)]
    rows = [make_ledger_row(row_id, 0) for row_id in row_ids]
    rows += [
        make_ledger_row("x", 0, status="FRAUD"),
        make_ledger_row("y", 0, status=""),
    ]
    sampled_ids = sorted(
        row_ids,
        key=lambda row_id: hashlib.sha256(f"review:{row_id}".encode()).hexdigest(),
    )[:10]
    expected = [
        *((row_id, MAY_1, "GENUINE", 1, 25, 2.5) for row_id in sampled_ids),
        ("x", MAY_1, "FRAUD", 1, 1, 1.0),
    ]
    assert_rows_equal(review_sample(create_df(spark, schemas.LEDGER, rows)), expected)
