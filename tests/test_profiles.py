"""Tests for card profiles, using handwritten transaction histories."""

import pytest

from tests.building import AWAY, HOME, create_df, make_ledger_row
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tillwatch import schemas
from tillwatch.operators.profiles import (
    card_profile,
    card_ucl,
    last_location,
    last_n_genuine,
)
from tillwatch.rules import Rules


def test_ucl_uses_population_stddev_of_last_ten_genuine_amounts(spark):
    older_rows = [make_ledger_row(f"old{n}", n, 5000.0) for n in range(2)]
    latest_genuine_rows = [
        make_ledger_row(f"new{n}", 100 + n, 10.0 * n) for n in range(1, 11)
    ]
    non_genuine_rows = [
        make_ledger_row(f"bad{n}", 200 + n, 9000.0, status)
        for n, status in enumerate(["FRAUD", "genuine", None])
    ]
    [ucl_row] = card_ucl(
        last_n_genuine(
            create_df(
                spark,
                schemas.LEDGER,
                older_rows + latest_genuine_rows + non_genuine_rows,
            )
        )
    ).collect()
    assert tuple(ucl_row) == (1, 10, 55.0, pytest.approx(141.1684, abs=1e-4))


def test_ucl_equals_amount_for_single_or_identical_amounts(spark):
    rows = [make_ledger_row(f"a{n}", n, 0.1) for n in range(10)]
    rows += [
        make_ledger_row("b", 0, 5.0, card_id=2),
        make_ledger_row("c", 0, float("nan"), card_id=3),
    ]
    ucl_df = card_ucl(last_n_genuine(create_df(spark, schemas.LEDGER, rows)))
    assert collect_sorted_rows(ucl_df.select("card_id", "ucl")) == [
        (1, 0.1),
        (2, 5.0),
        (3, None),
    ]


def test_last_location_keeps_nulls_and_breaks_ties_by_highest_row_id(spark):
    rows = [
        make_ledger_row("a", 5),
        make_ledger_row("b", 5, postcode=AWAY),
        make_ledger_row("c", 1, card_id=2),
        make_ledger_row("d", 2, card_id=2, postcode=None),
    ]
    locations_df = last_location(last_n_genuine(create_df(spark, schemas.LEDGER, rows)))
    assert_rows_equal(
        locations_df.select("card_id", "postcode"), [(1, AWAY), (2, None)]
    )


def test_profile_requires_score_and_genuine_rows_and_applies_custom_rules(spark):
    history = [
        make_ledger_row("a", 1, 500.0),
        make_ledger_row("b", 2, 10.0),
        make_ledger_row("c", 3, 30.0),
    ]
    history += [
        make_ledger_row("d", 1, card_id=2),
        make_ledger_row("e", 1, status="FRAUD", card_id=3),
    ]
    card_members = [
        (card_id, member_id, None, None, None, None)
        for card_id, member_id in [(1, 7), (1, 8), (2, 9), (3, 7)]
    ]
    profiles_df = card_profile(
        create_df(spark, schemas.LEDGER, history),
        create_df(spark, schemas.CARD_MEMBER, card_members),
        create_df(spark, schemas.MEMBER_SCORE, [(7, 600), (8, 300), (8, None)]),
        Rules(history_size=2, sigmas=1),
    )
    assert_rows_equal(
        profiles_df.select("card_id", "ucl", "postcode", "score"),
        [(1, 30.0, HOME, 300)],
    )


@pytest.mark.parametrize(
    "settings", [{"history_size": 0}, {"max_kmps": 0}, {"max_kmps": float("inf")}]
)
def test_invalid_rule_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
