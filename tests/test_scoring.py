"""Tests for scoring in arrival order: rule boundaries, and hot cards against a sequential reference implementation."""

import random
import statistics
from unittest import mock

import pytest

from tests.building import (
    AWAY,
    HOME,
    SOUTH,
    create_df,
    make_message_rows,
    payload,
    create_postcode_dim,
    format_timestamp,
)
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.functions.geo import KM_PER_DEGREE
from tillwatch.operators import scoring
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.screening import normalize_lookup
from tillwatch.operators.slices import MIN_ROWS_SETTING, PER_PARTITION_SETTING
from tillwatch.rules import COMPUTED_LIMIT_RULES, NOISE_MARGIN

# Each case: profile overrides (defaults: limit 100, score 200, at HOME at second 0), messages, and expected outcomes.
CASES = {
    "on both thresholds": ({}, [{"second": 60, "amount": 100.0}], ["GENUINE"]),
    "low score": ({"score": 199}, [{"second": 60}], ["FRAUD"]),
    "over the limit": ({}, [{"second": 60, "amount": 100.01}], ["FRAUD"]),
    "just too fast": ({}, [{"second": 444, "postcode": AWAY}], ["FRAUD"]),
    "just slow enough": ({}, [{"second": 445, "postcode": AWAY}], ["GENUINE"]),
    "same second": ({}, [{"second": 0}], ["FRAUD"]),
    "late": ({}, [{"second": -1}], ["FRAUD"]),
    "delivered twice": ({}, [{"second": 60}, {"second": 60}], ["GENUINE", "FRAUD"]),
    "standing still": (
        {"postcode": SOUTH},
        [{"second": 1, "postcode": SOUTH}],
        ["GENUINE"],
    ),
    "fraud keeps the position": (
        {},
        [{"second": 100, "postcode": AWAY}, {"second": 200}],
        ["FRAUD", "GENUINE"],
    ),
    "genuine moves the position": (
        {},
        [{"second": 445, "postcode": AWAY}, {"second": 500}],
        ["GENUINE", "FRAUD"],
    ),
    "arrival order decides": (
        {},
        [{"second": 90}, {"second": 60}],
        ["GENUINE", "FRAUD"],
    ),
    "unscored keeps the position": (
        {},
        [{"second": 90, "amount": None}, {"second": 60}],
        ["bad_payload", "GENUINE"],
    ),
    "unknown card": ({"card_id": -1}, [{"second": 60}], ["no_profile"]),
    "endless limit": ({"ucl": float("inf")}, [{"second": 60}], ["no_profile"]),
    "unknown postcode": ({}, [{"second": 60, "postcode": 99999}], ["unknown_postcode"]),
    "unknown last postcode": (
        {"postcode": 99999},
        [{"second": 60}],
        ["unknown_postcode"],
    ),
    "impossible date": (
        {},
        [{"second": 60, "transaction_dt": "31-02-2024 00:00:00"}],
        ["bad_timestamp"],
    ),
}


def make_profile_row(card: int, **overrides) -> tuple:
    defaults = {
        "card_id": card,
        "ucl": 100.0,
        "postcode": HOME,
        "transaction_dt": format_timestamp(0),
        "score": 200,
    }
    return tuple((defaults | overrides).values())


@pytest.fixture(scope="module")
def outcomes(spark):
    """Score all cases in one job, using a separate card for each case."""
    cases = list(CASES.values())
    lookup = [
        make_profile_row(card, **overrides)
        for card, (overrides, _, _) in enumerate(cases)
    ]
    payloads = [
        payload(card_id=card, **fields)
        for card, (_, messages, _) in enumerate(cases)
        for fields in messages
    ]
    verdicts = scoring.replay_score(
        create_df(spark, schemas.MESSAGE, make_message_rows(payloads)[::-1]),
        normalize_lookup(create_df(spark, schemas.LOOKUP, lookup)),
        create_postcode_dim(spark),
    )
    outcomes_by_case = {name: [] for name in CASES}
    for verdict in verdicts.orderBy("seq").collect():
        outcomes_by_case[list(CASES)[verdict.card_id]].append(
            verdict.reason or verdict.status
        )
    return outcomes_by_case


@pytest.mark.parametrize("case", CASES)
def test_rule_edge_cases(outcomes, case):
    assert outcomes[case] == CASES[case][2]


def compute_reference_verdicts(
    transactions: list[tuple], limit_moves: bool
) -> list[tuple]:
    last_second = 0
    last_postcode = HOME
    last_seq = None
    amounts = []
    verdicts = []
    for seq, (second, postcode, amount) in enumerate(transactions, 1):
        recent_amounts = amounts[-10:] if limit_moves else []
        limit = (
            statistics.mean(recent_amounts) + 3 * statistics.pstdev(recent_amounts)
            if recent_amounts
            else 100.0
        )
        km = 0 if postcode == last_postcode else KM_PER_DEGREE
        is_genuine = (
            second > last_second
            and km / (second - last_second) <= 0.25
            and amount - limit <= NOISE_MARGIN
        )
        verdicts.append((seq, last_seq, limit, "GENUINE" if is_genuine else "FRAUD"))
        if is_genuine:
            last_second = second
            last_postcode = postcode
            last_seq = seq
            amounts.append(amount)
    return verdicts


TRAFFIC_PATTERNS = {
    "wandering": lambda n, rng: (
        200 * n + rng.randrange(-300, 300),
        rng.choice([HOME, AWAY]),
    ),
    # Messages are too close together to allow travel, so a wrong initial position for a slice never self-corrects.
    "two places at once": lambda n, rng: (1000 + n, rng.choice([HOME, AWAY])),
    # If accepted, a future-dated message causes the card's messages to be rejected for many slices.
    "clocks running ahead": lambda n, rng: (
        20 * n + (2000 if n % 70 == 0 else 0),
        rng.choice([HOME] * 3 + [AWAY]),
    ),
}


def assert_matches_reference_verdicts(
    spark, transactions: list[tuple], limit_moves: bool
) -> None:
    verdicts = scoring.score_in_order(
        parse_transactions(
            create_df(
                spark,
                schemas.MESSAGE,
                make_message_rows([payload(*txn) for txn in transactions]),
            )
        ),
        normalize_lookup(create_df(spark, schemas.LOOKUP, [make_profile_row(1)])),
        create_postcode_dim(spark),
        COMPUTED_LIMIT_RULES,
        recent_amounts=(
            spark.sql("SELECT 2L AS card_id, array(1D) AS amounts")
            if limit_moves
            else None
        ),
    )
    assert_rows_equal(
        verdicts.select("seq", "last_seq", "ucl", "status"),
        compute_reference_verdicts(transactions, limit_moves),
    )


def generate_transactions(traffic: str, count: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (*TRAFFIC_PATTERNS[traffic](n, rng), float(rng.randrange(10, 115)))
        for n in range(1, count)
    ]


@pytest.fixture
def stretch_widths():
    """Yield a callable that returns the segment width, in slices, of each scoring pass so far."""
    with mock.patch.object(
        scoring, "_in_walking_order", wraps=scoring._in_walking_order
    ) as ordering_spy:
        yield lambda: [
            call.args[1] for call in ordering_spy.call_args_list if len(call.args) > 1
        ]


@pytest.mark.parametrize("limit_moves", [False, True])
@pytest.mark.parametrize("traffic", TRAFFIC_PATTERNS)
def test_sliced_scoring_matches_sequential_reference(
    spark, tiny_slices, traffic, limit_moves
):
    assert_matches_reference_verdicts(
        spark, generate_transactions(traffic, 250), limit_moves
    )


@pytest.mark.parametrize("limit_moves", [False, True])
def test_stationary_card_is_scored_without_widening_segments(
    spark, configure, stretch_widths, limit_moves
):
    configure({MIN_ROWS_SETTING: 200, PER_PARTITION_SETTING: 100})
    assert_matches_reference_verdicts(
        spark, generate_transactions("two places at once", 6000), limit_moves
    )
    assert len(stretch_widths()) > 3
    assert set(stretch_widths()) == {1}


def test_segment_widening_alone_matches_reference(
    spark, tiny_slices, stretch_widths, monkeypatch
):
    monkeypatch.setattr(scoring, "_PASSES_BEFORE_STAYING_PUT", 0)
    monkeypatch.setattr(scoring, "_PASSES_BEFORE_WIDENING", 1)
    assert_matches_reference_verdicts(
        spark, generate_transactions("two places at once", 250), limit_moves=False
    )
    assert stretch_widths()[:4] == [1, 2, 4, 8]
