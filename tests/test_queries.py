"""Parity tests: every query expressible in SQL must match its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import SMALL_SLICE_CONF
from tests.comparing import assert_matches_sql
from tillwatch.cli import QUERIES
from tillwatch.operators import velocity
from tillwatch.plain_sql import load_statement

HOT_KEY_SPLITTING_QUERIES = [
    "continuous_operation",
    "impossible_travel_audit",
    "moving_ucl",
    "replay_score",
    "score_history",
    "stream_adaptive_ucl",
    "stream_score_refresh",
    "threshold_sweep",
]
MAIN_JOBS = [
    "card_profile",
    "card_velocity",
    "classify",
    "fraud_hotspots",
    "rule_backtest",
    "stream_score",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Run the selected cases concurrently, since a query on tables this small mostly uses a single core."""
    sliced_session = spark.newSession()
    for key, value in SMALL_SLICE_CONF.items():
        sliced_session.conf.set(key, value)
    setups = {
        "awkward": (spark, awkward_dir),
        "sliced": (sliced_session, awkward_dir),
        "sample": (spark, sample_dir),
    }

    def compare(tables: str, name: str) -> int:
        session, data_dir = setups[tables]
        return assert_matches_sql(
            QUERIES[name](session, data_dir), load_statement(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }


def test_velocity_matches_sql_for_hot_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(velocity, "MAX_ROWS_FOR_FRAMES", 30)
    assert_matches_sql(
        QUERIES["card_velocity"](spark, awkward_dir),
        load_statement("card_velocity"),
        awkward_dir,
    )
