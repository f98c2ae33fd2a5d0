"""Tests for graph algorithms and radius searches, checked against brute-force results."""

import math
import random
from itertools import combinations

import pytest

from tests.building import create_df, make_ledger_row
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.functions.geo import EARTH_RADIUS_KM
from tillwatch.network import terminals
from tillwatch.network.components import connected_components
from tillwatch.network.hotspots import find_pairs_within_radius
from tillwatch.network.rings import fraud_rings, fraud_risk_propagation


def create_fraud_ledger(spark, card_terminal_pairs):
    rows = [
        make_ledger_row(str(n), 0, status="FRAUD", card_id=card_id, pos_id=pos_id)
        for n, (card_id, pos_id) in enumerate(card_terminal_pairs)
    ]
    return create_df(spark, schemas.LEDGER, rows)


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    chain = [(node, node + 1) for node in range(300)]
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    components_df = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", [*chain, *star, *star, (-7, -7)])
    )
    expected = (
        [(node, 0) for node in range(301)]
        + [(node, 1000) for node in [*range(1000, 1200), 2000]]
        + [(-7, -7)]
    )
    assert_rows_equal(components_df, expected)


def test_card_and_terminal_with_same_id_are_distinct_nodes(spark):
    rings_df = fraud_rings(
        create_fraud_ledger(spark, [(1, 2), (2, 1), (3, 1)] * 2 + [(1, 1)])
    )
    assert_rows_equal(
        rings_df,
        [
            ("card", 1, 1, 1, 1),
            ("terminal", 2, 1, 1, 1),
            ("card", 2, 2, 2, 1),
            ("card", 3, 2, 2, 1),
            ("terminal", 1, 2, 2, 1),
        ],
    )


def test_shared_victim_counts_are_exact_with_high_degree_cards(spark, monkeypatch):
    monkeypatch.setattr(terminals, "TERMINALS_PER_SHARE", 4)
    rng = random.Random(5)
    edge_probabilities = {1: 1.0, 2: 0.5, 3: 0.5} | dict.fromkeys(range(4, 40), 0.05)
    victims = {
        pos_id: {
            card_id
            for card_id, probability in edge_probabilities.items()
            if rng.random() < probability
        }
        for pos_id in range(40)
    }
    expected = [
        (
            a,
            b,
            len(victims[a]),
            len(victims[b]),
            shared_count,
            shared_count / len(victims[a] | victims[b]),
        )
        for a, b in combinations(victims, 2)
        if (shared_count := len(victims[a] & victims[b])) >= 2
    ]
    ledger_df = create_fraud_ledger(
        spark,
        [
            (card_id, pos_id)
            for pos_id, card_ids in victims.items()
            for card_id in card_ids
        ],
    )
    assert_rows_equal(terminals.shared_victim_terminals(ledger_df), expected)


def test_risk_is_zero_without_seeds_and_fraud_with_null_terminal_is_a_seed(spark):
    genuine_rows = [make_ledger_row("a", 0, card_id=1, pos_id=1)]
    risks_df = fraud_risk_propagation(
        create_df(spark, schemas.LEDGER, genuine_rows), steps=1
    )
    assert_rows_equal(
        risks_df, [("card", 1, 1, False, 0.0), ("terminal", 1, 1, False, 0.0)]
    )
    seeded_rows = genuine_rows + [
        make_ledger_row(f"b{card_id}", 0, status="FRAUD", card_id=card_id, pos_id=None)
        for card_id in (1, 2)
    ]
    risks_df = fraud_risk_propagation(
        create_df(spark, schemas.LEDGER, seeded_rows), steps=1
    )
    assert_rows_equal(
        risks_df, [("card", 1, 1, True, 0.15), ("terminal", 1, 1, False, 0.85)]
    )


def test_radius_search_finds_pairs_across_antimeridian_equator_and_pole(spark):
    rng = random.Random(2)
    centres = [(0, 0), (0, 180), (0, -180), (60, 180), (60, -180)]
    sites = [
        (lat + rng.uniform(-0.2, 0.2), lon + rng.uniform(-0.2, 0.2))
        for lat, lon in centres * 30
    ]
    sites += [(90 - rng.uniform(0, 0.15), rng.uniform(-180, 180)) for _ in range(40)]

    def to_unit_vector(site):
        lat, lon = map(math.radians, site)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    expected = [
        (a, b)
        for a, site_a in enumerate(sites)
        for b, site_b in enumerate(sites)
        if 2
        * EARTH_RADIUS_KM
        * math.asin(
            min(math.dist(to_unit_vector(site_a), to_unit_vector(site_b)) / 2, 1)
        )
        <= 10
    ]
    sites_df = create_df(
        spark,
        "id INT, latitude DOUBLE, longitude DOUBLE",
        [(n, *site) for n, site in enumerate(sites)],
    )
    assert_rows_equal(
        find_pairs_within_radius(sites_df, 10).selectExpr(
            "site.id AS a", "near.id AS b"
        ),
        expected,
    )
