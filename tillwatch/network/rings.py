"""Fraud ring detection and risk propagation on the bipartite graph of cards and terminals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, when

from tillwatch.functions.numbers import sql_double
from tillwatch.functions.verdicts import is_fraud
from tillwatch.network.components import connected_components
from tillwatch.operators.shaping import skew_join
from tillwatch.session import checkpoint

_NODE_TYPES = {"card_id": "card", "pos_id": "terminal"}
_MAX_BROADCAST_NODES = 2_000_000


def fraud_rings(ledger: DataFrame, min_frauds: int = 2) -> DataFrame:
    """Return cards and terminals connected by edges of at least `min_frauds` FRAUD rows, with ring ID and size."""
    frauds = ledger.filter(is_fraud()).select("card_id", "pos_id").dropna()
    edges = checkpoint(
        frauds.groupBy("card_id", "pos_id").count().filter(col("count") >= min_frauds)
    )
    # Represent each terminal by its smallest card ID, giving a card-only graph with the same number of edges.
    representatives = edges.groupBy("pos_id").agg(F.min("card_id").alias("node"))
    rings = connected_components(
        skew_join(edges, representatives, "pos_id").select("card_id", "node")
    )
    nodes = rings.selectExpr(
        "'card' AS node_type", "node AS node_id", "component AS ring_id"
    ).union(
        skew_join(representatives, rings, "node").selectExpr(
            "'terminal'", "pos_id", "component"
        )
    )
    nodes = checkpoint(nodes)
    ring_sizes = nodes.groupBy("ring_id").agg(
        *(
            expr(f"count_if(node_type = '{node_type}') AS ring_{node_type}s")
            for node_type in _NODE_TYPES.values()
        )
    )
    return skew_join(nodes, ring_sizes, "ring_id").select(
        *nodes.columns, "ring_cards", "ring_terminals"
    )


def fraud_risk_propagation(
    ledger: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run exactly `steps` iterations of personalised PageRank over cards and terminals, seeded by defrauded cards.

    A total risk of 1 starts on the seeds and propagates along the edges. In each iteration, nodes retain the
    fraction 1 - `damping` of their incoming risk; the final recipients retain all of it. The graph is bipartite,
    so each iteration follows the edges in one direction only, which is half the work of updating every node.
    """
    card_terminals = (
        ledger.filter("card_id IS NOT NULL")
        .groupBy("card_id", "pos_id")
        .agg(bool_or(is_fraud()).alias("fraud"))
    )
    card_terminals = checkpoint(card_terminals)
    edges = card_terminals.filter("pos_id IS NOT NULL").select("card_id", "pos_id")
    cards = card_terminals.groupBy("card_id").agg(
        count("pos_id").alias("links"), expr("count_if(fraud) > 0 AS is_seed")
    )
    cards = checkpoint(cards.filter("links > 0"))
    card_count, seed_count = cards.selectExpr("count(*)", "count_if(is_seed)").first()
    node_counts = {
        "card_id": card_count,
        "pos_id": edges.select("pos_id").distinct().count(),
    }

    source_key, target_key = _NODE_TYPES
    frontier = cards.withColumn(
        "risk", when(col("is_seed"), 1 / max(seed_count, 1)).otherwise(0.0)
    )
    retained_risks = []
    for _ in range(steps):
        retained_risks.append(_to_node_rows(frontier, source_key, 1 - damping))
        contributions = frontier.selectExpr(
            source_key, f"risk * {sql_double(damping)} / links AS risk"
        )
        if node_counts[source_key] <= _MAX_BROADCAST_NODES:
            contributions = broadcast(contributions)
        incoming_risk = edges.join(contributions, source_key).groupBy(target_key)
        incoming_risk = incoming_risk.agg(
            *map(expr, ("count(*) AS links", "false AS is_seed", "sum(risk) AS risk"))
        )
        frontier, source_key, target_key = (
            checkpoint(incoming_risk),
            target_key,
            source_key,
        )
    nodes = reduce(
        DataFrame.union, retained_risks, _to_node_rows(frontier, source_key, 1.0)
    ).groupBy("node_type", "node_id")
    return nodes.agg(
        F.max("links").alias("links"),
        bool_or("is_seed").alias("is_seed"),
        F.sum("risk").alias("risk"),
    )


def _to_node_rows(
    frontier: DataFrame, id_column: str, retained_fraction: float
) -> DataFrame:
    node_exprs = (f"'{_NODE_TYPES[id_column]}' AS node_type", f"{id_column} AS node_id")
    return frontier.selectExpr(
        *node_exprs,
        "links",
        "is_seed",
        f"risk * {sql_double(retained_fraction)} AS risk",
    )
