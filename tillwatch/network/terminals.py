"""Detection of compromised terminals, exposed cards and terminals with shared fraud victims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
)

from tillwatch.functions.times import DAY
from tillwatch.functions.verdicts import is_fraud, is_genuine
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.shaping import skew_join
from tillwatch.session import checkpoint, get_shuffle_partitions

# Approximate number of a card's terminals per salt bucket, so that one skewed card cannot overload a join task.
TERMINALS_PER_SHARE = 500


def common_point_of_purchase(
    ledger: DataFrame, window_days: int = 14, min_victims: int = 3
) -> DataFrame:
    """Find terminals suspected of skimming: at least `min_victims` cards used there had their first fraud soon after.

    A genuine transaction is suspect if it occurred up to `window_days` before its card's first fraud.
    """
    first_frauds = (
        card_uses(ledger.filter(is_fraud()))
        .groupBy("card_id")
        .agg(F.min("txn_s").alias("first_fraud_s"))
    )
    genuine_txns = card_uses(ledger.filter(is_genuine() & isnotnull("pos_id")))
    suspect_s = expr(
        f"if(first_fraud_s - txn_s BETWEEN 1 AND {window_days * DAY}, txn_s, NULL)"
    )
    terminal_cards = (
        skew_join(genuine_txns, first_frauds, "card_id", "left")
        .groupBy("pos_id", "card_id")
        .agg(F.min(suspect_s).alias("first_s"), F.max(suspect_s).alias("last_s"))
    )
    terminals = terminal_cards.groupBy("pos_id").agg(
        count("*").alias("cards"),
        count("first_s").alias("victim_cards"),
        (count("first_s") / count("*")).alias("victim_share"),
        timestamp_seconds(F.min("first_s")).alias("first_suspect_ts"),
        timestamp_seconds(F.max("last_s")).alias("last_suspect_ts"),
    )
    return terminals.filter(col("victim_cards") >= min_victims)


def cards_at_risk(
    ledger: DataFrame, suspect_terminals: DataFrame, min_victim_share: float = 0.25
) -> DataFrame:
    """Return cards to reissue: those with no fraud yet that were used at a terminal during a suspected compromise.

    `suspect_terminals` is the output of `common_point_of_purchase`. Terminals with at least `min_victim_share` are
    treated as compromised from their first suspect transaction to their last. Each row includes the number of such
    `terminals` the card used and their highest victim share.
    """
    compromised = suspect_terminals.filter(col("victim_share") >= min_victim_share)
    genuine_txns = card_uses(ledger.filter(is_genuine())).withColumn(
        "txn_ts", timestamp_seconds("txn_s")
    )
    exposures = skew_join(genuine_txns, compromised, "pos_id").filter(
        "txn_ts BETWEEN first_suspect_ts AND last_suspect_ts"
    )
    exposed_cards = exposures.groupBy("card_id").agg(
        count_distinct("pos_id").alias("terminals"),
        F.max("victim_share").alias("worst_victim_share"),
        F.min("txn_ts").alias("first_exposed_ts"),
        F.max("txn_ts").alias("last_exposed_ts"),
    )
    return exposed_cards.join(
        ledger.filter(is_fraud()).select("card_id").distinct(), "card_id", "left_anti"
    )


def shared_victim_terminals(ledger: DataFrame) -> DataFrame:
    """Return pairs of terminals at which at least two of the same cards had fraud, with their Jaccard `overlap`.

    A naive self-join is quadratic in a card's terminal count, even though one shared card is not enough to
    qualify a pair. This uses a prefix-filtered join instead (Chaudhuri, Ganti and Kaushik, 2006): each terminal
    excludes its highest-degree victim card and is joined on the rest, which still finds every pair with two cards
    in common. One lookup per pair then counts the excluded card, so the result is exact.
    """
    victims = checkpoint(
        ledger.filter(is_fraud()).select("pos_id", "card_id").dropna().distinct()
    )
    card_degrees = victims.groupBy("card_id").agg(count("*").alias("reach"))
    victims_with_degree = skew_join(victims, card_degrees, "card_id")
    max_degree_card = F.max(struct("reach", "card_id")).alias("busiest")
    terminals = victims_with_degree.groupBy("pos_id").agg(
        count("*").alias("victims"), max_degree_card
    )
    prefixes = skew_join(
        victims_with_degree.filter("reach > 1"), terminals, "pos_id"
    ).filter("card_id != busiest.card_id")

    pairs = _count_shared_prefix_cards(
        checkpoint(
            prefixes.selectExpr(
                "card_id", "struct(pos_id, victims, busiest) AS terminal"
            )
        )
    )
    # The higher-ranked of the two excluded cards cannot appear at the other terminal, unless both are the same card.
    pairs = pairs.selectExpr(
        "*",
        "least(a.busiest, b.busiest).card_id AS card_id",
        "if(a.busiest <= b.busiest, b.pos_id, a.pos_id) AS pos_id",
    )
    pair_counts = pairs.join(
        victims.withColumn("also_shared", lit(1)), ["pos_id", "card_id"], "left"
    ).selectExpr(
        "a.pos_id AS pos_id_a",
        "b.pos_id AS pos_id_b",
        "a.victims AS victims_a",
        "b.victims AS victims_b",
        "count + coalesce(also_shared, 0) AS shared_victims",
    )
    jaccard_similarity = expr(
        "shared_victims / (victims_a + victims_b - shared_victims)"
    )
    return pair_counts.filter("shared_victims >= 2").withColumn(
        "overlap", jaccard_similarity
    )


def _count_shared_prefix_cards(prefixes: DataFrame) -> DataFrame:
    """Return terminal pairs `a` and `b` with the `count` of cards they share in `prefixes`, via a salted self-join."""
    bucket_counts = prefixes.groupBy("card_id").agg(
        ceil(count("*") / TERMINALS_PER_SHARE).alias("shares")
    )
    prefixes_with_counts = skew_join(prefixes, bucket_counts, "card_id")
    left = prefixes_with_counts.selectExpr(
        "card_id", "pmod(xxhash64(terminal.pos_id), shares) AS share", "terminal AS a"
    )
    right = prefixes_with_counts.selectExpr(
        "card_id", "explode(sequence(0L, shares - 1)) AS share", "terminal AS b"
    )
    # The join's output is far larger than its input, so fix the partition count to prevent AQE coalescing.
    left = left.repartition(
        get_shuffle_partitions(left.sparkSession), "card_id", "share"
    )
    return (
        left.join(right, ["card_id", "share"])
        .filter("a.pos_id < b.pos_id")
        .groupBy("a", "b")
        .count()
    )
