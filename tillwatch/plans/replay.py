"""Batch scoring of stored messages: a single backlog, or a multi-week replay with periodic profile rebuilds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.times import utc_literal
from tillwatch.operators.profiles import (
    last_n_genuine,
    compute_ucl_and_location,
    get_min_card_scores,
)
from tillwatch.operators.scoring import replay_score
from tillwatch.operators.screening import normalize_lookup
from tillwatch.rules import COMPUTED_LIMIT_RULES, STANDARD_RULES, Rules
from tillwatch.session import checkpoint
from tillwatch.sources.tables import read_postcodes, read_table
from tillwatch.storage.tables import stage_columnar
from tillwatch.storage.warehouse import Warehouse


def replay_backlog(
    spark: SparkSession,
    backlog_path: str,
    lookup_path: str,
    postcode_path: str,
    target_dir: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Score a backlog, overwrite `<target_dir>/verdicts` and return the verdicts. The lookup is not modified."""
    messages = read_table(spark, "pos_messages", backlog_path)
    lookup = normalize_lookup(read_table(spark, "card_lookup", lookup_path))
    verdicts = replay_score(
        messages, lookup, read_postcodes(spark, postcode_path), rules
    )
    return stage_columnar(verdicts, f"{target_dir}/verdicts", "parquet")


def feedback_replay(
    warehouse: Warehouse,
    messages: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rebuild_times: Sequence[str],
    rules: Rules = COMPUTED_LIMIT_RULES,
) -> DataFrame:
    """Alternate profile rebuilds and scoring in a feedback loop, and return all verdicts with `cycle_no`.

    Cycle 1 starts immediately, and a new cycle starts at each of `rebuild_times` (UTC, ascending). Each cycle builds
    profiles from the ledger, publishes them, scores the messages received during the cycle, and stores the verdicts
    and positions. Every write is labelled with its cycle, so a rerun resumes where the previous run stopped.

    The ledger is read only once. A card's latest rows after a cycle are a subset of its previous latest rows plus
    that cycle's verdicts, so later rebuilds rank only those rows.
    """
    ledger = warehouse.ledger
    lookup = warehouse.lookup
    card_scores = checkpoint(get_min_card_scores(cards, scores))
    history = ledger.read().drop("member_id", "pos_id", "txn_date")
    cycle_verdicts = []
    for cycle_no, received_in_cycle in enumerate(
        _cycle_filters(rebuild_times), start=1
    ):
        label = f"cycle-{cycle_no}"
        if not ledger.verdicts.has(label):
            recent_df = checkpoint(last_n_genuine(history, rules.history_size))
            lookup.publish(
                compute_ucl_and_location(recent_df, rules.sigmas).join(
                    card_scores, "card_id"
                ),
                label,
            )
            scored_df = replay_score(
                messages.filter(received_in_cycle), lookup.read(), postcodes, rules
            )
            recorded_df = ledger.record(scored_df, "replay", label)
            history = recent_df.unionByName(
                recorded_df, allowMissingColumns=True
            ).select(*history.columns)
        verdicts = ledger.verdicts.batch(label)
        lookup.move_positions(verdicts, label)
        cycle_verdicts.append(verdicts.withColumn("cycle_no", lit(cycle_no)))
    return reduce(DataFrame.union, cycle_verdicts)


def _cycle_filters(rebuild_times: Sequence[str]) -> list[Column]:
    after_rebuild = [
        col("received_at") >= utc_literal(rebuild_time)
        for rebuild_time in rebuild_times
    ]
    return [
        started & ~ended
        for started, ended in zip(
            [lit(True), *after_rebuild], [*after_rebuild, lit(False)]
        )
    ]
