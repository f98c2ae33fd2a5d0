"""Report entry points. Each query takes a SparkSession and the path to a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.profiles import card_profile
from tillwatch.operators.scoring import replay_score, score_in_order
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.operators.slices import KeySlices
from tillwatch.reports import (
    backtest,
    estimates,
    geography,
    ledger_audit,
    members,
    profile_health,
    verdicts,
)
from tillwatch.rules import NOISE_MARGIN, STANDARD_RULES, Rules
from tillwatch.session import checkpoint, create_scratch_dir
from tillwatch.sources.tables import TableReader
from tillwatch.storage.tables import stage_columnar

PROPOSED_RULES = Rules(
    min_score=250, max_kmps=0.5, ucl_factor=1.25, ucl_margin=NOISE_MARGIN
)


def moving_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the moving average and upper control limit (UCL) in effect just before each past transaction."""
    return backtest.moving_ucl(TableReader(spark, data_dir).ledger)


def impossible_travel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past transactions whose travel speed since the card's previous genuine transaction exceeds the limit."""
    tables = TableReader(spark, data_dir)
    return backtest.impossible_travel_audit(tables.ledger, tables.postcodes)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule, and the three combined, against the verdicts recorded in the ledger."""
    tables = TableReader(spark, data_dir)
    return backtest.rule_backtest(
        tables.ledger, tables.cards, tables.scores, tables.postcodes
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud caught and genuine spending blocked over a grid of the four rule parameters."""
    tables = TableReader(spark, data_dir)
    return backtest.threshold_sweep(
        tables.ledger, tables.cards, tables.scores, tables.postcodes
    )


def rule_hit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day which rule combinations decline live transactions, and why others are not scored."""
    tables = TableReader(spark, data_dir)
    return verdicts.rule_hit_breakdown(
        replay_score(tables.messages, tables.lookup, tables.postcodes)
    )


def card_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive declines, which indicate an attack or a cardholder locked out by a bad profile."""
    tables = TableReader(spark, data_dir)
    return verdicts.card_lockouts(
        replay_score(tables.messages, tables.lookup, tables.postcodes)
    )


def clock_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals with forward clock skew and count the false declines they cause."""
    tables = TableReader(spark, data_dir)
    return verdicts.clock_lockouts(
        checkpoint(replay_score(tables.messages, tables.lookup, tables.postcodes))
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed: Rules = PROPOSED_RULES
) -> DataFrame:
    """Replay the backlog under proposed thresholds and list the verdicts that would change."""
    tables = TableReader(spark, data_dir)
    transactions = checkpoint(
        parse_transactions(repartition_for_parallelism(tables.messages))
    )
    lookup = tables.lookup
    postcodes = tables.postcodes
    slices = KeySlices.fit(transactions, "card_id", ["seq"])
    replays = (
        score_in_order(transactions, lookup, postcodes, rules, slices)
        for rules in (STANDARD_RULES, proposed)
    )
    return verdicts.changed_verdicts(*replays)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the UCL, score and location of rebuilt profiles with the stored lookup before publishing."""
    tables = TableReader(spark, data_dir)
    rebuilt = card_profile(tables.ledger, tables.cards, tables.scores)
    return profile_health.profile_drift(tables.lookup, rebuilt, tables.postcodes)


def profile_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards for which the batch layer produces no usable profile, with the cause and activity counts."""
    tables = TableReader(spark, data_dir)
    live_txns = parse_transactions(repartition_for_parallelism(tables.messages))
    return profile_health.profile_coverage_gaps(
        tables.ledger, tables.cards, tables.scores, live_txns, tables.postcodes
    )


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows per month with missing values or an unknown card, member or postcode."""
    tables = TableReader(spark, data_dir)
    return ledger_audit.ledger_quality_report(
        tables.ledger, tables.cards, tables.scores, tables.postcodes
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by day and verdict, with sampling weights."""
    return ledger_audit.review_sample(TableReader(spark, data_dir).ledger)


def fraud_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud counts, rates and amounts by month, state and city, with subtotals."""
    tables = TableReader(spark, data_dir)
    return geography.fraud_geo_rollup(tables.ledger, tables.postcodes)


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fraud per state and day, with a rolling 7-day rate and a control limit for flagging spikes."""
    tables = TableReader(spark, data_dir)
    return geography.daily_fraud_trend(tables.ledger, tables.postcodes)


def terminal_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 terminals in each state by number of defrauded cards."""
    tables = TableReader(spark, data_dir)
    return geography.terminal_fraud_ranking(tables.ledger, tables.postcodes)


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each member's cards, limits, genuine spending and fraud."""
    tables = TableReader(spark, data_dir)
    return members.member_exposure(
        tables.ledger, tables.cards, tables.scores, tables.lookup
    )


def fraud_by_score_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the fraud rate varies with credit score and card age at transaction time."""
    tables = TableReader(spark, data_dir)
    return members.fraud_by_score_and_tenure(tables.ledger, tables.cards, tables.scores)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each member's SCD Type 2 score history from the credit score imports, for auditing past verdicts."""
    tables = TableReader(spark, data_dir)
    return members.score_history(tables.scores, tables.read("member_score_changes"))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate active and defrauded card counts per state and period."""
    tables = TableReader(spark, data_dir)
    sketches = estimates.daily_card_sketches(tables.ledger, tables.postcodes)
    staged_sketches = stage_columnar(
        sketches, f"{create_scratch_dir(spark, 'sketches')}/daily_cards", "parquet"
    )
    return estimates.active_cards_by_period(staged_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of genuine and fraudulent amounts per postcode and overall."""
    return estimates.amount_quantiles(TableReader(spark, data_dir).ledger)
