"""Streaming queries over a data directory. Each processes all available input and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.profiles import PROFILE_COLUMNS
from tillwatch.operators.screening import OUTCOME_COLUMNS
from tillwatch.plans import batch_layer
from tillwatch.reports import verdicts as verdict_reports
from tillwatch.session import create_scratch_dir
from tillwatch.sources import topic
from tillwatch.sources.tables import TableReader
from tillwatch.storage.folders import Folder
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.accuracy import VerdictAccuracy
from tillwatch.streaming.adaptive import AdaptiveScorer
from tillwatch.streaming.bursts import TerminalBurstDetector
from tillwatch.streaming.continuous import ContinuousScorer
from tillwatch.streaming.dedup import DedupScorer
from tillwatch.streaming.heavy_hitters import HeavyHitters
from tillwatch.streaming.hourly import FeedHealth, VerdictWindows
from tillwatch.streaming.probes import ProbeThenSpend
from tillwatch.streaming.profile_updates import ProfileUpdater
from tillwatch.streaming.score_imports import RefreshingScorer, ScoreRefresh
from tillwatch.streaming.scorer import Scorer, bootstrap_scorer
from tillwatch.streaming.sessions import CardSessions


def transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a Parquet table for replay, starting from the earliest message."""
    archive_dir = create_scratch_dir(spark, "topic_archive")
    messages = _read_message_stream(spark, data_dir)
    writer = messages.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{archive_dir}/checkpoint"
    )
    writer.start(f"{archive_dir}/messages", "parquet").awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{archive_dir}/messages")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message against the credit score, spending limit and travel speed rules, and return the verdicts."""
    verdicts = _build_scored_warehouse(spark, data_dir).ledger.verdicts.read()
    return verdicts.select(
        "seq",
        "card_id",
        "member_id",
        "amount",
        "postcode",
        "pos_id",
        "txn_ts",
        *OUTCOME_COLUMNS,
    )


def stream_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer and return the lookup, with card locations updated by genuine transactions."""
    return (
        _build_scored_warehouse(spark, data_dir)
        .lookup.read()
        .select(*PROFILE_COLUMNS, "last_seq")
    )


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer and return its text log, one line per message."""
    return _build_scored_warehouse(spark, data_dir).log.read()


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer and return messages declined for an event time at or before the last trusted transaction."""
    return verdict_reports.late_transactions(
        _build_scored_warehouse(spark, data_dir).ledger.verdicts.read()
    )


def profile_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer, then rebuild the profiles from the ledger, including the new verdicts."""
    tables = TableReader(spark, data_dir)
    profiles = batch_layer.profile_rebuild(
        _build_scored_warehouse(spark, data_dir), tables.cards, tables.scores
    )
    return profiles.select(*PROFILE_COLUMNS, "streamed_rows")


def build_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch and streaming layers: build and publish profiles from the ledger, then score against them."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    bootstrap_scorer(warehouse, tables.cards, tables.scores, tables.postcodes).drain(
        _read_message_stream(spark, data_dir)
    )
    return warehouse.ledger.verdicts.read().select(
        "seq", "card_id", "ucl", "score", *OUTCOME_COLUMNS
    )


def lookup_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge credit score imports into the score table and the lookup, and return the lookup."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    ScoreRefresh(warehouse, tables.cards, tables.scores).drain(
        tables.stream("member_score_changes")
    )
    return warehouse.lookup.read().select(
        "card_id", "ucl", "postcode", "transaction_dt", "score", "score_modified_at"
    )


def stream_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream while applying credit score imports."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    imports = tables.stream("member_score_changes")
    RefreshingScorer(warehouse, tables.postcodes, tables.cards, imports).drain(
        _read_message_stream(spark, data_dir)
    )
    return warehouse.ledger.verdicts.read().select(
        "seq", "card_id", "score", *OUTCOME_COLUMNS
    )


def continuous_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream while applying credit score imports and recomputing limits nightly from the ledger."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    imports = tables.stream("member_score_changes")
    ContinuousScorer(warehouse, tables.postcodes, tables.cards, imports).drain(
        _read_message_stream(spark, data_dir)
    )
    return warehouse.ledger.verdicts.read().select(
        "seq", "card_id", "ucl", "score", *OUTCOME_COLUMNS
    )


def stream_dedup_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score transactions, reusing the original verdict for redelivered messages."""
    tables = TableReader(spark, data_dir)
    return (
        DedupScorer(tables.scratch_warehouse(), tables.postcodes)
        .drain(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_adaptive_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream against a spending limit that is recomputed after each genuine transaction."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    AdaptiveScorer(warehouse, tables.postcodes).drain(
        _read_message_stream(spark, data_dir)
    )
    return warehouse.ledger.verdicts.read().selectExpr(
        "seq",
        "card_id",
        "if(reason IS NULL, ucl, NULL) AS ucl",
        "over_ucl",
        "status",
        "reason",
    )


def stream_profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update card profiles incrementally from ledger rows, which may arrive out of order."""
    tables = TableReader(spark, data_dir)
    job = ProfileUpdater(_create_job_folder(spark), tables.cards, tables.scores)
    return job.drain(tables.stream("card_transactions")).result()


def stream_verdict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scorer's verdicts and declined amounts by state and hourly event-time window."""
    warehouse = _build_scored_warehouse(spark, data_dir)
    job = VerdictWindows(
        warehouse.job("verdict_windows"), TableReader(spark, data_dir).postcodes
    )
    return job.drain(warehouse.ledger.verdicts.stream()).result()


def stream_terminal_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on terminals with three or more declined messages within ten minutes."""
    warehouse = _build_scored_warehouse(spark, data_dir)
    return (
        TerminalBurstDetector(warehouse.job("terminal_bursts"))
        .drain(warehouse.ledger.verdicts.stream())
        .result()
    )


def stream_verdict_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join verdicts to later outcomes and report detected fraud, missed fraud and false declines per day."""
    warehouse = _build_scored_warehouse(spark, data_dir)
    job = VerdictAccuracy(warehouse.job("verdict_accuracy"))
    outcomes = TableReader(spark, data_dir).stream("message_outcomes")
    return job.drain(job.merge(warehouse.ledger.verdicts.stream(), outcomes)).result()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions using a 30-minute inactivity gap."""
    return (
        CardSessions(_create_job_folder(spark))
        .drain(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_probe_then_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a large purchase follows small test charges on the same card within an hour."""
    return (
        ProbeThenSpend(_create_job_folder(spark))
        .drain(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw feed for malformed payloads, delays and future timestamps, per hour of arrival."""
    return (
        FeedHealth(_create_job_folder(spark))
        .drain(_read_message_stream(spark, data_dir))
        .result()
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cards, terminals and postcodes that account for at least 0.5% of messages."""
    return (
        HeavyHitters(_create_job_folder(spark))
        .drain(_read_message_stream(spark, data_dir))
        .result()
    )


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message table as a topic, using the data directory instead of a broker."""
    return topic.read_transaction_stream(
        spark, f"{data_dir}/", "pos_messages.parquet", "queries"
    )


def _create_job_folder(spark: SparkSession) -> Folder:
    return Folder(spark, create_scratch_dir(spark, "job"))


def _build_scored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    tables = TableReader(spark, data_dir)
    return (
        Scorer(tables.scratch_warehouse(), tables.postcodes)
        .drain(_read_message_stream(spark, data_dir))
        .warehouse
    )
