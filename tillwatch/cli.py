"""Command-line interface with one subcommand per job. `python -m tillwatch COMMAND --help` lists its arguments."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.models import classifier
from tillwatch.models import queries as model_queries
from tillwatch.models.live import ModelScorer
from tillwatch.network import queries as network_queries
from tillwatch.operators import queries as operator_queries
from tillwatch.operators.screening import normalize_lookup
from tillwatch.plans import (
    batch_layer,
    incremental,
    ingest,
    maintenance,
    repair,
    replay,
    score_import,
    sql_tables,
)
from tillwatch.plans import queries as plan_queries
from tillwatch.reports import queries as report_queries
from tillwatch.rules import COMPUTED_LIMIT_RULES, STANDARD_RULES, Rules
from tillwatch.session import build_session, checkpoint
from tillwatch.sources.database import jdbc_import
from tillwatch.sources.tables import read_parquet_stream, read_postcodes, read_table
from tillwatch.sources.topic import read_transaction_stream
from tillwatch.storage.tables import stage_columnar
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming import queries as streaming_queries
from tillwatch.streaming.accuracy import VerdictAccuracy
from tillwatch.streaming.adaptive import AdaptiveScorer
from tillwatch.streaming.bursts import TerminalBurstDetector
from tillwatch.streaming.continuous import ContinuousScorer
from tillwatch.streaming.dedup import DedupScorer
from tillwatch.streaming.heavy_hitters import HeavyHitters
from tillwatch.streaming.hourly import FeedHealth, VerdictWindows
from tillwatch.streaming.job import StreamingJob
from tillwatch.streaming.probes import ProbeThenSpend
from tillwatch.streaming.profile_updates import ProfileUpdater
from tillwatch.streaming.score_imports import RefreshingScorer, ScoreRefresh
from tillwatch.streaming.scorer import Scorer, bootstrap_scorer
from tillwatch.streaming.sessions import CardSessions
from tillwatch.streaming.state_store import StateStoreScorer

Args = argparse.Namespace

FEED_MONITORS = {
    "feed_health": FeedHealth,
    "card_sessions": CardSessions,
    "probe_then_spend": ProbeThenSpend,
    "heavy_hitters": HeavyHitters,
}
QUERIES = {
    name: function
    for module in (
        operator_queries,
        plan_queries,
        streaming_queries,
        report_queries,
        network_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Shared argument definitions; each command references the ones it accepts by name.
_ARGUMENTS = {
    "url": {"help": "JDBC address of the database"},
    "table": {"help": "name of the database table"},
    "target": {"help": "folder to write to"},
    "history": {"help": "folder of comma-delimited transaction history files"},
    "exports": {
        "help": "folder holding the text exports card_member/part* and member_score/part*"
    },
    "ledger": {"help": "Parquet table of past transactions"},
    "lookup": {"help": "Parquet table of card profiles"},
    "cards": {"help": "Parquet table of cards and their members"},
    "scores": {"help": "Parquet table of members' credit scores"},
    "backlog": {"help": "Parquet table of stored messages"},
    "imports": {
        "help": "folder that receives credit score changes as Parquet files, such as STORE/score_imports"
    },
    "outcomes": {
        "help": "Parquet table or folder of chargebacks and other reports on messages"
    },
    "database": {"help": "name of the SQL database"},
    "postcodes": {
        "help": "the postcode file, or its lines as a table whose name ends in .parquet"
    },
    "store": {
        "help": "warehouse folder holding the ledger, the lookup and each job's progress"
    },
    "broker": {
        "help": "Kafka bootstrap servers, or a folder in which TOPIC/ receives Parquet files of messages"
    },
    "topic": {"help": "topic of terminal messages"},
    "group": {"help": "consumer group; also names this scorer's progress in the store"},
    "cutoff": {"help": "UTC time before which rows are archived, such as 2024-03-01"},
    "feed_monitor": {"choices": FEED_MONITORS},
    "verdict_monitor": {"choices": ["verdict_windows", "terminal_bursts"]},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "data folder holding the tables as <table>.parquet"},
    "--output": {
        "help": "folder to write <query>/ to as Parquet; without it the first rows are printed"
    },
    "--format": {"choices": ["parquet", "orc"], "default": "parquet"},
    "--split-column": {
        "help": "whole-number column by which the read is divided (default: the first column)"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel database connections",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "file of name=value lines, such as user and password",
    },
    "--key": {"nargs": "+", "required": True, "help": "columns that identify a row"},
    "--check-column": {
        "required": True,
        "help": "column that tells new rows from imported ones",
    },
    "--last-value": {
        "help": "where the first run starts; later runs use the value they saved"
    },
    "--full-copy": {
        "help": "Parquet copy, as made by import-table, that the target starts from"
    },
    "--rebuild-at": {
        "nargs": "+",
        "required": True,
        "help": "UTC times of the profile rebuilds",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when everything that has arrived is processed",
    },
    "--interval": {
        "help": "time between micro-batches: by default 1 second for scorers, else 1 minute"
    },
    "--batch-limit": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) in a micro-batch",
    },
    "--min-score": {
        "type": int,
        "help": f"lowest credit score accepted (default {STANDARD_RULES.min_score})",
    },
    "--max-kmps": {
        "type": float,
        "help": f"highest speed accepted, in km/s (default {STANDARD_RULES.max_kmps})",
    },
    "--history-size": {
        "type": int,
        "help": f"genuine amounts behind a limit (default {STANDARD_RULES.history_size})",
    },
    "--sigmas": {
        "type": float,
        "help": f"deviations of a limit above the mean (default {STANDARD_RULES.sigmas})",
    },
    "--dedup": {
        "action": "store_true",
        "help": "answer a redelivered message with its first verdict",
    },
    "--adaptive": {
        "action": "store_true",
        "help": "move each card's limit with every genuine verdict",
    },
    "--state-store": {
        "action": "store_true",
        "help": "keep profiles in Spark's state store; needs --batch-limit",
    },
    "--model": {"help": "folder of a saved fraud model to run beside the rules"},
    "--score-imports": {
        "nargs": 2,
        "metavar": ("IMPORTS", "CARDS"),
        "help": "apply score imports as they arrive",
    },
    "--import-wait": {
        "type": float,
        "default": 0,
        "help": "seconds that messages wait for an overdue score import",
    },
}
_JDBC_ARGS = ("--split-column", "--connections", "--jdbc-options")
_INCREMENTAL_ARGS = ("--check-column", "--last-value", "--full-copy", *_JDBC_ARGS)
_CONTROL_LIMIT_ARGS = ("--history-size", "--sigmas")
_THRESHOLD_ARGS = ("--min-score", "--max-kmps")
_TRIGGER_ARGS = ("--once", "--interval")
_SCORER_ARGS = (
    "broker",
    "topic",
    "group",
    "postcodes",
    "store",
    "--batch-limit",
    *_TRIGGER_ARGS,
    *_THRESHOLD_ARGS,
    *_CONTROL_LIMIT_ARGS,
)

_parser = argparse.ArgumentParser(
    prog="tillwatch", description="Card-fraud detection on Spark."
)
_commands = _parser.add_subparsers(metavar="COMMAND", required=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On missing or unknown arguments, print usage and exit before Spark starts."""
    args = _parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _command(*arg_names: str, one_of: Sequence[str] = ()) -> Callable:
    def register(handler: Callable[[SparkSession, Args], None]) -> Callable:
        parser = _commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        parser.set_defaults(run=handler)
        for name in arg_names:
            parser.add_argument(name, **_ARGUMENTS[name])
        if one_of:
            exclusive_group = parser.add_mutually_exclusive_group()
            for name in one_of:
                exclusive_group.add_argument(name, **_ARGUMENTS[name])
        return handler

    return register


@_command("url", "table", "target", "--format", *_JDBC_ARGS)
def import_table(spark: SparkSession, args: Args) -> None:
    """Run a full load of a database table into TARGET/TABLE."""
    ingest.import_table(
        spark, args.url, args.table, args.target, args.format, **_jdbc_read_kwargs(args)
    )


@_command("url", "table", "target", *_INCREMENTAL_ARGS)
def append_changes(spark: SparkSession, args: Args) -> None:
    """Append a database table's new rows to the target table."""
    incremental.incremental_append(**_incremental_load_kwargs(spark, args))


@_command("url", "table", "target", "--key", *_INCREMENTAL_ARGS)
def merge_changes(spark: SparkSession, args: Args) -> None:
    """Upsert a database table's changed rows into the target table."""
    incremental.incremental_lastmodified(
        key=args.key, **_incremental_load_kwargs(spark, args)
    )


@_command(
    "url",
    "table",
    "cards",
    "scores",
    "store",
    "--check-column",
    "--last-value",
    *_JDBC_ARGS,
    "--min-score",
)
def import_scores(spark: SparkSession, args: Args) -> None:
    """Run any due credit score imports from a database table into the warehouse's score and lookup tables."""
    source = jdbc_import(
        spark, args.url, args.table, **_jdbc_read_kwargs(args), few_rows=True
    )
    now = datetime.now(UTC)
    inputs = (
        args.check_column,
        args.last_value,
        Warehouse(spark, args.store),
        *_read_member_tables(spark, args),
    )
    score_import.import_scores(
        source, *inputs, now.isoformat(), _build_rules(args)
    ).groupBy("effect").count().show()


@_command("exports", "target")
def load_members(spark: SparkSession, args: Args) -> None:
    """Load the text exports of cards and credit scores into typed tables."""
    ingest.load_member_files(spark, args.exports, args.target)


@_command("history", "postcodes", "target")
def validate_history(spark: SparkSession, args: Args) -> None:
    """Validate history files and quarantine each invalid line with its validation errors."""
    quarantined_df = ingest.validate_history(
        spark, args.history, read_postcodes(spark, args.postcodes), args.target
    )
    print(f"{quarantined_df.count()} lines quarantined")


@_command("history", "store")
def load_history(spark: SparkSession, args: Args) -> None:
    """Load history files into the warehouse ledger, assigning each row a surrogate key."""
    ingest.ledger_bulk_load(
        spark, args.history, Warehouse(spark, args.store).ledger.folder.path
    )


@_command("history", "target")
def load_keyed_history(spark: SparkSession, args: Args) -> None:
    """Load history files into a table keyed by card and timestamp."""
    ingest.keyed_history_load(spark, args.history, args.target)


@_command("ledger", "lookup", "store")
def open_store(spark: SparkSession, args: Args) -> None:
    """Initialize a warehouse from existing ledger and lookup tables."""
    Warehouse(spark, args.store).open_from(
        args.ledger, normalize_lookup(read_table(spark, "card_lookup", args.lookup))
    )


@_command("history", "exports", "store", *_CONTROL_LIMIT_ARGS)
def run_batch_layer(spark: SparkSession, args: Args) -> None:
    """Run the batch layer end to end, from raw files to the published lookup table."""
    batch_layer.run_batch_layer(
        spark, args.history, args.exports, args.store, _build_rules(args)
    )


@_command("ledger", "cards", "scores", "target", *_CONTROL_LIMIT_ARGS)
def build_profiles(spark: SparkSession, args: Args) -> None:
    """Build card profiles into TARGET/card_profile, without publishing them."""
    batch_layer.build_profiles(
        spark, args.ledger, args.cards, args.scores, args.target, _build_rules(args)
    )


@_command("cards", "scores", "store", *_CONTROL_LIMIT_ARGS)
def rebuild_profiles(spark: SparkSession, args: Args) -> None:
    """Rebuild card profiles from the full warehouse ledger and upsert them into the lookup table."""
    warehouse = Warehouse(spark, args.store)
    profiles_df = batch_layer.profile_rebuild(
        warehouse, *_read_member_tables(spark, args), _build_rules(args)
    )
    batch_layer.profile_upsert(warehouse.lookup, profiles_df).groupBy(
        "outcome"
    ).count().show()


@_command(
    *_SCORER_ARGS,
    "--import-wait",
    one_of=("--dedup", "--adaptive", "--model", "--score-imports", "--state-store"),
)
def score(spark: SparkSession, args: Args) -> None:
    """Score live messages, append the verdicts to the ledger, update card locations and write the log."""
    warehouse = Warehouse(spark, args.store)
    postcodes = read_postcodes(spark, args.postcodes)
    stream_df = read_transaction_stream(
        spark, args.broker, args.topic, args.group, args.batch_limit
    )
    if args.adaptive:
        scorer = AdaptiveScorer(
            warehouse, postcodes, _build_rules(args, COMPUTED_LIMIT_RULES), args.group
        )
    elif args.model:
        scorer = ModelScorer(
            warehouse,
            postcodes,
            classifier.FraudModel.load(args.model),
            _build_rules(args),
            args.group,
        )
    elif args.score_imports:
        imports_dir, cards = args.score_imports
        score_changes_df = read_parquet_stream(
            spark, imports_dir, schemas.MEMBER_SCORE_CHANGE
        )
        cards = read_table(spark, "card_member", cards)
        scorer = RefreshingScorer(
            warehouse,
            postcodes,
            cards,
            score_changes_df,
            _build_rules(args),
            args.group,
            args.import_wait,
        )
    elif args.state_store:
        if args.batch_limit is None:
            _parser.error("--state-store needs --batch-limit")
        scorer = StateStoreScorer(warehouse, postcodes, _build_rules(args), args.group)
    else:
        scorer = (DedupScorer if args.dedup else Scorer)(
            warehouse, postcodes, _build_rules(args), args.group
        )
    _run(scorer, stream_df, args)


@_command("imports", "cards", *_SCORER_ARGS, "--import-wait")
def operate(spark: SparkSession, args: Args) -> None:
    """Run the full pipeline: score live messages, apply credit score imports and recompute control limits nightly."""
    warehouse = Warehouse(spark, args.store)
    postcodes = read_postcodes(spark, args.postcodes)
    cards_df = read_table(spark, "card_member", args.cards)
    rules = _build_rules(args, COMPUTED_LIMIT_RULES)
    score_changes_df = read_parquet_stream(
        spark, args.imports, schemas.MEMBER_SCORE_CHANGE
    )
    scorer = ContinuousScorer(
        warehouse,
        postcodes,
        cards_df,
        score_changes_df,
        rules,
        args.group,
        args.import_wait,
    )
    _run(
        scorer,
        read_transaction_stream(
            spark, args.broker, args.topic, args.group, args.batch_limit
        ),
        args,
    )


@_command("cards", "scores", *_SCORER_ARGS)
def build_and_score(spark: SparkSession, args: Args) -> None:
    """Build and publish profiles from the warehouse ledger, then run the scorer against them."""
    warehouse = Warehouse(spark, args.store)
    postcodes = read_postcodes(spark, args.postcodes)
    rules = _build_rules(args, COMPUTED_LIMIT_RULES)
    scorer = bootstrap_scorer(
        warehouse, *_read_member_tables(spark, args), postcodes, rules, args.group
    )
    _run(
        scorer,
        read_transaction_stream(
            spark, args.broker, args.topic, args.group, args.batch_limit
        ),
        args,
    )


@_command("imports", "cards", "scores", "store", *_TRIGGER_ARGS)
def refresh_scores(spark: SparkSession, args: Args) -> None:
    """Apply credit score imports to the warehouse's score and lookup tables."""
    job = ScoreRefresh(Warehouse(spark, args.store), *_read_member_tables(spark, args))
    _run(
        job, read_parquet_stream(spark, args.imports, schemas.MEMBER_SCORE_CHANGE), args
    )


@_command("ledger", "cards", "scores", "store", *_TRIGGER_ARGS, *_CONTROL_LIMIT_ARGS)
def update_profiles(spark: SparkSession, args: Args) -> None:
    """Update card profiles and the lookup table's control limits as files arrive in a ledger directory."""
    warehouse, (cards_df, scores_df) = Warehouse(
        spark, args.store
    ), _read_member_tables(spark, args)
    scores_df = warehouse.current_scores(scores_df)
    job = ProfileUpdater(
        warehouse.job("profile_updates"),
        cards_df,
        scores_df,
        _build_rules(args),
        warehouse.lookup,
    )
    _run(job, read_parquet_stream(spark, args.ledger, schemas.LEDGER), args)
    job.result().show(truncate=False)


@_command("feed_monitor", "broker", "topic", "store", "--batch-limit", *_TRIGGER_ARGS)
def watch_feed(spark: SparkSession, args: Args) -> None:
    """Run a monitor over the raw messages."""
    job = FEED_MONITORS[args.feed_monitor](
        Warehouse(spark, args.store).job(args.feed_monitor)
    )
    _run(
        job,
        read_transaction_stream(
            spark, args.broker, args.topic, args.feed_monitor, args.batch_limit
        ),
        args,
    )
    job.result().show(truncate=False)


@_command("verdict_monitor", "postcodes", "store", *_TRIGGER_ARGS)
def watch_verdicts(spark: SparkSession, args: Args) -> None:
    """Run a monitor over the verdicts that a scorer appends to the warehouse."""
    warehouse = Warehouse(spark, args.store)
    job_folder = warehouse.job(args.verdict_monitor)
    if args.verdict_monitor == "terminal_bursts":
        job = TerminalBurstDetector(job_folder)
    else:
        job = VerdictWindows(job_folder, read_postcodes(spark, args.postcodes))
    _run(job, warehouse.ledger.verdicts.stream(), args)
    job.result().show(truncate=False)


@_command("outcomes", "store", *_TRIGGER_ARGS)
def watch_accuracy(spark: SparkSession, args: Args) -> None:
    """Update daily metrics for detected fraud, missed fraud and false declines as outcomes arrive."""
    warehouse = Warehouse(spark, args.store)
    job = VerdictAccuracy(warehouse.job("verdict_accuracy"))
    outcomes_df = read_parquet_stream(spark, args.outcomes, schemas.OUTCOME_REPORT)
    _run(job, job.merge(warehouse.ledger.verdicts.stream(), outcomes_df), args)
    job.result().show(truncate=False)


@_command("outcomes", "store", *_CONTROL_LIMIT_ARGS)
def repair_profiles(spark: SparkSession, args: Args) -> None:
    """Correct verdicts contradicted by reported outcomes and repair those cards' control limits and locations."""
    outcomes_df = read_table(spark, "message_outcomes", args.outcomes)
    repair.repair_profiles(
        Warehouse(spark, args.store), outcomes_df, _build_rules(args)
    ).show()


@_command("backlog", "lookup", "postcodes", "target", *_THRESHOLD_ARGS)
def replay_backlog(spark: SparkSession, args: Args) -> None:
    """Score a stored message backlog in one batch job and write the results to TARGET/verdicts."""
    verdicts_df = replay.replay_backlog(
        spark,
        args.backlog,
        args.lookup,
        args.postcodes,
        args.target,
        _build_rules(args),
    )
    verdicts_df.groupBy("status").count().show()


@_command(
    "backlog",
    "cards",
    "scores",
    "postcodes",
    "store",
    "--rebuild-at",
    *_THRESHOLD_ARGS,
    *_CONTROL_LIMIT_ARGS,
)
def replay_cycles(spark: SparkSession, args: Args) -> None:
    """Replay a backlog into the warehouse, rebuilding the profiles at the given times."""
    warehouse = Warehouse(spark, args.store)
    messages_df = read_table(spark, "pos_messages", args.backlog)
    postcodes = read_postcodes(spark, args.postcodes)
    rules = _build_rules(args, COMPUTED_LIMIT_RULES)
    replay.feedback_replay(
        warehouse,
        messages_df,
        *_read_member_tables(spark, args),
        postcodes,
        args.rebuild_at,
        rules,
    )


@_command("ledger", "target")
def clean_retries(spark: SparkSession, args: Args) -> None:
    """Remove duplicate ledger rows caused by retried writes and write the result to TARGET/cleaned_ledger."""
    maintenance.write_deduplicated_ledger(spark, args.ledger, args.target)


@_command("ledger", "cutoff", "target", "--history-size")
def archive_ledger(spark: SparkSession, args: Args) -> None:
    """Split a ledger into live and archive tiers under TARGET/tiered_ledger."""
    maintenance.archive_ledger(
        spark, args.ledger, args.cutoff, args.target, _build_rules(args)
    )


@_command("store")
def compact_store(spark: SparkSession, args: Args) -> None:
    """Compact the warehouse ledger and log by day and the lookup by card. Safe while the scorer is running."""
    warehouse = Warehouse(spark, args.store)
    for table in (warehouse.ledger, warehouse.log.lines, *warehouse.lookup.tables):
        table.compact()


@_command("ledger", "cards", "scores", "database", "target", *_CONTROL_LIMIT_ARGS)
def publish_tables(spark: SparkSession, args: Args) -> None:
    """Save the ledger, member, staging and lookup data under TARGET as named SQL tables."""
    ledger_df = read_table(spark, "card_transactions", args.ledger)
    sql_tables.publish_tables(
        ledger_df,
        *_read_member_tables(spark, args),
        args.database,
        args.target,
        _build_rules(args),
    )


@_command("store", "data")
def export_store(spark: SparkSession, args: Args) -> None:
    """Export the warehouse ledger and lookup as plain tables to a data directory that does not yet contain them."""
    maintenance.export_store(Warehouse(spark, args.store), args.data)


@_command("ledger", "cards", "scores", "postcodes", "target")
def train_model(spark: SparkSession, args: Args) -> None:
    """Train the fraud model on a ledger and save it for score --model."""
    ledger_df = read_table(spark, "card_transactions", args.ledger)
    postcodes = read_postcodes(spark, args.postcodes)
    training_df = classifier.build_labelled_examples(
        ledger_df, *_read_member_tables(spark, args), postcodes
    )
    classifier.FraudModel.train(checkpoint(training_df)).save(args.target)


@_command("query", "data", "--output")
def run_query(spark: SparkSession, args: Args) -> None:
    """Run a named report or job against a data directory."""
    result_df = QUERIES[args.query](spark, args.data)
    if args.output:
        stage_columnar(result_df, f"{args.output}/{args.query}", "parquet")
    else:
        result_df.show(truncate=False)


def _build_rules(args: Args, defaults: Rules = STANDARD_RULES) -> Rules:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(Rules)
    }
    return dataclasses.replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _read_member_tables(spark: SparkSession, args: Args) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, "card_member", args.cards), read_table(
        spark, "member_score", args.scores
    )


def _jdbc_read_kwargs(args: Args) -> dict:
    lines = args.jdbc_options.read_text().splitlines() if args.jdbc_options else []
    options = dict(line.split("=", 1) for line in lines if line.strip())
    return {
        "split_column": args.split_column,
        "connections": args.connections,
        "options": options,
    }


def _incremental_load_kwargs(spark: SparkSession, args: Args) -> dict:
    return {
        "source": jdbc_import(
            spark, args.url, args.table, **_jdbc_read_kwargs(args), few_rows=True
        ),
        "target_dir": args.target,
        "check_column": args.check_column,
        "last_value": args.last_value,
        "full_copy": spark.read.parquet(args.full_copy) if args.full_copy else None,
    }


def _run(job: StreamingJob, stream_df: DataFrame, args: Args) -> None:
    if args.once:
        job.drain(stream_df)
    else:
        job.start(stream_df, args.interval).awaitTermination()
