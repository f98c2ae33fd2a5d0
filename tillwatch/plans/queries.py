"""Batch jobs over a data directory. Each writes to a new scratch directory and returns the stored result."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators import profiles, scoring
from tillwatch.operators.screening import OUTCOME_COLUMNS
from tillwatch.plans import (
    batch_layer,
    incremental,
    maintenance,
    repair,
    replay,
    score_import,
    sql_tables,
)
from tillwatch.session import create_scratch_dir
from tillwatch.sources.tables import TableReader

FULL_IMPORT_TIME = "2024-05-01 00:00:00"
WEEKLY_REBUILDS = ("2024-05-08", "2024-05-15", "2024-05-22")
ARCHIVE_CUTOFF = "2024-03-01"

_CARD_COLUMNS = tuple(schemas.parse_fields(schemas.CARD_MEMBER))


def stage_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ledger as Snappy-compressed ORC, for tools that read that format."""
    return _stage_to_scratch(TableReader(spark, data_dir).ledger, "ledger")


def card_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each card's credit score by joining cards to their members' scores."""
    tables = TableReader(spark, data_dir)
    return _stage_to_scratch(
        profiles.card_score(tables.cards, tables.scores), "card_score"
    )


def last_n_genuine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ten latest genuine transactions for each card."""
    recent_df = profiles.last_n_genuine(TableReader(spark, data_dir).ledger)
    columns = (
        "card_id",
        "recency",
        "row_id",
        "amount",
        "postcode",
        "transaction_dt",
        "txn_ts",
        "status",
    )
    return _stage_to_scratch(recent_df.select(*columns), "last_n_genuine")


def card_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each card's upper control limit: mean plus three standard deviations of its last ten genuine amounts."""
    return _stage_to_scratch(
        profiles.card_ucl(profiles.last_n_genuine(TableReader(spark, data_dir).ledger)),
        "card_ucl",
    )


def last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the postcode and timestamp of each card's latest genuine transaction."""
    return _stage_to_scratch(
        profiles.last_location(
            profiles.last_n_genuine(TableReader(spark, data_dir).ledger, 1)
        ),
        "last_location",
    )


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each card's profile: spending limit, last trusted position and credit score."""
    input_paths = map(
        TableReader(spark, data_dir).path,
        ("card_transactions", "card_member", "member_score"),
    )
    card_profiles = batch_layer.build_profiles(
        spark, *input_paths, create_scratch_dir(spark, "profiles")
    )
    return card_profiles.select(*profiles.PROFILE_COLUMNS)


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profiles, upsert them into the stored lookup and report the outcome for each card."""
    tables = TableReader(spark, data_dir)
    rebuilt_profiles = profiles.card_profile(tables.ledger, tables.cards, tables.scores)
    return batch_layer.profile_upsert(
        tables.scratch_warehouse().lookup, rebuilt_profiles
    )


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cards purchased after the latest purchase time in the imported card table."""
    tables = TableReader(spark, data_dir)
    source = tables.read("card_member_changes")
    target_dir = create_scratch_dir(spark, "card_member")
    updated_df = incremental.incremental_append(
        source, target_dir, "card_purchase_dt", full_copy=tables.cards
    )
    return updated_df.select(*_CARD_COLUMNS, "import_seq")


def incremental_lastmodified(
    spark: SparkSession, data_dir: str, last_value: str = FULL_IMPORT_TIME
) -> DataFrame:
    """Upsert rows modified since the last import into the card table, keeping the latest version of each card."""
    tables = TableReader(spark, data_dir)
    source = tables.read("card_member_changes")
    target_dir = create_scratch_dir(spark, "card_member")
    updated_df = incremental.incremental_lastmodified(
        source, target_dir, ["card_id"], "modified_at", last_value, tables.cards
    )
    return updated_df.select(*_CARD_COLUMNS, "modified_at")


def score_import_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply credit score changes to the lookup in four-hourly imports, and report what each import changed."""
    tables = TableReader(spark, data_dir)
    source = tables.read("member_score_changes")
    warehouse = tables.scratch_warehouse()
    return score_import.import_scores(
        source, "modified_at", None, warehouse, tables.cards, tables.scores
    )


def chargeback_profile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored messages, correct verdicts contradicted by later outcomes, and repair the affected profiles."""
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    verdicts = scoring.replay_score(tables.messages, tables.lookup, tables.postcodes)
    warehouse.lookup.move_positions(
        warehouse.ledger.record(verdicts, "replay", "backlog"), "backlog"
    )
    return repair.repair_profiles(warehouse, tables.outcomes)


def warehouse_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, member, staging and lookup data as tables in a new SQL database, and describe them."""
    tables = TableReader(spark, data_dir)
    database = f"tillwatch_{uuid.uuid4().hex}"
    sql_tables.publish_tables(
        tables.ledger,
        tables.cards,
        tables.scores,
        database,
        create_scratch_dir(spark, "database"),
    )
    return sql_tables.describe_tables(spark, database)


def replay_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored messages in arrival order as one batch job, returning each verdict with its evidence."""
    input_paths = map(
        TableReader(spark, data_dir).path, ("pos_messages", "card_lookup", "zip_codes")
    )
    verdicts = replay.replay_backlog(
        spark, *input_paths, create_scratch_dir(spark, "replay")
    )
    evidence_cols = (
        "last_postcode",
        "last_ts",
        "distance_km",
        "elapsed_s",
        "speed_kmps",
    )
    return verdicts.select("seq", "card_id", *evidence_cols, *OUTCOME_COLUMNS)


def feedback_replay(
    spark: SparkSession, data_dir: str, rebuild_times: tuple[str, ...] = WEEKLY_REBUILDS
) -> DataFrame:
    """Replay weeks of messages, scoring against each profile rebuild and feeding the verdicts into the next."""
    tables = TableReader(spark, data_dir)
    verdicts = replay.feedback_replay(
        tables.scratch_warehouse(),
        tables.messages,
        tables.cards,
        tables.scores,
        tables.postcodes,
        rebuild_times,
    )
    return verdicts.select("seq", "cycle_no", "card_id", "ucl", "status", "reason")


def ledger_retry_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger without the duplicates that retried writes stored under new ids."""
    ledger_path = TableReader(spark, data_dir).path("card_transactions")
    return maintenance.write_deduplicated_ledger(
        spark, ledger_path, create_scratch_dir(spark, "cleanup")
    )


def ledger_archive(
    spark: SparkSession, data_dir: str, cutoff: str = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old ledger rows without affecting any profile."""
    ledger_path = TableReader(spark, data_dir).path("card_transactions")
    tiered_df = maintenance.archive_ledger(
        spark, ledger_path, cutoff, create_scratch_dir(spark, "archive")
    )
    return tiered_df.select(
        "row_id",
        "tier",
        "card_id",
        "amount",
        parse_timestamp("transaction_dt").alias("txn_ts"),
        "status",
    )


def _stage_to_scratch(rows: DataFrame, table: str) -> DataFrame:
    return batch_layer.stage_orc(
        rows, f"{create_scratch_dir(rows.sparkSession, 'staging')}/{table}"
    )
