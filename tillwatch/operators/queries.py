"""Queries that each run a single operator, given a SparkSession and the path of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch import schemas
from tillwatch.functions import ids
from tillwatch.operators import event_time, messages, profiles, screening, velocity
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.sources.tables import TableReader

_MESSAGE_COLUMNS = ("seq", "card_id", "postcode")
_PROFILE_COLUMNS = ("ucl", "score", "last_postcode", "last_ts")
_COORDINATE_COLUMNS = ("latitude", "longitude", "last_latitude", "last_longitude")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON terminal messages into typed transactions, keeping and flagging malformed records."""
    return _load_transactions(spark, data_dir).select(
        "seq", "well_formed", *schemas.parse_fields(schemas.PAYLOAD), "txn_ts"
    )


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger row's event time from either year-first or day-first format."""
    df = event_time.normalize_event_time(TableReader(spark, data_dir).ledger)
    return df.select("row_id", "transaction_dt", "txn_ts", "time_format")


def genuine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genuine ledger rows that profiles are built from."""
    df = profiles.get_genuine_history(TableReader(spark, data_dir).ledger)
    return df.select("row_id", "card_id", "amount", "postcode", "txn_ts", "status")


def surrogate_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each message's deterministic surrogate key, which the scorer uses as its ledger row ID."""
    return TableReader(spark, data_dir).messages.select(
        "seq", ids.surrogate_row_id(lit("scorer"), "seq").alias("row_id")
    )


def composite_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ledger row's natural key from its card and timestamp; null if either is missing."""
    df = event_time.normalize_event_time(TableReader(spark, data_dir).ledger)
    return df.select(
        "row_id",
        "card_id",
        "txn_ts",
        ids.composite_row_key("card_id", "txn_ts").alias("row_key"),
    )


def enrich_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its card's stored limit, score and position."""
    enriched = screening.enrich_with_profile(
        _load_transactions(spark, data_dir), TableReader(spark, data_dir).lookup
    )
    return enriched.select(*_MESSAGE_COLUMNS, *_PROFILE_COLUMNS)


def geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the coordinates of each message and of its card's stored position."""
    return _load_rule_inputs(spark, data_dir).select(
        *_MESSAGE_COLUMNS, "last_postcode", *_COORDINATE_COLUMNS
    )


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's distance from its card's stored position."""
    return _load_rule_inputs(spark, data_dir).select(
        *_MESSAGE_COLUMNS, "last_postcode", "distance_km"
    )


def travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its card's stored profile and the distance and speed from the stored position."""
    return _load_rule_inputs(spark, data_dir).select(
        *_MESSAGE_COLUMNS,
        *_PROFILE_COLUMNS,
        *_COORDINATE_COLUMNS,
        "distance_km",
        "elapsed_s",
        "speed_kmps"
    )


def rule_low_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the credit score rule to each message; null if the card has no stored score."""
    return _load_rule_inputs(spark, data_dir).select(
        "seq", "card_id", "score", screening.rule_low_score().alias("low_score")
    )


def rule_over_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the spending limit rule to each message; null without an amount or a finite stored limit."""
    flag = screening.rule_over_ucl().alias("over_ucl")
    return _load_rule_inputs(spark, data_dir).select(
        "seq", "card_id", "amount", "ucl", flag
    )


def rule_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the travel speed rule to each message; null if the speed cannot be computed."""
    flag = screening.rule_impossible_travel().alias("too_fast")
    return _load_rule_inputs(spark, data_dir).select(
        "seq", "card_id", "distance_km", "elapsed_s", flag
    )


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message independently by applying the three rules against the static lookup."""
    return screening.classify(_load_rule_inputs(spark, data_dir)).select(
        "seq", "card_id", *screening.OUTCOME_COLUMNS
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card usage, spend and terminal counts over the hour and the day before each past transaction."""
    return velocity.card_velocity(TableReader(spark, data_dir).ledger)


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_transactions(
        repartition_for_parallelism(TableReader(spark, data_dir).messages)
    )


def _load_rule_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return screening.with_rule_inputs(
        _load_transactions(spark, data_dir), tables.lookup, tables.postcodes
    )
