"""Event time parsing for ledger rows, whose `transaction_dt` is a string in one of two formats."""

from pyspark.sql import DataFrame

from tillwatch.functions.times import epoch_seconds, detect_time_format, parse_timestamp
from tillwatch.operators.shaping import with_expensive_column


def normalize_event_time(df: DataFrame) -> DataFrame:
    """Parse `transaction_dt` into `txn_ts` (null if invalid) and add the detected `time_format`."""
    df = df.withColumn("txn_ts", parse_timestamp("transaction_dt"))
    return df.withColumn("time_format", detect_time_format("transaction_dt", "txn_ts"))


def with_epoch_seconds(df: DataFrame) -> DataFrame:
    """Add `txn_s`, the event time in epoch seconds (null if invalid), for time arithmetic."""
    return with_expensive_column(df, "txn_s", epoch_seconds("transaction_dt"))


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Add `txn_s` and drop rows without a valid event time."""
    return with_epoch_seconds(df).filter("txn_s IS NOT NULL")


def card_uses(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null `card_id` and a valid event time, adding `txn_s`."""
    return filter_valid_event_time(ledger.filter("card_id IS NOT NULL"))
