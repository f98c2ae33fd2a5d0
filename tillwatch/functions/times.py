"""Event-time expressions. All functions use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    try_divide,
)

HOUR = 3_600
DAY = 86_400
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# History files use yyyy-MM-dd HH:mm:ss and terminals use dd-MM-yyyy HH:mm:ss; the ledger contains both.
_TIMESTAMP_PATTERN = (
    r"\A(?:(?!0000)\d{4}-\d\d-\d\d|\d\d-\d\d-(?!0000)\d{4}) [0-2]\d:[0-5]\d:[0-5]\d\z"
)


def epoch_seconds(text: str) -> Column:
    """Strictly parse a timestamp string in either supported format to epoch seconds, or null if it is invalid."""
    year_first_text = f"concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2), substr({text}, 11))"
    utc_timestamp = f"try_cast(if({_is_day_first(text)}, {year_first_text}, {text}) AS TIMESTAMP_NTZ)"
    return expr(
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', CAST({utc_timestamp} - {EPOCH} AS BIGINT), NULL)"
    )


def parse_timestamp(text: str) -> Column:
    """Parse `text` to a timestamp, or null if it is invalid. Padding and out-of-range fields are rejected."""
    return timestamp_seconds(epoch_seconds(text))


def detect_time_format(text: str, parsed_ts: str) -> Column:
    """Classify `text` as year_first, day_first, missing or invalid, given its parsed value `parsed_ts`."""
    return expr(f"""CASE WHEN {text} IS NULL THEN 'missing'
                 WHEN {parsed_ts} IS NULL THEN 'invalid'
                 WHEN {_is_day_first(text)} THEN 'day_first'
                 ELSE 'year_first' END""")


def utc_literal(iso_timestamp: str) -> Column:
    """Build a timestamp literal from a UTC string such as '2024-05-01' or '2024-05-01 04:00:00'."""
    parsed_ts = datetime.fromisoformat(iso_timestamp)
    return expr(
        f"TIMESTAMP_LTZ '{parsed_ts.replace(tzinfo=parsed_ts.tzinfo or UTC).isoformat()}'"
    )


def period_start(epoch_s: str, period_s: int) -> Column:
    """Round `epoch_s` down to the start of its tumbling window of `period_s` seconds."""
    return expr(f"{epoch_s} - pmod({epoch_s}, {period_s})")


def utc_date(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(try_divide(epoch_s, lit(DAY))).cast("int"))


def format_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM")


def _is_day_first(text: str) -> str:
    return f"substr({text}, 3, 1) = '-'"
