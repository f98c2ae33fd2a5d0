"""The scorer's text log: one line per message, with its verdict."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    split,
    unix_seconds,
)

from tillwatch.functions.numbers import format_double
from tillwatch.functions.times import utc_date
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable

# `transaction_dt` is untrusted input from the terminal. Escape line breaks to prevent log injection.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def format_log_line() -> Column:
    """Format a row as `card_id,amount,member_id,pos_id,postcode,transaction_dt --> STATUS`, with nulls as `null`."""
    columns = ("card_id", "amount", "member_id", "pos_id", "postcode", "transaction_dt")
    values = array(
        *(
            format_double(name) if name == "amount" else expr(f"string({name})")
            for name in columns
        )
    )
    return concat(array_join(values, ",", "null"), lit(" --> "), "status")


def _replace_each(text: Column, replacements) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


class DecisionLog:
    """Text log partitioned by arrival date. Files are unordered, so each line is prefixed with `seq` and a tab."""

    def __init__(self, folder: Folder):
        schema = "value STRING, received_date DATE"
        self.lines = AppendTable(
            folder, schema, "text", partition_by="received_date", partition_writes=True
        )

    def write(self, verdicts_df: DataFrame, label: str) -> None:
        """Idempotently write a batch of verdicts to the log."""
        line = concat_ws("\t", "seq", _replace_each(format_log_line(), _ESCAPES))
        received_date = utc_date(unix_seconds("received_at"))
        self.lines.write(
            verdicts_df.select(
                line.alias("value"), received_date.alias("received_date")
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Read the log as `seq` and the unescaped `log_line`."""
        parts = split("value", "\t", 2)
        unescaped = _replace_each(
            parts[1], [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
        )
        return self.lines.read().select(
            parts[0].cast("bigint").alias("seq"), unescaped.alias("log_line")
        )
