"""Strict conversions between strings and numbers. Malformed input returns null instead of failing the job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, zeroifnull

# Spark's casts also accept padding, "NaN", "12d" and hexadecimal, so validate the format before casting.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def sql_double(value: float) -> str:
    """Format a finite number as a SQL DOUBLE literal with no loss of precision."""
    return f"{float(value)!r}D"


MAX_DOUBLE = sql_double(sys.float_info.max)


def finite_or_null(value: str) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return expr(f"if(abs({value}) <= {MAX_DOUBLE}, {value}, NULL)")


def positive_or_null(value: str) -> Column:
    """Return `value` if it is finite and positive, otherwise null. For amounts, this excludes refunds."""
    return expr(f"if({value} > 0 AND {value} <= {MAX_DOUBLE}, {value}, NULL)")


def total(value: Column | str) -> Column:
    """Return the aggregate sum of `value`, or 0 if there are no non-null values."""
    return zeroifnull(F.sum(value))


def parse_as(text: str, sql_type: str) -> Column:
    """Parse `text` as a STRING, INT, BIGINT or finite DOUBLE. Return null unless the entire string is valid."""
    if sql_type == "STRING":
        return expr(text)
    if sql_type == "DOUBLE":
        return when(
            expr(f"{text} RLIKE r'{_DECIMAL_PATTERN}'"),
            finite_or_null(f"try_cast({text} AS DOUBLE)"),
        )
    return expr(
        f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {sql_type}), NULL)"
    )


def format_double(value: str) -> Column:
    """Format a double as its shortest round-trip representation: 12.0, 12.35, 1.25E7, 5.0E-4.

    A plain cast does this on Java 19 and later. Older runtimes print extra digits for some values
    in scientific notation (2.0E23 as 1.9999999999999998E23), so long results are shortened here.
    """
    text = f"CAST({value} AS STRING)"
    candidates = f"transform(sequence(1, 16), digits -> printf(concat('%.', digits, 'E'), {value}))"
    shortest = (
        f"get(filter({candidates}, spelling -> CAST(spelling AS DOUBLE) = {value}), 0)"
    )
    return expr(
        rf"if(length({text}) > 17 AND contains({text}, 'E'), regexp_replace({shortest}, r'E\+?(-?)0*', 'E$1'), {text})"
    )
