"""Incremental imports that keep a copy of a database table up to date without a full reload."""

import string
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillwatch.functions.times import utc_literal, parse_timestamp
from tillwatch.operators.changes import get_latest_changes
from tillwatch.storage.folders import Folder, VersionedValue
from tillwatch.storage.tables import (
    AppendTable,
    MergedSnapshot,
    add_missing_columns,
    get_schema_ddl,
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def incremental_append(
    source: DataFrame,
    target_dir: str,
    check_column: str,
    last_value: str | None = None,
    full_copy: DataFrame | None = None,
) -> DataFrame:
    """Append the source rows whose check column is strictly greater than the watermark, and return the full table.

    Args:
        check_column: a timestamp, integer or timestamp string column. Rows with a null or invalid value are skipped.
        last_value: the initial watermark; defaults to the maximum value already in the table. Every run
            saves its watermark, and later runs resume from it.
        full_copy: the initial snapshot to load if the table does not exist yet.
    """
    folder = Folder(source.sparkSession, target_dir)
    table = AppendTable(folder, get_schema_ddl(source))
    if full_copy is not None:
        table.append(add_missing_columns(full_copy, table.schema), "full-copy")
    watermark = ImportWatermark(folder, source, check_column)
    start_value = watermark.start(last_value)
    start_value = watermark.latest(table.read()) if start_value is None else start_value
    new_rows = source.filter(
        watermark.reaches(start_value)
        & (start_value is None or watermark.value != watermark.literal(start_value))
    )
    # A run that fails before saving its watermark is retried under the same label, so the append is idempotent.
    appended_df = table.append(new_rows, f"run-{watermark.runs + 1}")
    watermark.save(start_value, watermark.latest(appended_df))
    return table.read()


def incremental_lastmodified(
    source: DataFrame,
    target_dir: str,
    key: Sequence[str],
    check_column: str,
    last_value: str | None = None,
    full_copy: DataFrame | None = None,
) -> DataFrame:
    """Upsert the source rows modified at or after the watermark into the table by `key`, and return the table.

    The latest change for a key replaces all its stored rows. Rows with a null key are never merged. Every stored
    change is at or before the saved watermark, so late-arriving data cannot overwrite a newer row. The other
    arguments match `incremental_append`, except that without `last_value` the first run imports every change.
    """
    folder = Folder(source.sparkSession, target_dir)
    table = MergedSnapshot(folder, get_schema_ddl(source), list(key))
    if full_copy is not None:
        table.start_from(full_copy)
    watermark = ImportWatermark(folder, source, check_column)
    start_value = watermark.start(last_value)
    changed_df = source.dropna(subset=list(key)).filter(watermark.reaches(start_value))
    end_value = watermark.latest(changed_df)
    if end_value is not None:
        # The source can change between reads, so cap the merge at the watermark that is about to be saved.
        changed_df = changed_df.filter(
            watermark.value <= watermark.literal(end_value)
        ).withColumn("_check", watermark.value)
        table.changes.upsert(get_latest_changes(changed_df, list(key), "_check"))
    watermark.save(start_value, end_value)
    return table.read()


class ImportWatermark:
    """The high watermark of a table import, stored as an integer: the value itself, or epoch microseconds."""

    def __init__(self, table_folder: Folder, source: DataFrame, check_column: str):
        self.spark: SparkSession = source.sparkSession
        self.saved = VersionedValue(table_folder / "_last_value")
        self.runs = self.saved.count()
        column_type = dict(source.dtypes)[check_column]
        self.is_time = column_type not in _INTEGER_TYPES
        self.text = col(check_column) if column_type == "string" else None
        self.value = (
            col(check_column) if self.text is None else parse_timestamp(check_column)
        )

    def start(self, last_value: str | None) -> int | None:
        """Return the watermark saved by the last run, falling back to `last_value` and then None."""
        saved_value = self.saved.last()
        if saved_value is not None or last_value is None:
            return saved_value
        if not self.is_time:
            return int(last_value)
        return (
            self.spark.sql("SELECT 1")
            .select(unix_micros(utc_literal(last_value)))
            .first()[0]
        )

    def literal(self, value: int) -> Column:
        """Return `value` as a literal of the check column's type, to allow predicate pushdown."""
        return timestamp_micros(lit(value)) if self.is_time else lit(value)

    def reaches(self, lower_bound: int | None) -> Column:
        """Return a predicate for rows whose check value is non-null and at least `lower_bound`, if given.

        Strict timestamp parsing cannot be pushed down to the source. String columns therefore also get a prefix
        filter, which any database can evaluate regardless of the column's type and collation.
        """
        if lower_bound is None:
            return self.value.isNotNull()
        predicate = self.value >= self.literal(lower_bound)
        if self.text is None:
            return predicate
        return (
            reduce(or_, map(self.text.startswith, _date_prefixes_since(lower_bound)))
            & predicate
        )

    def latest(self, df: DataFrame) -> int | None:
        """Return the maximum check value in `df`."""
        max_value = F.max(self.value)
        return df.agg(
            unix_micros(max_value.cast("timestamp")) if self.is_time else max_value
        ).first()[0]

    def save(self, start_value: int | None, end_value: int | None) -> None:
        """Commit the run, saving the greater of the two values as the next run's watermark."""
        candidates = [value for value in (start_value, end_value) if value is not None]
        self.saved.add(max(candidates, default=None))


def _date_prefixes_since(epoch_micros: int) -> list[str]:
    """Return prefixes matching year-first timestamp strings on or after the given date, and all day-first ones."""
    start_date = (date(1970, 1, 1) + timedelta(microseconds=epoch_micros)).isoformat()
    later_prefixes = [
        start_date[:i] + digit
        for i, char in enumerate(start_date)
        for digit in string.digits
        if "0" <= char < digit
    ]
    return [start_date, *later_prefixes, *(f"{day:02}-" for day in range(1, 32))]
