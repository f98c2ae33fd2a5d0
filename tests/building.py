"""Test helpers for building small datasets and injecting failures into running jobs."""

import json
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import DAY_FIRST, arrow_table
from tillwatch import schemas
from tillwatch.operators.postcodes import build_postcode_dimension
from tillwatch.operators.slices import MIN_ROWS_SETTING, PER_PARTITION_SETTING
from tillwatch.sources.tables import TableReader, read_parquet_stream
from tillwatch.storage.folders import Folder

START = datetime(2024, 5, 1, tzinfo=UTC)
# The first two postcodes are exactly one degree apart, or 444.8 seconds of travel at the speed threshold.
HOME, AWAY, SOUTH = 10001, 10002, 10003
ZIP_CODES = [
    (1, str(HOME), 40.0, -74.0, "Home", "North", "1"),
    (2, str(AWAY), 41.0, -74.0, "Away", "North", "2"),
    (3, str(SOUTH), 25.22, -80.0, "Far", "South", "3"),
]
# Treat keys with a few dozen rows as hot keys, and let one card's rows span multiple Arrow batches.
SMALL_SLICE_CONF = {
    MIN_ROWS_SETTING: 7,
    PER_PARTITION_SETTING: 100,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
}
_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` with the given schema."""
    return spark.createDataFrame(arrow_table(schema, rows))


def create_postcode_dim(spark: SparkSession) -> DataFrame:
    """Create a postcode dimension containing HOME, AWAY and SOUTH."""
    return build_postcode_dimension(
        create_df(spark, schemas.TABLES["zip_codes"], ZIP_CODES)
    )


def format_timestamp(second: int) -> str:
    """Format START plus `second` seconds as a POS terminal timestamp."""
    return (START + timedelta(seconds=second)).strftime(DAY_FIRST)


def payload(
    second: int,
    postcode: int = HOME,
    amount: float = 50.0,
    card_id: int = 1,
    **overrides,
) -> str:
    """Build the JSON payload of a synthetic POS message."""
    fields = {
        "card_id": card_id,
        "member_id": 7,
        "amount": amount,
        "pos_id": 9,
        "postcode": postcode,
    }
    return json.dumps(fields | {"transaction_dt": format_timestamp(second)} | overrides)


def make_message_rows(payloads: list[str | None], first_seq: int = 1) -> list[tuple]:
    """Build message rows whose sequence numbers and arrival times follow the order of `payloads`."""
    return [
        (seq, START + timedelta(seconds=seq), text)
        for seq, text in enumerate(payloads, first_seq)
    ]


def make_ledger_row(
    row_id: str,
    second: int,
    amount: float | None = 50.0,
    status: str | None = "GENUINE",
    card_id: int | None = 1,
    postcode: int | None = HOME,
    pos_id: int | None = 9,
) -> tuple:
    """Build a synthetic historical transaction row."""
    return (
        row_id,
        card_id,
        7,
        amount,
        postcode,
        pos_id,
        format_timestamp(second),
        status,
    )


def read_table_rows(reader: TableReader, name: str) -> list[tuple]:
    """Read a table's rows as tuples, in file order."""
    return [tuple(row.values()) for row in pq.read_table(reader.path(name)).to_pylist()]


def load_database_table(df: DataFrame, table: str, url: str | None = None) -> str:
    """Write `df` to an in-memory Derby database in the session's JVM and return the JDBC URL."""
    df.sparkSession._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = url or f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    df.toDF(*(name.upper() for name in df.columns)).write.jdbc(url, table)
    return url


def run_with_injected_failures(run_job: Callable[[], object]):
    """Retry `run_job` until it succeeds, injecting a failure after each committed write, and return its result."""
    original_move_to = Folder.move_to

    def move_then_fail(folder: Folder, target: Folder) -> None:
        original_move_to(folder, target)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(Folder, "move_to", move_then_fail):
        for attempt in range(30):
            try:
                result = run_job()
            except Exception as exc:
                if _INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
            else:
                assert attempt > 0, "the job wrote nothing"
                return result
    raise AssertionError("the job never got past its writes")


class FileStreamSource:
    """A streaming source directory that receives one table's rows as Parquet files."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        folder.mkdir(parents=True)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, str(self.folder), schemas.TABLES[self.table], files_per_batch
        )

    def deliver(self, rows: list[tuple]) -> None:
        """Atomically add one Parquet file containing `rows`."""
        staging_path = self.folder / "_draft"
        pq.write_table(arrow_table(schemas.TABLES[self.table], rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def deliver_in_parts(
        self, reader: TableReader, run_job: Callable[[], object], in_order: bool = True
    ):
        """Deliver the table in three batches, calling `run_job` after each and injecting failures into the second run."""
        rows = read_table_rows(reader, self.table)
        if in_order:
            rows.sort(key=lambda row: row[0])
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        run_job()
        self.deliver(rows[batch_size : 2 * batch_size])
        run_with_injected_failures(run_job)
        self.deliver(rows[2 * batch_size :])
        return run_job()
