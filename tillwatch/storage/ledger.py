"""Append-only ledger of all loaded and scored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct, to_json, unix_seconds

from tillwatch import schemas
from tillwatch.functions.ids import surrogate_row_id
from tillwatch.functions.times import epoch_seconds, utc_date
from tillwatch.operators.shaping import broadcast_if_small
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable, KeyedTable, add_missing_columns

_ATTACHED = "_attached"
_ATTACHED_COPY = "attached"
_MAX_BROADCAST_FILES = 500_000


class Ledger:
    """Loaded history and the scorer's verdicts, stored separately and read as one table.

    Loaded rows retain their source `file_name` and `line_no`. Verdicts retain their `seq`, rule inputs and results,
    and are immutable even when `corrections` override them. Loaded rows and compacted verdicts are partitioned by
    `txn_date`, the UTC date of the transaction time if valid, so filtering on it enables partition pruning.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        loaded_schema = (
            f"{schemas.LEDGER}, txn_date DATE, file_name STRING, line_no BIGINT"
        )
        verdict_schema = f"row_id STRING, {schemas.VERDICT}, txn_date DATE"
        self.loaded = AppendTable(
            folder / "loaded",
            loaded_schema,
            partition_by="txn_date",
            partition_writes=True,
        )
        self.verdicts = AppendTable(
            folder / "verdicts", verdict_schema, partition_by="txn_date"
        )
        correction_schema = (
            "row_id STRING, card_id BIGINT, verdict STRING, status STRING"
        )
        self.corrections = KeyedTable(
            folder / "corrections", correction_schema, ["row_id"]
        )

    def attach(self, path: str) -> None:
        """Register an existing Parquet ledger as the initial data. Its files are read in place until `compact`."""
        source_uri = Folder(self.folder.spark, path).absolute()
        attached_uri = self.folder.read_note(_ATTACHED)
        if attached_uri is None:
            self.folder.write_note(_ATTACHED, source_uri)
        elif attached_uri != source_uri:
            raise ValueError(
                f"the ledger at {self.folder.path} already starts from {attached_uri}"
            )

    def load(self, history: DataFrame) -> None:
        """Append parsed history rows with surrogate keys, skipping rows that are already loaded."""
        row_json = to_json(
            struct("file_name", "line_no", *schemas.parse_fields(schemas.TRANSACTION))
        )
        df = _with_txn_date(history.withColumn("row_id", surrogate_row_id(row_json)))
        version = self.loaded.version()
        if version:
            files_df = broadcast_if_small(
                history.select("file_name").distinct(), _MAX_BROADCAST_FILES
            )
            df = df.join(
                self.loaded.read().join(files_df, "file_name", "left_semi"),
                "row_id",
                "left_anti",
            )
        self.loaded.write(df, f"load-{version + 1}")

    def record(self, verdicts_df: DataFrame, feed: str, label: str) -> DataFrame:
        """Idempotently append a batch of verdicts for messages from `feed` and return the stored batch."""
        key_columns = {
            "row_id": surrogate_row_id(lit(feed), "seq"),
            "txn_date": utc_date(unix_seconds("txn_ts")),
        }
        return self.verdicts.append(verdicts_df.withColumns(key_columns), label)

    def compact(self) -> None:
        """Compact into a few files per day. The scorer may append concurrently; an attached table is not modified."""
        if (attached_df := self._attached()) is not None:
            self.loaded.write(
                add_missing_columns(attached_df, self.loaded.schema), _ATTACHED_COPY
            )
        self.verdicts.compact()

    def as_recorded(self) -> DataFrame:
        """Return all rows uncorrected: ledger columns, `txn_date` and, where set, `file_name`, `line_no` and `seq`."""
        attached_df = self._attached()
        loaded_df = self.loaded.read()
        if attached_df is not None and self._attached() is None:
            # A concurrent compaction just copied the attached table. Retry, as `loaded_df` may or may not include it.
            return self.as_recorded()
        verdicts_df = self.verdicts.read().select(
            *schemas.parse_fields(schemas.LEDGER), "txn_date", "seq"
        )
        df = loaded_df.unionByName(verdicts_df, allowMissingColumns=True)
        return (
            df
            if attached_df is None
            else df.unionByName(attached_df, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return the rows from `as_recorded` with any `status` corrections applied."""
        df = self.as_recorded()
        if self.corrections.version() == 0:
            return df
        joined_df = df.join(
            self.corrections.read().selectExpr("row_id", "status AS corrected"),
            "row_id",
            "left",
        )
        return joined_df.withColumn("status", coalesce("corrected", "status")).drop(
            "corrected"
        )

    def with_origin(self) -> DataFrame:
        """Return all rows with their `origin` (history or stream) and `source_id` (`row_id` or `seq`, respectively)."""
        return self.read().selectExpr(
            "if(seq IS NULL, 'history', 'stream') AS origin",
            "coalesce(CAST(seq AS STRING), row_id) AS source_id",
            *schemas.parse_fields(schemas.LEDGER),
        )

    def _attached(self) -> DataFrame | None:
        """Read the attached table, or return None if there is none or it has already been copied."""
        attached_uri = self.folder.read_note(_ATTACHED)
        if attached_uri is None or self.loaded.has(_ATTACHED_COPY):
            return None
        df = self.folder.spark.read.schema(schemas.LEDGER).parquet(attached_uri)
        return _with_txn_date(df.select(*schemas.parse_fields(schemas.LEDGER)))


def _with_txn_date(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_date", utc_date(epoch_seconds("transaction_dt")))
