"""Table storage with three write modes: overwrite, idempotent append, and upsert by key.

Appends and upserts write to a hidden temporary directory and commit by renaming it, using the next write number and a
caller-supplied label as the idempotency key. A failed job therefore exposes no partial data, and its retry skips
labels that are already committed. Data files are immutable, so readers are isolated from later writes and compaction.
A table supports one writer at a time; compaction may run concurrently with it.
"""

import math
import re
import uuid
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, regexp_extract

from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.shaping import skew_join
from tillwatch.schemas import parse_fields
from tillwatch.storage.folders import Folder, VersionedValue, find_last_entry_number

BUCKET_BYTES = 2**21
WRITES_BEFORE_COMPACTION = 16
_MERGE_KEY_FILE = "_merged_by"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in parse_fields(schema).items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def add_missing_columns(rows: DataFrame, schema: str) -> DataFrame:
    """Add any columns of `schema` that are missing from `rows`, filled with nulls."""
    return create_empty_df(rows.sparkSession, schema).unionByName(
        rows, allowMissingColumns=True
    )


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the schema of `rows` as a DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)


def stage_columnar(
    rows: DataFrame,
    path: str,
    file_format: str = "orc",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path` with Snappy-compressed ORC or Parquet and read it back."""
    writer = rows.write.options(compression="snappy", partitionOverwriteMode="static")
    writer.save(path, file_format, "overwrite", list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).format(file_format).load(path)


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, '.', '_' and '-', got {label!r}"
        )
    return label


class _CompactedRun(NamedTuple):
    """Consecutive writes, up to write number `last`, compacted into one directory."""

    name: str
    last: int
    size: int
    buckets: int


class AppendTable:
    """An append-only table. Each write is a partition, `write_no=<n>/write_label=<label>/`, that any tool can read.

    `compact` copies writes into compacted runs, whose count grows logarithmically with table size. Readers load
    the runs and any uncompacted writes without listing the table directory.

    Args:
        partition_by: Partition column for compacted runs, and for individual writes if `partition_writes` is set.
        find_by: Lookup key columns. Runs are hash-partitioned on them into buckets of about `BUCKET_BYTES`, so
            the data scanned by `read(among)` scales with the requested keys rather than the table size.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
        partition_writes: bool = False,
        find_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self.find_by = list(find_by)
        self._run_partitions = [partition_by] if partition_by else []
        self._write_partitions = self._run_partitions if partition_writes else []
        self._run_lists = VersionedValue(folder / "_compactions")
        self._opened_runs: dict[_CompactedRun, DataFrame] = {}
        self._known_version = 0

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._state()[1].stop - 1

    def number_of(self, label: str) -> int | None:
        """Return the write number committed under `label`, or None if there is no such write."""
        write_no = (self.folder / "_labels").read_note(_validate_label(label))
        return (
            int(write_no)
            if write_no
            and (self._write(int(write_no)) / f"write_label={label}").exists()
            else None
        )

    def has(self, label: str) -> bool:
        """Return whether a write has been committed under `label`."""
        return self.number_of(label) is not None

    def has_seen(self, label: str) -> bool:
        """Return whether a write was ever attempted under `label`, even if its files have since expired."""
        return (self.folder / f"_labels/{_validate_label(label)}").exists()

    def write(self, rows: DataFrame, label: str) -> None:
        """Commit `rows` under `label`. No-op if that label is already committed."""
        if self.has(label):
            return
        temp_dir = self.folder.draft()
        rows = rows.select(*parse_fields(self.schema))
        rows = (
            rows.hint("rebalance", *self._write_partitions)
            if self._write_partitions
            else rows
        )
        rows.write.partitionBy(self._write_partitions).save(
            (temp_dir / f"write_label={label}").path, self.file_format
        )
        write_no = self.version() + 1
        (self.folder / f"_labels/{label}").write_text(str(write_no))
        temp_dir.move_to(self._write(write_no))

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Write `rows` idempotently and return the rows committed under `label`."""
        self.write(rows, label)
        return self.batch(label)

    def batch(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        return self._load_writes([self.number_of(label)]).drop("write_no")

    def read(
        self, among: DataFrame | None = None, without: str | None = None, since: int = 0
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the result.

        Args:
            among: Keys to filter by with a semi join. Must include at least the `find_by` columns.
            without: Label of a write to exclude.
            since: Only include writes after this `version`.
        """
        runs, write_nos = self._state()
        excluded_write_no = without and self.number_of(without)
        selected_write_nos = [
            write_no
            for write_no in write_nos
            if write_no > since and write_no != excluded_write_no
        ]
        df = self._load(
            [run for run in runs if run.last > since], selected_write_nos, among
        )
        if since or excluded_write_no:
            df = df.filter(
                f"write_no > {since} AND write_no != {excluded_write_no or 0}"
            )
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return (self._current(df) if len(runs) + len(write_nos) > 1 else df).select(
            *parse_fields(self.schema)
        )

    def stream(self) -> DataFrame:
        """Stream all rows with their `write_no`, reading each write once and ignoring compacted runs."""
        if not self.folder.exists():
            self.folder.create()
        reader = self.folder.spark.readStream.option("recursiveFileLookup", True)
        write_no = regexp_extract("_metadata.file_path", r".*/write_no=(\d+)/", 1).cast(
            "bigint"
        )
        return reader.load(self.folder.path, self.file_format, self.schema).withColumn(
            "write_no", write_no
        )

    def live_parts(self) -> list[Folder]:
        """Return the active directories. Other runs can be expired, as can other writes that every job has read."""
        runs, write_nos = self._state()
        return [*(self._run(run.name) for run in runs), *map(self._write, write_nos)]

    def needs_compaction(self) -> bool:
        """Return whether uncompacted writes are too numerous, or too large for efficient key lookups."""
        write_nos = self._state()[1]
        if len(write_nos) >= WRITES_BEFORE_COMPACTION:
            return True
        return (
            bool(self.find_by)
            and self._size(write_nos) > WRITES_BEFORE_COMPACTION * BUCKET_BYTES
        )

    def compact(self) -> None:
        """Merge the uncompacted writes into a new run, along with any existing runs that are not much larger.

        The new run is visible only once the manifest lists it, so an interruption leaves the table unchanged.
        """
        manifest_version = self._run_lists.count()
        runs, write_nos = self._state()
        if not write_nos:
            return
        size_bytes = self._size(write_nos)
        runs_to_merge = []
        while runs and runs[-1].size <= max(2 * size_bytes, BUCKET_BYTES):
            runs_to_merge.append(runs.pop())
            size_bytes += runs_to_merge[-1].size
        df = self._current(self._load(runs_to_merge, write_nos))
        partition_cols = list(self._run_partitions)
        num_buckets = 1
        if self.find_by and size_bytes > BUCKET_BYTES:
            num_buckets = 2 ** math.ceil(math.log2(size_bytes / BUCKET_BYTES))
            df = df.withColumn("bucket", self._bucket(num_buckets))
            partition_cols.append("bucket")
        if self.file_format == "text":
            df = df.drop("write_no")
        run_dir = self._run(uuid.uuid4().hex)
        df.hint("rebalance", *partition_cols).write.partitionBy(partition_cols).save(
            run_dir.path, self.file_format
        )
        # If a concurrent compaction committed first, keep its manifest.
        with suppress(FileExistsError):
            self._run_lists.add(
                [
                    *runs,
                    _CompactedRun(
                        run_dir.name, write_nos[-1], run_dir.size(), num_buckets
                    ),
                ],
                after=manifest_version,
            )

    def _current(self, rows: DataFrame) -> DataFrame:
        """Drop rows superseded by a later write. No-op for append-only tables."""
        return rows

    def _state(self) -> tuple[list[_CompactedRun], range]:
        """Return the compacted runs, oldest first, and the range of uncompacted write numbers."""
        runs = [_CompactedRun(*run) for run in self._run_lists.last([])]
        compacted_version = runs[-1].last if runs else 0
        self._known_version = version = find_last_entry_number(
            self._write, max(compacted_version, self._known_version)
        )
        return runs, range(compacted_version + 1, version + 1)

    def _write(self, write_no: int) -> Folder:
        return self.folder / f"write_no={write_no}"

    def _run(self, name: str) -> Folder:
        return self.folder / f"_runs/{name}"

    def _size(self, write_nos: range) -> int:
        return sum(self._write(write_no).size() for write_no in write_nos)

    def _bucket(self, num_buckets: int) -> Column:
        key_sql = ", ".join(
            f"CAST({name} AS {parse_fields(self.schema)[name]})"
            for name in self.find_by
        )
        return expr(f"int(pmod(xxhash64({key_sql}), {num_buckets}))")

    def _load(
        self,
        runs: list[_CompactedRun],
        write_nos: Sequence[int],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Load rows with their `write_no`, pruning buckets by `among`. Each run's files are listed only once."""
        self._opened_runs = dfs_by_run = {
            run: self._opened_runs.get(run) or self._load_run(run) for run in runs
        }
        dfs = list(dfs_by_run.values())
        max_buckets = max((run.buckets for run in runs), default=1)
        if among is not None and max_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in among.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            in_lists = (
                ", ".join(
                    map(str, {-1, *(bucket % run.buckets for bucket in bucket_ids)})
                )
                for run in runs
            )
            dfs = [
                df.filter(f"coalesce(bucket, 0) IN ({in_list})")
                for df, in_list in zip(dfs, in_lists)
            ]
        dfs = [df.drop("bucket") if self.find_by else df for df in dfs]
        if write_nos:
            dfs.append(self._load_writes(write_nos))
        return reduce(
            DataFrame.unionByName,
            dfs
            or [create_empty_df(self.folder.spark, f"{self.schema}, write_no BIGINT")],
        )

    def _load_run(self, run: _CompactedRun) -> DataFrame:
        reader = self.folder.spark.read
        path = self._run(run.name).path
        if self.file_format == "text":
            return reader.load(path, "text", self.schema).withColumn(
                "write_no", lit(run.last)
            )
        metadata_ddl = (
            "write_no BIGINT, bucket INT" if self.find_by else "write_no BIGINT"
        )
        return reader.load(path, self.file_format, f"{self.schema}, {metadata_ddl}")

    def _load_writes(self, write_nos: Sequence[int]) -> DataFrame:
        paths = [self._write(write_no).path for write_no in write_nos]
        schema = f"{self.schema}, write_no BIGINT"
        df = self.folder.spark.read.load(
            paths, self.file_format, schema, basePath=self.folder.path
        )
        if "write_label" not in df.columns:
            # Empty partitioned writes produce no files, so Spark discovers no partition columns.
            return create_empty_df(self.folder.spark, schema)
        return df.select(*parse_fields(schema))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per `key`. Each write stores only its own rows; reads take the latest.

    The lookup key is the full `key`, or the subset of it given as `find_by`.
    """

    def __init__(
        self, folder: Folder, schema: str, key: list[str], find_by: Sequence[str] = ()
    ):
        super().__init__(folder, schema, find_by=find_by or key)
        self.key = key

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert `rows`, which must be unique by key. No-op if `label` is already committed."""
        self.write(rows, label or uuid.uuid4().hex)

    def _current(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.key, [desc("write_no")])


class MergedSnapshot:
    """A full snapshot of a database table, which may contain duplicate keys, merged with incremental changes."""

    def __init__(self, folder: Folder, schema: str, key: list[str]):
        self.full_copy = AppendTable(folder / "full_copy", schema)
        self.changes = KeyedTable(folder / "changes", schema, key)
        if not (folder / _MERGE_KEY_FILE).exists():
            folder.write_note(_MERGE_KEY_FILE, ",".join(key))

    @classmethod
    def found_in(cls, folder: Folder, schema: str) -> Self | None:
        """Open the merged snapshot in `folder`, or return None if the path does not contain one."""
        merge_key = folder.read_note(_MERGE_KEY_FILE)
        return None if merge_key is None else cls(folder, schema, merge_key.split(","))

    def start_from(self, rows: DataFrame) -> None:
        """Write the base snapshot if it does not exist. Columns missing from `rows` are filled with nulls."""
        self.full_copy.append(add_missing_columns(rows, self.full_copy.schema), "all")

    def read(self) -> DataFrame:
        """Read the current rows. A change replaces all base snapshot rows with the same key."""
        changes_df = self.changes.read()
        return changes_df.unionByName(
            skew_join(self.full_copy.read(), changes_df, self.changes.key, "left_anti")
        )
