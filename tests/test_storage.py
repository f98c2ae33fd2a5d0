"""Tests that table writes are idempotent and atomic."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.building import run_with_injected_failures, create_df, make_ledger_row
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tillwatch import schemas
from tillwatch.functions.times import DAY
from tillwatch.operators.event_time import normalize_event_time
from tillwatch.plans.maintenance import compact_ledger
from tillwatch.storage.folders import Folder
from tillwatch.storage.ledger import Ledger
from tillwatch.storage.tables import (
    AppendTable,
    KeyedTable,
    add_missing_columns,
    stage_columnar,
)

KEY_VALUE_SCHEMA = "key BIGINT, value STRING"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table"))


@pytest.fixture
def failing_rows(spark):
    return spark.range(4).select(
        col("id").alias("key"), expr("if(id = 3, raise_error('lost'), 'new') AS value")
    )


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]), "one")
    assert_rows_equal(
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "retry")]), "one"),
        [(1, "first")],
    )
    assert_rows_equal(table.read(without="one"), [])
    snapshot_df = table.read()
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]), "one-more")
    assert_rows_equal(table.read(), [(1, "first")] * 2)
    assert_rows_equal(table.read(without="one"), [(1, "first")])
    assert_rows_equal(snapshot_df, [(1, "first")])


def test_failed_append_is_atomic_and_retryable(spark, folder, failing_rows):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]), "one")
    with pytest.raises(Exception, match="lost"):
        table.append(failing_rows, "two")
    assert_rows_equal(table.read(), [(1, "kept")])
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(2, "second try")]), "two")
    assert_rows_equal(table.read(), [(1, "kept"), (2, "second try")])


def test_upserts_keep_latest_value_per_key_across_compactions(spark, folder):
    expected = {}
    for step in range(1, 18):
        table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
        rows = (
            [(key, f"step {step}") for key in {step % 3 or None, step % 7, step}]
            if step != 5
            else []
        )
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, rows), f"step-{step}")
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(99, "retry")]), f"step-{step}"
        )
        expected.update(rows)
        if step in (4, 5, 9, 16):
            table.compact()
        if step in (3, 4, 11, 15, 17):
            assert_rows_equal(table.read(), list(expected.items()))
    assert len(table.live_parts()) == 2
    keys_df = create_df(spark, "key BIGINT", [(1,), (1,), (8,), (50,)])
    assert_rows_equal(table.read(keys_df), [(1, "step 16"), (8, "step 8")])


def test_key_lookup_prunes_buckets_in_each_compacted_run(spark, folder, monkeypatch):
    monkeypatch.setattr("tillwatch.storage.tables.BUCKET_BYTES", 20_000)
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    for num_keys, value in ((100_000, "old"), (8000, "new")):
        table.upsert(
            spark.range(num_keys).selectExpr("id AS key", f"'{value}' AS value")
        )
        table.compact()
    assert len(table.live_parts()) == 2
    keys_df = create_df(spark, "key INT", [(5,), (50_000,), (None,)])
    assert_rows_equal(table.read(keys_df), [(5, "new"), (50_000, "old")])
    assert "PartitionFilters: [coalesce(bucket" in get_physical_plan(
        table.read(keys_df)
    )
    assert_rows_equal(table.read(keys_df.limit(0)), [])


def test_compaction_merges_many_batches_into_one_directory(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    table.write(create_df(spark, KEY_VALUE_SCHEMA, [(1, "row")]).coalesce(1), "first")
    for write_no in range(2, 1001):
        shutil.copytree(
            Path(folder.path, "write_no=1"), Path(folder.path, f"write_no={write_no}")
        )
    assert table.needs_compaction()
    table.compact()
    table.write(create_df(spark, KEY_VALUE_SCHEMA, [(1, "retry")]), "first")
    assert len(table.live_parts()) == 1 and len(table.read().inputFiles()) < 5
    assert [
        table.read(**kwargs).count()
        for kwargs in ({}, {"without": "first"}, {"since": 990})
    ] == [1000, 999, 10]


def test_compaction_preserves_rows_and_enables_date_partition_pruning(
    spark, folder, tmp_path, configure
):
    def record_verdict(seq: int, day: int, status: str = "GENUINE") -> None:
        df = normalize_event_time(
            create_df(
                spark, schemas.LEDGER, [make_ledger_row("", day * DAY, status=status)]
            )
        )
        ledger.record(
            add_missing_columns(df.withColumn("seq", lit(seq)), schemas.VERDICT),
            "feed",
            f"batch-{seq}",
        )

    history = [
        make_ledger_row("a", 0, float("nan")),
        ("b", 1, 7, 5.0, None, None, "never", None),
    ]
    create_df(spark, schemas.LEDGER, history).coalesce(1).write.parquet(
        str(tmp_path / "history")
    )
    ledger = Ledger(folder)
    ledger.attach(str(tmp_path / "history"))
    for seq, day in enumerate([0, 1, 1, 0]):
        record_verdict(seq, day)
    expected = collect_sorted_rows(ledger.read())
    with mock.patch.object(
        Folder, "write_note", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ledger.compact()
    assert_rows_equal(ledger.read(), expected)
    run_with_injected_failures(ledger.compact)
    assert_rows_equal(ledger.read(), expected)

    record_verdict(4, 0, "FRAUD")
    assert_rows_equal(
        compact_ledger(ledger),
        [
            ("2024-05-01", 1, 3, 3, 1, 150.0, 3, 2),
            ("2024-05-02", 0, 2, 2, 0, 100.0, 1, 1),
            ("unknown", 1, 0, 0, 0, 5.0, 1, 1),
        ],
    )
    configure({"spark.sql.maxMetadataStringLength": 1000})
    day_df = ledger.read().filter(col("txn_date") == date(2024, 5, 2))
    assert day_df.count() == 2
    assert (
        get_physical_plan(day_df).count("PartitionFilters: [isnotnull(txn_date")
        == get_physical_plan(day_df).count("FileScan")
        == 2
    )


@pytest.mark.parametrize("earlier_writes", [1, 3])
def test_failed_upsert_preserves_existing_rows(
    spark, folder, failing_rows, earlier_writes
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    for _ in range(earlier_writes):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "kept"), (7, "kept")]))
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_rows, "publish")
    assert_rows_equal(table.read(), [(1, "kept"), (7, "kept")])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]), "publish")
    assert_rows_equal(table.read(), [(1, "new"), (7, "kept")])


@pytest.mark.parametrize("label", ["", "_hidden", "../up", "a/b"])
def test_rejects_labels_that_are_not_plain_directory_names(spark, folder, label):
    with pytest.raises(ValueError):
        AppendTable(folder, KEY_VALUE_SCHEMA).append(
            create_df(spark, KEY_VALUE_SCHEMA, []), label
        )


def test_staging_overwrites_with_snappy_orc(spark, tmp_path):
    stage_columnar(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), str(tmp_path / "staged")
    )
    rows = [(2, ""), (3, None)]
    assert_rows_equal(
        stage_columnar(
            create_df(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path / "staged")
        ),
        rows,
    )
    assert {
        file.name.split(".", 1)[1] for file in (tmp_path / "staged").glob("part-*")
    } == {"snappy.orc"}


def test_ledger_rejects_attaching_different_history_path(folder, awkward_dir):
    Ledger(folder).attach(f"{awkward_dir}/card_transactions.parquet")
    Ledger(folder).attach(f"{awkward_dir}/card_transactions.parquet")
    with pytest.raises(ValueError, match="already starts from"):
        Ledger(folder).attach(f"{awkward_dir}/elsewhere")
