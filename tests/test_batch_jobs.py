"""Tests that batch jobs are idempotent and recover from interruptions. All input files are synthetic."""

from datetime import datetime, timedelta
from unittest import mock

import pytest

from tests.awkward import write_tables
from tests.building import (
    AWAY,
    HOME,
    START,
    run_with_injected_failures,
    create_df,
    make_ledger_row,
    make_message_rows,
    payload,
    create_postcode_dim,
    format_timestamp,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tillwatch import schemas
from tillwatch.operators.profiles import card_profile
from tillwatch.operators.scoring import replay_score
from tillwatch.plain_sql import load_statement
from tillwatch.plans import queries, sql_tables
from tillwatch.plans.batch_layer import run_batch_layer
from tillwatch.plans.incremental import incremental_append, incremental_lastmodified
from tillwatch.plans.maintenance import archive_ledger, deduplicate_retries
from tillwatch.plans.queries import WEEKLY_REBUILDS
from tillwatch.plans.repair import repair_profiles
from tillwatch.plans.replay import feedback_replay
from tillwatch.plans.score_import import import_scores
from tillwatch.sources.tables import TableReader
from tillwatch.storage.folders import Folder

TRANSACTION_LINE = f"1,7,10.0,{HOME},9,2024-01-01 10:00:00,GENUINE"
CHANGE_SCHEMA = "id BIGINT, name STRING, modified_at TIMESTAMP"


@pytest.fixture
def history_dir(tmp_path):
    csv_dir = tmp_path / "history"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        f"header\n{TRANSACTION_LINE}\n{TRANSACTION_LINE}\n2,7,oops,1,9\n"
    )
    (csv_dir / "b.csv").write_text(
        "header\n1,7,40.0,10002,9,01-01-2024 10:00:00,GENUINE\n"
    )
    return csv_dir


def fail_before_saving_last_value():
    return mock.patch.object(Folder, "write_note", side_effect=InterruptedError)


def test_batch_layer_is_idempotent(spark, history_dir, tmp_path):
    for table, text in {
        "card_member": "1,7\n2,7\n",
        "member_score": "7,650\n7,300\n",
    }.items():
        (tmp_path / "exports" / table).mkdir(parents=True)
        (tmp_path / "exports" / table / "part-0").write_text(text)
    expected = [(1, 20 + 3 * 200**0.5, 10002, datetime(2024, 1, 1, 10), 300)]
    for _ in range(2):
        lookup = run_batch_layer(
            spark, str(history_dir), str(tmp_path / "exports"), str(tmp_path / "store")
        )
        assert_rows_equal(lookup, expected)
    staged_tables = {
        file.parent.name
        for file in (tmp_path / "store" / "staging").glob("*/*.snappy.orc")
    }
    assert staged_tables == {
        "card_score",
        "last_n_genuine",
        "card_ucl",
        "last_location",
    }


def test_staging_preserves_date_in_julian_gregorian_gap(spark, tmp_path):
    transaction = (1, 7, 10.0, HOME, 9, "1582-10-10 00:00:00", "GENUINE")
    files = {
        "history/a": f"header\n{','.join(map(str, transaction))}",
        "card_member/part": "1,7",
        "member_score/part": "7,650",
    }
    for name, text in files.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True)
        (tmp_path / "files" / name).write_text(text)
    data_dir = write_tables(tmp_path / "data", card_transactions=[("a", *transaction)])
    lookup = run_batch_layer(
        spark, f"{tmp_path}/files/history", f"{tmp_path}/files", f"{tmp_path}/store"
    )
    for staged in (
        queries.last_n_genuine(spark, data_dir),
        queries.last_location(spark, data_dir),
        lookup,
    ):
        assert_rows_equal(staged.select("txn_ts"), [(datetime(1582, 10, 10),)])


def test_incremental_append_resumes_from_watermark_without_reloading_rows(
    spark, tmp_path
):
    def run_append(ids):
        source = create_df(spark, "id BIGINT", [(value,) for value in ids])
        return sorted(
            value
            for (value,) in collect_sorted_rows(
                incremental_append(source, str(tmp_path), "id", last_value="1")
            )
        )

    assert run_append([1, 2, 2, None]) == [2, 2]
    assert run_append([1, 2, 2, None]) == [2, 2]
    with fail_before_saving_last_value(), pytest.raises(InterruptedError):
        run_append([1, 2, 2, 3])
    run_append([1, 2, 2, 3, 4])
    assert run_append([1, 2, 2, 3, 4]) == [2, 2, 3, 4]


def test_appends_all_timestamped_rows_when_target_has_no_valid_timestamp(
    spark, tmp_path
):
    target = create_df(spark, "bought STRING", [("0000-00-00 00:00:00",)])
    source = create_df(
        spark, "bought STRING", [("01-01-1960 00:00:00",), ("soon",), (None,)]
    )
    for _ in range(2):
        result = incremental_append(source, str(tmp_path), "bought", full_copy=target)
        assert_rows_equal(result, [("0000-00-00 00:00:00",), ("01-01-1960 00:00:00",)])


def test_incremental_merge_keeps_latest_version_across_reruns_and_failures(
    spark, tmp_path
):
    snapshot = create_df(
        spark,
        "id BIGINT, name STRING",
        [(1, "old"), (1, "old"), (2, "old"), (None, "old")],
    )
    changes = [
        (1, "too early", -1),
        (1, "first", 0),
        (1, "second", 5),
        (None, "no key", 9),
        (3, "new", 2),
    ]

    def run_merge():
        source = create_df(
            spark,
            CHANGE_SCHEMA,
            [(key, name, START + timedelta(hours=hour)) for key, name, hour in changes],
        )
        merged = incremental_lastmodified(
            source,
            str(tmp_path),
            ["id"],
            "modified_at",
            "2024-05-01 00:00:00",
            snapshot,
        )
        return merged.select("id", "name")

    with fail_before_saving_last_value(), pytest.raises(InterruptedError):
        run_merge()
    for _ in range(2):
        assert_rows_equal(
            run_merge(), [(1, "second"), (2, "old"), (3, "new"), (None, "old")]
        )
    changes += [(1, "delivered late", 3), (2, "changed", 6)]
    assert_rows_equal(
        run_merge(), [(1, "second"), (2, "changed"), (3, "new"), (None, "old")]
    )


def test_incremental_score_imports_match_single_import(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    warehouse = tables.scratch_warehouse()
    source = tables.read("member_score_changes")

    def run_import(until=None):
        return import_scores(
            source, "modified_at", None, warehouse, tables.cards, tables.scores, until
        )

    run_import("2024-05-08 13:00:00")
    run_with_injected_failures(lambda: run_import("2024-05-20"))
    for _ in range(2):
        assert_matches_sql(
            run_import(), load_statement("score_import_run"), awkward_dir
        )
    assert_rows_equal(
        warehouse.score_imports.read().select("import_seq"),
        collect_sorted_rows(source.select("import_seq")),
    )
    lookup = warehouse.lookup.read().select(
        *schemas.parse_fields(schemas.LOOKUP), "score_modified_at"
    )
    assert_matches_sql(lookup, load_statement("lookup_score_refresh"), awkward_dir)


def test_chargeback_updates_card_profile_until_reversed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[make_ledger_row("a", 0, 20.0)],
        card_lookup=[
            (card_id, 100.0, HOME, format_timestamp(0), 700) for card_id in (1, 2)
        ],
        pos_messages=make_message_rows(
            [payload(1000, AWAY, 80.0), payload(1000, AWAY, card_id=2)]
        ),
    )
    tables = TableReader(spark, data_dir)
    warehouse = tables.scratch_warehouse()
    ledger = warehouse.ledger
    lookup = warehouse.lookup
    verdicts = replay_score(tables.messages, tables.lookup, create_postcode_dim(spark))
    lookup.move_positions(ledger.record(verdicts, "feed", "all"), "all")
    score_updates = create_df(
        spark,
        "card_id BIGINT, score INT, modified_at TIMESTAMP, import_seq BIGINT",
        [(1, 650, START, 1)],
    )
    lookup.set_scores(score_updates, "import")
    reports = [
        (1, 1, "FRAUD", "chargeback", START),
        (2, 2, "GENUINE", "statement", START),
    ]

    repaired = repair_profiles(
        warehouse, create_df(spark, schemas.OUTCOME_REPORT, reports)
    )
    for result in (
        repaired,
        repair_profiles(
            warehouse, create_df(spark, schemas.OUTCOME_REPORT, reports * 2)
        ),
    ):
        assert_rows_equal(result, [(1, 1, 0, 140.0, 20.0, HOME, datetime(2024, 5, 1))])
    assert_rows_equal(
        lookup.read().select("ucl", "postcode", "score"),
        [(20.0, HOME, 650), (100.0, AWAY, 700)],
    )
    assert_rows_equal(ledger.read().filter("seq = 1").select("status"), [("FRAUD",)])
    assert_rows_equal(
        ledger.as_recorded().filter("seq = 1").select("status"), [("GENUINE",)]
    )

    reports.append((3, 1, "GENUINE", "holder_call", START))
    assert_rows_equal(
        repair_profiles(warehouse, create_df(spark, schemas.OUTCOME_REPORT, reports)),
        [],
    )
    assert_rows_equal(
        lookup.read().select("ucl", "postcode", "score"),
        [(140.0, AWAY, 650), (100.0, AWAY, 700)],
    )


def test_catalog_tables_are_overwritten_and_can_be_reattached(spark, tmp_path):
    def publish(*rows):
        member_dfs = (
            create_df(spark, schema, [])
            for schema in (schemas.CARD_MEMBER, schemas.MEMBER_SCORE)
        )
        sql_tables.publish_tables(
            create_df(spark, schemas.LEDGER, list(rows)),
            *member_dfs,
            "issuer",
            str(tmp_path),
        )

    publish()
    assert_rows_equal(
        sql_tables.describe_tables(spark, "issuer").select("row_count"), [(0,)] * 33
    )
    publish(make_ledger_row("a", 0, 20.0))
    assert_rows_equal(spark.sql("SELECT * FROM issuer.card_ucl"), [(1, 20.0)])
    with pytest.raises(ValueError, match="already exists"):
        sql_tables.attach_tables(spark, "issuer", str(tmp_path / "elsewhere"))
    spark.sql("DROP DATABASE issuer CASCADE")
    sql_tables.attach_tables(spark, "issuer", str(tmp_path))
    assert_rows_equal(spark.sql("SELECT postcode FROM issuer.card_zipcode"), [(HOME,)])


def test_feedback_replay_resumes_after_any_write(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    warehouse = tables.scratch_warehouse()
    inputs = (tables.messages, tables.cards, tables.scores, tables.postcodes)
    verdicts = run_with_injected_failures(
        lambda: feedback_replay(warehouse, *inputs, WEEKLY_REBUILDS)
    )
    verdicts = verdicts.select("seq", "cycle_no", "card_id", "ucl", "status", "reason")
    assert_matches_sql(verdicts, load_statement("feedback_replay"), awkward_dir)


def test_archiving_preserves_profiles_and_rows(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    archive_ledger(spark, tables.path("card_transactions"), "2024-03-01", str(tmp_path))
    tiered_ledger = archive_ledger(
        spark, tables.path("card_transactions"), "2025-01-01", str(tmp_path)
    )
    assert_rows_equal(tiered_ledger.drop("tier"), collect_sorted_rows(tables.ledger))
    live_path = str(tmp_path / "tiered_ledger" / "tier=live")
    with pytest.raises(ValueError, match="would overwrite"):
        archive_ledger(spark, live_path, "2026-01-01", str(tmp_path))
    live_ledger = spark.read.parquet(live_path)
    assert live_ledger.count() < tables.ledger.count() / 2
    expected = card_profile(tables.ledger, tables.cards, tables.scores)
    assert_rows_equal(
        card_profile(live_ledger, tables.cards, tables.scores),
        collect_sorted_rows(expected),
    )


def test_deduplicate_retries_is_idempotent(spark, awkward_dir):
    deduplicated = deduplicate_retries(TableReader(spark, awkward_dir).ledger).select(
        *schemas.parse_fields(schemas.LEDGER)
    )
    assert_rows_equal(
        deduplicate_retries(deduplicated),
        [(*row, 1) for row in collect_sorted_rows(deduplicated)],
    )
