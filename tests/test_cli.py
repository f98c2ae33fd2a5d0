"""End-to-end CLI tests, from raw files to verdicts. All cards, files and database credentials are synthetic."""

from types import SimpleNamespace

import pytest

from tests.awkward import write_tables
from tests.building import (
    AWAY,
    HOME,
    START,
    ZIP_CODES,
    FileStreamSource,
    create_df,
    make_ledger_row,
    load_database_table,
    make_message_rows,
    payload,
    format_timestamp,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillwatch import schemas
from tillwatch.cli import main
from tillwatch.plain_sql import load_statement
from tillwatch.sources.tables import TableReader, read_table
from tillwatch.storage.warehouse import Warehouse


def run(*args):
    main([str(arg) for arg in args])


def test_score_exits_with_usage_on_missing_argument(capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("score", "broker:9092", "payments", "scorer", "postcodes.csv")
    assert exc_info.value.code == 2
    assert "broker topic group postcodes store" in capsys.readouterr().err


def test_ingest_score_and_rebuild_profiles_end_to_end(spark, tmp_path, capsys):
    files = {
        "history/old.csv": f"header\n1,7,100.0,{HOME},9,{format_timestamp(0)},GENUINE\nbroken\n",
        "exports/card_member/part-0": "1,7\n",
        "exports/member_score/part-0": "7,180\n",
        "postcodes.csv": f"{HOME},40,-74,Home,North,1\n{AWAY},41,-74,Away,North,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    store = tmp_path / "store"
    postcodes = tmp_path / "postcodes.csv"
    broker = tmp_path / "broker"
    FileStreamSource(spark, broker / "payments", "pos_messages").deliver(
        make_message_rows([payload(60), payload(70, AWAY)])
    )

    run("validate-history", tmp_path / "history", postcodes, tmp_path)
    assert "1 lines quarantined" in capsys.readouterr().out
    run("load-members", tmp_path / "exports", tmp_path)
    run("load-keyed-history", tmp_path / "history", tmp_path)
    assert spark.read.parquet(str(tmp_path / "keyed_history")).count() == 1
    run("load-history", tmp_path / "history", store)
    run("run-batch-layer", tmp_path / "history", tmp_path / "exports", store)
    run(
        "score",
        broker,
        "payments",
        "live",
        postcodes,
        store,
        "--once",
        "--min-score",
        150,
    )
    run("watch-verdicts", "verdict_windows", postcodes, store, "--once")
    assert "North" in capsys.readouterr().out
    run(
        "rebuild-profiles",
        tmp_path / "card_member",
        tmp_path / "member_score",
        store,
        "--sigmas",
        1,
    )

    Warehouse(spark, str(store)).create_views()
    ledger = spark.sql("SELECT seq, status FROM card_transactions")
    assert_rows_equal(
        ledger, [(None, "GENUINE"), (None, None), (1, "GENUINE"), (2, "FRAUD")]
    )
    assert_rows_equal(spark.sql("SELECT seq FROM verdicts WHERE too_fast"), [(2,)])
    assert_rows_equal(
        spark.sql("SELECT ucl, transaction_dt FROM card_lookup"),
        [(75.0 + 25.0, format_timestamp(60))],
    )


def test_full_and_incremental_jdbc_imports(spark, tmp_path):
    url = load_database_table(
        create_df(spark, schemas.MEMBER_SCORE, [(7, 700), (8, 800)]), "member_score"
    )
    changes = [
        (1, 7, 710, START.replace(month=4), START),
        (2, 8, 810, START, START),
        (3, 9, 900, START, START),
    ]
    load_database_table(
        create_df(spark, schemas.MEMBER_SCORE_CHANGE, changes), "score_changes", url
    )
    # Dummy credentials; the embedded database accepts any login.
    (tmp_path / "login").write_text("user=app\npassword=made=up\n")
    source_args = (
        "--full-copy",
        tmp_path / "member_score",
        "--jdbc-options",
        tmp_path / "login",
    )

    run("import-table", url, "member_score", tmp_path)
    append_args = ("--check-column", "import_seq", "--last-value", 2)
    run(
        "append-changes",
        url,
        "score_changes",
        tmp_path / "appended",
        *append_args,
        *source_args,
    )
    merge_args = ("--check-column", "modified_at", "--last-value", "2024-05-01")
    run(
        "merge-changes",
        url,
        "score_changes",
        tmp_path / "merged",
        "--key",
        "member_id",
        *merge_args,
        *source_args,
    )

    assert_rows_equal(
        read_table(spark, "member_score", str(tmp_path / "appended")),
        [(7, 700), (8, 800), (9, 900)],
    )
    assert_rows_equal(
        read_table(spark, "member_score", str(tmp_path / "merged")),
        [(7, 700), (8, 810), (9, 900)],
    )


def test_imported_score_declines_transaction_and_persists_after_rebuild(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        card_transactions=[make_ledger_row("a", 0)],
        card_lookup=[(1, 100.0, HOME, format_timestamp(0), 700)],
        card_member=[(1, 7, None, None, None, None)],
        member_score=[(7, 700)],
        zip_codes=ZIP_CODES,
    )
    table_path = TableReader(spark, data_dir).path
    store = tmp_path / "store"
    stream_source = FileStreamSource(spark, tmp_path / "payments", "pos_messages")
    member_paths = (table_path("card_member"), table_path("member_score"))
    score_args = (tmp_path, "payments", "live", table_path("zip_codes"), store)
    changes = create_df(
        spark,
        f"{schemas.MEMBER_SCORE}, changed STRING",
        [(7, 150, format_timestamp(-9))],
    )
    url = load_database_table(changes, "scores")

    run("open-store", table_path("card_transactions"), table_path("card_lookup"), store)
    run(
        "import-scores",
        url,
        "scores",
        *member_paths,
        store,
        "--check-column",
        "changed",
    )
    stream_source.deliver(make_message_rows([payload(60)]))
    run("score", *score_args, "--once")
    run("rebuild-profiles", *member_paths, store)
    run("refresh-scores", store / "score_imports", *member_paths, store, "--once")
    run("compact-store", store)
    stream_source.deliver(make_message_rows([payload(120)], first_seq=2))
    run("score", *score_args, "--once")
    verdicts = Warehouse(spark, str(store)).ledger.verdicts.read()
    assert_rows_equal(
        verdicts.select("seq", "score", "status"),
        [(1, 150, "FRAUD"), (2, 150, "FRAUD")],
    )


def test_store_initialized_from_tables_runs_batch_and_streaming_layers(
    spark, awkward_dir, tmp_path
):
    table_path = TableReader(spark, awkward_dir).path
    run(
        "open-store",
        table_path("card_transactions"),
        table_path("card_lookup"),
        tmp_path,
    )
    score_args = (
        awkward_dir,
        "pos_messages.parquet",
        "live",
        table_path("zip_codes"),
        tmp_path,
        "--once",
    )
    run(
        "build-and-score",
        table_path("card_member"),
        table_path("member_score"),
        *score_args,
    )
    verdicts = (
        Warehouse(spark, str(tmp_path)).ledger.verdicts.read().select("seq", "status")
    )
    assert_matches_sql(
        verdicts,
        f"SELECT seq, status FROM ({load_statement('build_publish_score')})",
        awkward_dir,
    )

    run("export-store", tmp_path, tmp_path / "exported")
    before = TableReader(spark, awkward_dir)
    after = TableReader(spark, tmp_path / "exported")
    assert after.ledger.count() == before.ledger.count() + before.messages.count()
    expected_sql = f"SELECT card_id, ucl FROM ({load_statement('profile_upsert')})"
    assert_matches_sql(after.lookup.select("card_id", "ucl"), expected_sql, awkward_dir)


def test_run_query_writes_to_output_directory(spark, awkward_dir, tmp_path):
    run("run-query", "member_exposure", awkward_dir, "--output", tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "member_exposure")),
        load_statement("member_exposure"),
        awkward_dir,
    )


@pytest.fixture
def paths(spark, awkward_dir):
    """Return the edge-case table paths, keyed by CLI argument name."""
    tables = {
        "ledger": "card_transactions",
        "lookup": "card_lookup",
        "cards": "card_member",
        "scores": "member_score",
    }
    tables |= {
        "postcodes": "zip_codes",
        "backlog": "pos_messages",
        "imports": "member_score_changes",
    }
    return SimpleNamespace(
        **{
            arg_name: TableReader(spark, awkward_dir).path(table)
            for arg_name, table in tables.items()
        }
    )


@pytest.mark.parametrize(
    "variant", ["--dedup", "--adaptive", "--score-imports", "--model", "--state-store"]
)
def test_scorer_variant_matches_reference_sql(
    spark, awkward_dir, paths, tmp_path, variant
):
    variant_args, expected_sql = {
        "--dedup": (
            (),
            f"({load_statement('stream_dedup_score')}) WHERE NOT redelivered",
        ),
        "--adaptive": ((), f"({load_statement('stream_adaptive_ucl')})"),
        "--score-imports": (
            (paths.imports, paths.cards),
            f"({load_statement('stream_score_refresh')})",
        ),
        "--model": ((tmp_path,), f"({load_statement('stream_score')})"),
        "--state-store": (("--batch-limit", 1), f"({load_statement('stream_score')})"),
    }[variant]
    if variant == "--model":
        run(
            "train-model",
            paths.ledger,
            paths.cards,
            paths.scores,
            paths.postcodes,
            tmp_path,
        )
    run("open-store", paths.ledger, paths.lookup, tmp_path)
    run(
        "score",
        awkward_dir,
        "pos_messages.parquet",
        "live",
        paths.postcodes,
        tmp_path,
        "--once",
        variant,
        *variant_args,
    )
    verdicts = spark.read.parquet(str(tmp_path / "ledger/verdicts")).select(
        "seq", "status"
    )
    assert_matches_sql(verdicts, f"SELECT seq, status FROM {expected_sql}", awkward_dir)


def test_single_table_commands_match_reference_sql(spark, awkward_dir, paths, tmp_path):
    run("build-profiles", paths.ledger, paths.cards, paths.scores, tmp_path)
    run("replay-backlog", paths.backlog, paths.lookup, paths.postcodes, tmp_path)
    run("clean-retries", paths.ledger, tmp_path)
    run("archive-ledger", paths.ledger, "2024-03-01", tmp_path)
    for table, query_name, columns in [
        ("card_profile", "card_profile", ("card_id", "ucl")),
        ("verdicts", "replay_score", ("seq", "status")),
        ("cleaned_ledger", "ledger_retry_cleanup", ("row_id", "copies")),
        ("tiered_ledger", "ledger_archive", ("row_id", "tier")),
    ]:
        actual = spark.read.parquet(str(tmp_path / table)).select(*columns)
        assert_matches_sql(
            actual,
            f"SELECT {', '.join(columns)} FROM ({load_statement(query_name)})",
            awkward_dir,
        )


def test_commands_run_against_shared_store(spark, awkward_dir, paths, tmp_path, capsys):
    member_paths = (paths.cards, paths.scores)
    run("open-store", paths.ledger, paths.lookup, tmp_path)
    run(
        "replay-cycles",
        paths.backlog,
        *member_paths,
        paths.postcodes,
        tmp_path,
        "--rebuild-at",
        "2030-01-01",
    )
    run("refresh-scores", paths.imports, *member_paths, tmp_path, "--once")
    run("update-profiles", paths.ledger, *member_paths, tmp_path, "--once")
    run(
        "watch-feed",
        "heavy_hitters",
        awkward_dir,
        "pos_messages.parquet",
        tmp_path,
        "--once",
    )

    warehouse = Warehouse(spark, str(tmp_path))
    single_cycle_sql = (
        f"SELECT seq, status FROM ({load_statement('build_publish_score')})"
    )
    assert_matches_sql(
        warehouse.ledger.verdicts.read().select("seq", "status"),
        single_cycle_sql,
        awkward_dir,
    )
    assert not warehouse.lookup.read().filter("score_modified_at IS NOT NULL").isEmpty()
    stdout = capsys.readouterr().out
    assert "genuine_rows" in stdout and "est_messages" in stdout


def test_end_to_end_with_stored_imports_and_outcome_reports(
    spark, awkward_dir, paths, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = TableReader(spark, awkward_dir)
    run("open-store", paths.ledger, paths.lookup, tmp_path)
    warehouse.score_imports.write(tables.read("member_score_changes"), "all")
    warehouse.score_imports.compact()
    score_args = (
        awkward_dir,
        "pos_messages.parquet",
        "live",
        paths.postcodes,
        tmp_path,
        "--once",
    )
    run("operate", tmp_path / "score_imports", paths.cards, *score_args)
    expected_sql = (
        f"SELECT seq, score, status FROM ({load_statement('continuous_operation')})"
    )
    assert_matches_sql(
        warehouse.ledger.verdicts.read().select("seq", "score", "status"),
        expected_sql,
        awkward_dir,
    )

    run("watch-accuracy", tables.path("message_outcomes"), tmp_path, "--once")
    run("repair-profiles", tables.path("message_outcomes"), tmp_path)
    stdout = capsys.readouterr().out
    assert "2024-05-" in stdout and "to_genuine" in stdout
    run(
        "publish-tables",
        paths.ledger,
        paths.cards,
        paths.scores,
        "analysis",
        tmp_path / "database",
    )
    assert spark.table("analysis.card_member").count() == tables.cards.count()
