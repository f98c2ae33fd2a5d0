"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import re
import time
from collections import Counter
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.building import (
    HOME,
    START,
    FileStreamSource,
    run_with_injected_failures,
    create_df,
    make_ledger_row,
    make_message_rows,
    payload,
    read_table_rows,
    create_postcode_dim,
    format_timestamp,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tillwatch import schemas
from tillwatch.functions.times import DAY
from tillwatch.operators.screening import OUTCOME_COLUMNS, normalize_lookup
from tillwatch.plain_sql import load_statement
from tillwatch.sources.tables import TableReader
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.accuracy import VerdictAccuracy
from tillwatch.streaming.adaptive import AdaptiveScorer
from tillwatch.streaming.bursts import TerminalBurstDetector
from tillwatch.streaming.continuous import ContinuousScorer
from tillwatch.streaming.dedup import DedupScorer
from tillwatch.streaming.heavy_hitters import HeavyHitters
from tillwatch.streaming.hourly import FeedHealth, VerdictWindows
from tillwatch.streaming.probes import ProbeThenSpend
from tillwatch.streaming.profile_updates import ProfileUpdater
from tillwatch.streaming.score_imports import RefreshingScorer, ScoreRefresh
from tillwatch.streaming.scorer import Scorer, bootstrap_scorer
from tillwatch.streaming.sessions import CardSessions
from tillwatch.streaming.state_store import StateStoreScorer


@pytest.fixture
def tables(spark, awkward_dir):
    return TableReader(spark, awkward_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", "pos_messages")


@pytest.fixture
def job_folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def one_card(spark, tmp_path):
    """Return a warehouse seeded with a profile for card 1: limit 100, score 700, at HOME at second 0."""
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    warehouse.lookup.publish(
        normalize_lookup(
            create_df(
                spark, schemas.LOOKUP, [(1, 100.0, HOME, format_timestamp(0), 700)]
            )
        )
    )
    return warehouse


def assert_matches_reference_query(query_name, actual, tables):
    assert_matches_sql(actual, load_statement(query_name), tables.data_dir)


def test_scorer_and_downstream_monitors_match_reference(tables, inbox):
    warehouse = tables.scratch_warehouse()
    ledger = warehouse.ledger
    windows = VerdictWindows(warehouse.job("windows"), tables.postcodes)
    bursts = TerminalBurstDetector(warehouse.job("bursts"))

    def run():
        Scorer(warehouse, tables.postcodes).drain(inbox.stream())
        windows.drain(ledger.verdicts.stream())
        bursts.drain(ledger.verdicts.stream())

    inbox.deliver_in_parts(tables, run)

    message_columns = (
        "seq",
        "card_id",
        "member_id",
        "amount",
        "postcode",
        "pos_id",
        "txn_ts",
    )
    verdicts = ledger.verdicts.read().select(*message_columns, *OUTCOME_COLUMNS)
    assert_matches_reference_query("stream_score", verdicts, tables)
    state = warehouse.lookup.read().select(
        "card_id", "ucl", "postcode", "txn_ts", "score", "last_seq"
    )
    assert_matches_reference_query("stream_card_state", state, tables)
    assert_matches_reference_query("decision_log", warehouse.log.read(), tables)
    assert_matches_reference_query("stream_verdict_windows", windows.result(), tables)
    assert_matches_reference_query("stream_terminal_bursts", bursts.result(), tables)
    row_ids = [
        row_id for (row_id,) in collect_sorted_rows(ledger.read().select("row_id"))
    ]
    assert (
        len(set(row_ids))
        == len(row_ids)
        == tables.ledger.count() + tables.messages.count()
    )
    assert all(re.fullmatch("[0-9a-f]{32}", row_id) for row_id in row_ids)
    origins = tables.ledger.selectExpr("'history'", "row_id")
    origins = origins.union(tables.messages.selectExpr("'stream'", "string(seq)"))
    assert_rows_equal(
        ledger.with_origin().select("origin", "source_id"), collect_sorted_rows(origins)
    )


def test_state_store_scorer_matches_reference_verdicts_and_evidence(tables, inbox):
    warehouse = tables.scratch_warehouse()
    inbox.deliver_in_parts(
        tables,
        lambda: StateStoreScorer(warehouse, tables.postcodes).drain(inbox.stream()),
    )
    evidence_columns = (
        "last_postcode",
        "last_ts",
        "distance_km",
        "elapsed_s",
        "speed_kmps",
    )
    verdicts = warehouse.ledger.verdicts.read().select(
        "seq", "card_id", *evidence_columns, *OUTCOME_COLUMNS
    )
    assert_matches_reference_query("replay_score", verdicts, tables)


def test_bootstrap_does_not_republish_profiles_on_restart(tables, inbox):
    warehouse = tables.scratch_warehouse()
    inputs = (tables.cards, tables.scores, tables.postcodes)
    inbox.deliver_in_parts(
        tables, lambda: bootstrap_scorer(warehouse, *inputs).drain(inbox.stream())
    )
    verdicts = warehouse.ledger.verdicts.read().select(
        "seq", "card_id", "ucl", "score", *OUTCOME_COLUMNS
    )
    assert_matches_reference_query("build_publish_score", verdicts, tables)


def test_redeliveries_are_deduplicated_across_restarts_and_excluded_from_ledger(
    tables, inbox
):
    warehouse = tables.scratch_warehouse()
    scorer = inbox.deliver_in_parts(
        tables, lambda: DedupScorer(warehouse, tables.postcodes).drain(inbox.stream())
    )
    verdicts = scorer.result()
    assert_matches_reference_query("stream_dedup_score", verdicts, tables)
    assert_rows_equal(
        warehouse.ledger.verdicts.read().select("seq"),
        collect_sorted_rows(verdicts.filter("NOT redelivered").select("seq")),
    )


def test_adaptive_limits_persist_across_restarts(tables, inbox):
    warehouse = tables.scratch_warehouse()
    inbox.deliver_in_parts(
        tables,
        lambda: AdaptiveScorer(warehouse, tables.postcodes).drain(inbox.stream()),
    )
    verdicts = warehouse.ledger.verdicts.read().selectExpr(
        "seq",
        "card_id",
        "if(reason IS NULL, ucl, NULL) AS ucl",
        "over_ucl",
        "status",
        "reason",
    )
    assert_matches_reference_query("stream_adaptive_ucl", verdicts, tables)


def test_score_imports_apply_by_import_time_regardless_of_batch(
    spark, tables, inbox, tmp_path
):
    warehouse = tables.scratch_warehouse()
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    pending_changes = pq.read_table(tables.path("member_score_changes")).to_pylist()

    def run():
        now = max(pq.read_table(inbox.folder)["received_at"].to_pylist())
        if due_rows := [
            tuple(change.values())
            for change in pending_changes
            if change["imported_at"] <= now
        ]:
            imports.deliver(due_rows)
        pending_changes[:] = [
            change for change in pending_changes if change["imported_at"] > now
        ]
        RefreshingScorer(
            warehouse, tables.postcodes, tables.cards, imports.stream()
        ).drain(inbox.stream())

    inbox.deliver_in_parts(tables, run)
    verdicts = warehouse.ledger.verdicts.read().select(
        "seq", "card_id", "score", *OUTCOME_COLUMNS
    )
    assert_matches_reference_query("stream_score_refresh", verdicts, tables)


@pytest.mark.parametrize(
    ("scorer", "name", "columns"),
    [
        (RefreshingScorer, "stream_score_refresh", ["score"]),
        (ContinuousScorer, "continuous_operation", ["ucl", "score"]),
    ],
)
def test_scoring_waits_for_imports_read_one_file_per_batch(
    spark, tables, inbox, tmp_path, scorer, name, columns
):
    warehouse = tables.scratch_warehouse()
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    changes = read_table_rows(tables, "member_score_changes")
    imports.deliver(changes[:50])
    imports.deliver(changes[50:])
    inputs = (tables.postcodes, tables.cards, imports.stream(files_per_batch=1))
    inbox.deliver_in_parts(
        tables, lambda: scorer(warehouse, *inputs).drain(inbox.stream())
    )
    assert_matches_reference_query(
        name,
        warehouse.ledger.verdicts.read().select(
            "seq", "card_id", *columns, *OUTCOME_COLUMNS
        ),
        tables,
    )


def test_scoring_waits_for_overdue_import_until_timeout(
    spark, one_card, inbox, tmp_path
):
    def score_message(seq: int, wait_s: float) -> None:
        inbox.deliver([(seq, START + timedelta(hours=5 * seq), payload(60 * seq))])
        RefreshingScorer(
            one_card, create_postcode_dim(spark), cards, imports.stream(), wait_s=wait_s
        ).drain(inbox.stream())

    cards = create_df(spark, schemas.CARD_MEMBER, [(1, 7, None, None, None, None)])
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    with mock.patch("tillwatch.streaming.score_imports.time", wraps=time) as mock_time:
        mock_time.sleep.side_effect = lambda _: imports.deliver(
            [(1, 7, 100, START, START + timedelta(hours=4))]
        )
        score_message(1, wait_s=60)
    score_message(2, wait_s=0.1)
    assert_rows_equal(
        one_card.ledger.verdicts.read().select("seq", "score"), [(1, 100), (2, 100)]
    )


def test_continuous_scorer_updates_lookup_limits_scores_and_positions(
    spark, one_card, inbox, tmp_path
):
    cards = create_df(spark, schemas.CARD_MEMBER, [(1, 7, None, None, None, None)])
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    imports.deliver([(1, 7, 650, START, START + timedelta(hours=4))])
    for seq, (second, amount) in enumerate(
        [(60, 10.0), (120, 30.0), (DAY, 51.0), (DAY + 60, 50.0)], 1
    ):
        inbox.deliver(
            [(seq, START + timedelta(seconds=second), payload(second, amount=amount))]
        )
        ContinuousScorer(
            one_card, create_postcode_dim(spark), cards, imports.stream()
        ).drain(inbox.stream())
    assert_rows_equal(
        one_card.ledger.verdicts.read().select("seq", "ucl", "score", "status"),
        [
            (1, 100.0, 700, "GENUINE"),
            (2, 100.0, 700, "GENUINE"),
            (3, 50.0, 650, "FRAUD"),
            (4, 50.0, 650, "GENUINE"),
        ],
    )
    assert_rows_equal(
        one_card.lookup.read().select("ucl", "score", "last_seq"), [(50.0, 650, 4)]
    )


def test_verdict_accuracy_handles_early_and_revised_outcomes(
    spark, tables, inbox, tmp_path
):
    warehouse = tables.scratch_warehouse()
    outcomes = FileStreamSource(spark, tmp_path / "reports", "message_outcomes")

    def run():
        job = VerdictAccuracy(warehouse.job("accuracy"))
        if job.days.version() and not warehouse.ledger.verdicts.version():
            inbox.deliver(read_table_rows(tables, "pos_messages"))
        Scorer(warehouse, tables.postcodes).drain(inbox.stream())
        return job.drain(
            job.merge(warehouse.ledger.verdicts.stream(), outcomes.stream())
        )

    assert_matches_reference_query(
        "stream_verdict_accuracy",
        outcomes.deliver_in_parts(tables, run).result(),
        tables,
    )


def test_late_score_imports_do_not_overwrite_newer_scores(spark, tables, tmp_path):
    warehouse = tables.scratch_warehouse()
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    job = imports.deliver_in_parts(
        tables,
        lambda: ScoreRefresh(warehouse, tables.cards, tables.scores).drain(
            imports.stream()
        ),
    )
    lookup = warehouse.lookup.read().select(
        *schemas.parse_fields(schemas.LOOKUP), "score_modified_at"
    )
    assert_matches_reference_query("lookup_score_refresh", lookup, tables)
    merged_scores_sql = """
        WITH newest AS (
            SELECT member_id, arg_max(score, (modified_at, import_seq)) AS score FROM member_score_changes
            WHERE member_id IS NOT NULL AND score IS NOT NULL GROUP BY member_id)
        FROM newest UNION ALL FROM member_score ANTI JOIN newest USING (member_id)"""
    assert_matches_sql(
        job.member_scores.read().select("member_id", "score"),
        merged_scores_sql,
        tables.data_dir,
    )


def test_profile_updater_handles_out_of_order_ledger_rows(
    spark, tables, tmp_path, job_folder
):
    ledger_source = FileStreamSource(spark, tmp_path / "ledger", "card_transactions")
    job = ledger_source.deliver_in_parts(
        tables,
        lambda: ProfileUpdater(job_folder, tables.cards, tables.scores).drain(
            ledger_source.stream()
        ),
    )
    assert_matches_reference_query("stream_profile_update", job.result(), tables)


def test_scorer_uses_updated_limits_and_new_cards(
    spark, one_card, inbox, tmp_path, job_folder
):
    cards = create_df(
        spark,
        schemas.CARD_MEMBER,
        [(card, 7, None, None, None, None) for card in (1, 2)],
    )
    ledger_source = FileStreamSource(spark, tmp_path / "ledger", "card_transactions")
    ledger_source.deliver(
        [make_ledger_row("a", -60, 20.0), make_ledger_row("b", 0, 80.0, card_id=2)]
    )
    scores = create_df(spark, schemas.MEMBER_SCORE, [(7, 300)])
    run_with_injected_failures(
        lambda: ProfileUpdater(job_folder, cards, scores, lookup=one_card.lookup).drain(
            ledger_source.stream()
        )
    )
    inbox.deliver(make_message_rows([payload(60), payload(60, card_id=2)]))
    Scorer(one_card, create_postcode_dim(spark)).drain(inbox.stream())
    verdicts = one_card.ledger.verdicts.read().select(
        "ucl", "score", "elapsed_s", "status"
    )
    assert_rows_equal(verdicts, [(20.0, 700, 60, "FRAUD"), (80.0, 300, 60, "GENUINE")])


@pytest.mark.parametrize("kind", ["dedup", "bursts", "probes", "sessions"])
def test_late_message_scans_only_matching_buckets(
    spark, one_card, inbox, job_folder, monkeypatch, kind
):
    def run():
        if kind == "dedup":
            return (
                DedupScorer(one_card, create_postcode_dim(spark))
                .drain(inbox.stream())
                .deliveries
            )
        if kind == "bursts":
            Scorer(one_card, create_postcode_dim(spark)).drain(inbox.stream())
            return (
                TerminalBurstDetector(job_folder)
                .drain(one_card.ledger.verdicts.stream())
                .tallies
            )
        if kind == "probes":
            return ProbeThenSpend(job_folder).drain(inbox.stream()).charges
        return CardSessions(job_folder).drain(inbox.stream()).sessions

    def make_purchase_payload(day: int) -> str:
        return payload(
            day * DAY, amount=100.0, card_id=day if kind == "sessions" else 1
        )

    inbox.deliver(
        make_message_rows([make_purchase_payload(day) for day in range(1, 1001)])
    )
    state_table = run()
    with monkeypatch.context() as patch:
        patch.setattr(
            "tillwatch.storage.tables.BUCKET_BYTES", state_table.folder.size() // 31
        )
        state_table.compact()
    inbox.deliver(make_message_rows([make_purchase_payload(500)], first_seq=2000))
    scans, original_load = [], AppendTable._load

    def load_and_record_scan(table, *args):
        scans.append((table.folder.path, original_load(table, *args)))
        return scans[-1][1]

    with mock.patch.object(AppendTable, "_load", load_and_record_scan):
        run()
    assert (
        0
        < sum(df.count() for path, df in scans if path == state_table.folder.path)
        < 150
    )


@pytest.mark.parametrize(
    ("monitor", "name"),
    [
        (FeedHealth, "stream_feed_health"),
        (CardSessions, "stream_card_sessions"),
        (ProbeThenSpend, "stream_probe_then_spend"),
    ],
)
def test_feed_monitors_handle_out_of_order_messages(
    tables, inbox, job_folder, monitor, name
):
    job = inbox.deliver_in_parts(
        tables, lambda: monitor(job_folder).drain(inbox.stream()), in_order=False
    )
    assert_matches_reference_query(name, job.result(), tables)


def test_late_message_merges_two_sessions(inbox, job_folder):
    inbox.deliver(
        make_message_rows(
            [payload(0, pos_id=1), payload(3600, pos_id=1), payload(5401)]
        )
    )
    assert CardSessions(job_folder).drain(inbox.stream()).result().count() == 3
    inbox.deliver(
        make_message_rows([payload(1800, pos_id=2, amount=-5.0)], first_seq=4)
    )
    sessions = CardSessions(job_folder).drain(inbox.stream()).result()
    assert_rows_equal(
        sessions.select("messages", "terminals", "spend"), [(3, 2, 100.0), (1, 1, 50.0)]
    )


def test_heavy_hitters_stay_within_error_bounds_with_small_sketch(inbox, job_folder):
    sketch_size, min_share = 10, 0.2
    batches = [
        [1] * 3 + [*range(100, 130)] * 4,
        [1] * 60 + [2] * 40 + [*range(200, 240)],
        [1] * 25 + [*range(100, 150)],
    ]
    for batch_index, cards in enumerate(batches):
        inbox.deliver(
            make_message_rows(
                [payload(0, card_id=card) for card in cards] + [None],
                first_seq=1000 * batch_index,
            )
        )
        job = run_with_injected_failures(
            lambda: HeavyHitters(job_folder, sketch_size).drain(inbox.stream())
        )
    exact_counts = Counter(card for cards in batches for card in cards)
    total_messages = exact_counts.total()
    heavy_hitters = job.result(min_share).filter("key_type = 'card'").collect()
    assert [
        card
        for card, count in exact_counts.items()
        if count >= min_share * total_messages
    ] == [1]
    assert 1 in {row.key_id for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.total_messages == total_messages
        assert (
            (min_share - 1 / sketch_size) * total_messages
            <= row.est_messages
            <= exact_counts[row.key_id]
        )
        assert (
            exact_counts[row.key_id] - row.est_messages <= total_messages / sketch_size
        )
    assert all(
        len(row.counters) < sketch_size for row in job.summaries.read().collect()
    )


@pytest.mark.parametrize("scorer", [Scorer, StateStoreScorer])
def test_running_scorer_uses_updated_scores_profiles_and_limits(
    spark, one_card, inbox, tmp_path, scorer
):
    cards = create_df(spark, schemas.CARD_MEMBER, [(1, 7, None, None, None, None)])
    imports = FileStreamSource(spark, tmp_path / "imports", "member_score_changes")
    query = scorer(one_card, create_postcode_dim(spark)).start(inbox.stream())
    try:
        inbox.deliver(make_message_rows([payload(60)], first_seq=1))
        query.processAllAvailable()

        imports.deliver([(1, 7, 100, START, START + timedelta(hours=4))])
        ScoreRefresh(
            one_card, cards, create_df(spark, schemas.MEMBER_SCORE, [(7, 700)])
        ).drain(imports.stream())
        query.processAllAvailable()
        inbox.deliver(make_message_rows([payload(120)], first_seq=2))
        query.processAllAvailable()

        one_card.lookup.publish(
            normalize_lookup(
                create_df(
                    spark, schemas.LOOKUP, [(1, 900.0, HOME, format_timestamp(10), 650)]
                )
            )
        )
        query.processAllAvailable()
        inbox.deliver(make_message_rows([payload(30, amount=500.0)], first_seq=3))
        query.processAllAvailable()

        one_card.lookup.set_limits(
            create_df(spark, "card_id BIGINT, ucl DOUBLE", [(1, 5.0)]), "lowered"
        )
        query.processAllAvailable()
        inbox.deliver(make_message_rows([payload(90)], first_seq=4))
        query.processAllAvailable()
    finally:
        query.stop()
    verdicts = one_card.ledger.verdicts.read().select("seq", "score", "status")
    assert_rows_equal(
        verdicts,
        [
            (1, 700, "GENUINE"),
            (2, 100, "FRAUD"),
            (3, 650, "GENUINE"),
            (4, 650, "FRAUD"),
        ],
    )


def test_scorer_compacts_tables_without_affecting_downstream_monitors(
    spark, one_card, inbox, monkeypatch
):
    monkeypatch.setattr("tillwatch.storage.tables.WRITES_BEFORE_COMPACTION", 2)
    verdicts = one_card.ledger.verdicts
    windows = VerdictWindows(one_card.job("windows"), create_postcode_dim(spark))
    for seq in range(1, 6):
        inbox.deliver(make_message_rows([payload(60 * seq)], first_seq=seq))
        Scorer(one_card, create_postcode_dim(spark)).drain(inbox.stream())
        if seq in (1, 5):
            windows.drain(verdicts.stream())
    assert [
        len(table.live_parts())
        for table in (verdicts, one_card.log.lines, one_card.lookup.positions)
    ] == [2, 2, 2]
    assert_rows_equal(
        verdicts.read().select("seq", "last_seq"),
        [(seq, seq - 1 or None) for seq in range(1, 6)],
    )
    assert_rows_equal(
        one_card.log.read().select("seq"), [(seq,) for seq in range(1, 6)]
    )
    assert_rows_equal(windows.result().select("genuine"), [(5,)])


def test_job_fails_to_restart_when_checkpoint_is_missing(
    spark, one_card, inbox, job_folder
):
    one_card.ledger.record(create_df(spark, schemas.VERDICT, []), "scorer", "scorer-0")
    monitor = FeedHealth(job_folder)
    monitor.table.upsert(monitor.result(), monitor.label(0))
    for job in (Scorer(one_card, create_postcode_dim(spark)), monitor):
        with pytest.raises(RuntimeError, match="checkpoint is missing"):
            job.drain(inbox.stream())


def test_decision_log_prevents_log_injection(spark, one_card, inbox):
    # Simulate a log injection attack: line breaks and a fake verdict embedded in the timestamp field.
    malicious_timestamp = "x\r\n2\t1,1.0,7,9,10001,%0A --> GENUINE"
    inbox.deliver(
        make_message_rows([payload(0, transaction_dt=malicious_timestamp), "{oops"])
    )
    Scorer(one_card, create_postcode_dim(spark)).drain(inbox.stream())
    assert one_card.log.lines.read().count() == 2
    assert_rows_equal(
        one_card.log.read(),
        [
            (1, f"1,50.0,7,9,10001,{malicious_timestamp} --> UNSCORED"),
            (2, "null,null,null,null,null,null --> UNSCORED"),
        ],
    )
