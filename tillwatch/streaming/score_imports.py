"""Apply the four-hourly credit score imports to the stored lookup and the scorer."""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from tillwatch.functions.times import HOUR, period_start
from tillwatch.operators import changes
from tillwatch.operators.scoring import score_in_order
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.session import run_concurrently
from tillwatch.storage.folders import VersionedValue
from tillwatch.storage.tables import AppendTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.job import StreamingJob
from tillwatch.streaming.scorer import Scorer

IMPORT_INTERVAL_S = 4 * HOUR
_CARD_CHANGE_SCHEMA = "card_id BIGINT, score INT, import_seq BIGINT, modified_at TIMESTAMP, imported_at TIMESTAMP"


def apply_score_changes(
    warehouse: Warehouse, score_changes: DataFrame, cards: DataFrame, label: str
) -> None:
    """Idempotently upsert `score_changes` into the warehouse's score table and lookup.

    Only the latest change is kept, so stale or duplicate deliveries have no effect. Limits and locations are unchanged.
    """
    latest_changes = changes.get_latest_changes(
        changes.filter_valid_score_changes(score_changes), ["member_id"]
    )
    target_table = warehouse.member_scores().changes
    updates = changes.get_newer_changes(
        latest_changes,
        target_table.read(among=latest_changes.select("member_id")),
        ["member_id"],
    )
    run_concurrently(
        warehouse.spark,
        partial(target_table.upsert, updates, label),
        partial(
            warehouse.lookup.set_scores,
            changes.expand_changes_to_cards(
                latest_changes, changes.get_card_holders(cards)
            ),
            label,
        ),
    )


class ScoreRefresh(StreamingJob):
    """Applies a stream of score changes. A `Scorer` on the same warehouse picks them up in its next micro-batch.

    `scores` is the full snapshot used to initialize the warehouse's score table, if it has none yet.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        cards: DataFrame,
        scores: DataFrame | None,
        name: str = "score_refresh",
    ):
        super().__init__(warehouse.job(name))
        self.warehouse, self.cards = warehouse, cards
        self.member_scores = warehouse.member_scores()
        self.tables += [self.member_scores.changes, warehouse.lookup.scores]
        if scores is not None:
            self.member_scores.start_from(scores)

    def process(self, batch: DataFrame, label: str) -> None:
        apply_score_changes(self.warehouse, batch, self.cards, label)


class _TimedScoreRefresh(ScoreRefresh):
    """Extends `ScoreRefresh` to store each card's import history and a high-water mark on `imported_at`."""

    def __init__(self, warehouse: Warehouse, cards: DataFrame, name: str):
        super().__init__(warehouse, cards, None, name)
        self.card_changes = self.keep(
            AppendTable(
                self.folder / "card_changes", _CARD_CHANGE_SCHEMA, find_by=["card_id"]
            )
        )
        self.reached = VersionedValue(self.folder / "reached")

    def has_reached(self, epoch_s: int | None) -> bool:
        return epoch_s is None or epoch_s <= self.reached.last(epoch_s - 1)

    def process(self, batch: DataFrame, label: str) -> None:
        latest_changes = changes.get_latest_changes(
            changes.filter_valid_score_changes(batch), ["member_id", "imported_at"]
        )
        card_changes = changes.expand_changes_to_cards(
            latest_changes, changes.get_card_holders(self.cards)
        )
        write_history = partial(self.card_changes.write, card_changes, label)
        run_concurrently(
            self.spark, write_history, partial(super().process, batch, label)
        )
        latest_import_s = batch.agg(F.max(unix_seconds("imported_at"))).first()[0]
        if not self.has_reached(latest_import_s):
            self.reached.add(latest_import_s)


class RefreshingScorer(Scorer):
    """Scores each message using the credit score as of the time the message was received.

    Before each micro-batch is scored, all available `imports` are processed, in as many batches as needed, so every
    delivered import is applied first. Imports are stored with their `imported_at`, so an import that is ahead of
    the message stream (e.g. during a backlog) does not affect messages received before it.

    If an import was due before a message but has not been delivered, the scorer waits up to `wait_s` seconds and
    then treats the import as empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        cards: DataFrame,
        imports: DataFrame,
        rules: Rules = STANDARD_RULES,
        name: str = "scorer",
        wait_s: float = 0,
    ):
        super().__init__(warehouse, postcodes, rules, name)
        self.imports = imports
        self.refresh = _TimedScoreRefresh(warehouse, cards, f"{name}.imports")
        self.wait_s = wait_s
        self.keep(self.refresh.card_changes)

    def process(self, batch: DataFrame, label: str) -> None:
        self.refresh.drain(self.imports)
        if self.wait_s:
            self._await_due_import(batch)
        super().process(batch, label)

    def judge(
        self,
        transactions: DataFrame,
        cards: DataFrame,
        recent_rows: DataFrame | None = None,
    ) -> DataFrame:
        transactions = changes.with_imported_score(
            transactions, self.refresh.card_changes.read(cards)
        )
        lookup = self.warehouse.lookup.read(cards, refreshed_scores=False)
        return score_in_order(
            transactions, lookup, self.postcodes, self.rules, recent_rows=recent_rows
        )

    def _await_due_import(self, messages: DataFrame) -> None:
        import_due_s = messages.agg(
            F.max(period_start("unix_seconds(received_at)", IMPORT_INTERVAL_S))
        ).first()[0]
        deadline = time.monotonic() + self.wait_s
        while not self.refresh.has_reached(import_due_s):
            if time.monotonic() >= deadline:
                self.refresh.reached.add(import_due_s)
            else:
                time.sleep(1)
                self.refresh.drain(self.imports)
