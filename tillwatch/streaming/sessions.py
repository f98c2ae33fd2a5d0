"""Sessionize the transaction stream by card."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    unix_seconds,
    when,
)

from tillwatch.functions.numbers import positive_or_null, total
from tillwatch.functions.times import period_start
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.session import cached
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable, KeyedTable
from tillwatch.streaming.job import StreamingJob

_SESSION_SCHEMA = (
    "card_id BIGINT, start_s BIGINT, end_s BIGINT, messages BIGINT, spend DOUBLE"
)
_VISIT_SCHEMA = f"{_SESSION_SCHEMA}, cell BIGINT, pos_id BIGINT"


class CardSessions(StreamingJob):
    """Maintains one row per session: a run of a card's messages with no event-time gap longer than `gap_s`.

    Event time is divided into buckets of `gap_s` seconds (the `cell` column). A card's messages in one bucket always
    share a session, so they are pre-aggregated and the window functions see one row per bucket, even for a hot key.
    A late message may extend a stored session or merge two; a superseded session remains as a tombstone with zero
    messages. Distinct terminals are counted at read time, so a batch never rescans a long-running session.
    """

    def __init__(self, folder: Folder, gap_s: int = 1800):
        super().__init__(folder)
        self.gap_s = gap_s
        self.visits = self.keep(AppendTable(folder / "visits", _VISIT_SCHEMA))
        self.sessions = self.keep(
            KeyedTable(
                folder / "sessions",
                _SESSION_SCHEMA,
                ["card_id", "start_s"],
                find_by=["card_id"],
            )
        )

    def process(self, batch: DataFrame, label: str) -> None:
        new_visits = self.visits.append(
            self._visits(parse_transactions(repartition_for_parallelism(batch))), label
        )
        time_buckets = new_visits.groupBy("card_id", "cell").agg(*_merge_session_aggs())
        stored_sessions = self.sessions.read(
            new_visits.select("card_id").distinct()
        ).filter("messages > 0")
        with cached(
            self._with_session_start(time_buckets, stored_sessions)
        ) as intervals:
            merged = intervals.groupBy("card_id", "session_s").agg(
                *_merge_session_aggs(), count("cell").alias("new_cells")
            )
            updated = merged.filter("new_cells > 0")
            tombstones = intervals.filter(
                "cell IS NULL AND start_s != session_s"
            ).withColumn("messages", lit(0))
            self.sessions.upsert(
                updated.unionByName(tombstones, allowMissingColumns=True), label
            )

    def result(self) -> DataFrame:
        """Return all sessions, including those still open."""
        bound_exprs = (
            "timestamp_seconds(start_s) AS session_start",
            "timestamp_seconds(end_s) AS session_end",
        )
        sessions = self._with_terminals(self.sessions.read().filter("messages > 0"))
        return sessions.selectExpr(
            "card_id", *bound_exprs, "messages", "terminals", "spend"
        )

    def _visits(self, transactions: DataFrame) -> DataFrame:
        """Aggregate transactions by card, time bucket and terminal."""
        events = transactions.dropna(subset=["card_id", "txn_ts"]).withColumns(
            {
                "cell": period_start("unix_seconds(txn_ts)", self.gap_s),
                "start_s": unix_seconds("txn_ts"),
                "end_s": unix_seconds("txn_ts"),
                "messages": lit(1),
                "spend": positive_or_null("amount"),
            }
        )
        return events.groupBy("card_id", "cell", "pos_id").agg(*_merge_session_aggs())

    def _with_session_start(
        self, time_buckets: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Union new time buckets with stored sessions and add the start time of each row's merged session."""
        card_window = Window.partitionBy("card_id").orderBy("start_s", "cell")
        prev_max_end = F.max("end_s").over(
            card_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_session_start = when(
            col("start_s") - prev_max_end <= self.gap_s, None
        ).otherwise(col("start_s"))
        intervals = time_buckets.unionByName(
            stored_sessions, allowMissingColumns=True
        ).withColumn("session_s", new_session_start)
        return intervals.withColumn("session_s", F.max("session_s").over(card_window))

    def _with_terminals(self, sessions: DataFrame) -> DataFrame:
        """Count each session's distinct terminals from the visits in its time buckets."""
        bucket_starts = sequence(
            period_start("start_s", self.gap_s), "end_s", lit(self.gap_s)
        )
        time_buckets = sessions.withColumn("cell", explode(bucket_starts))
        visits = self.visits.read().select("card_id", "cell", "pos_id")
        visits_by_session = time_buckets.join(visits, ["card_id", "cell"]).groupBy(
            *sessions.columns
        )
        return visits_by_session.agg(count_distinct("pos_id").alias("terminals"))


def _merge_session_aggs() -> list[Column]:
    return [
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("messages").alias("messages"),
        total("spend").alias("spend"),
    ]
