"""Alert on terminals with a burst of declined transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    timestamp_seconds,
    when,
)

from tillwatch.functions.times import period_start
from tillwatch.functions.verdicts import has_verdict, is_fraud
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable, KeyedTable
from tillwatch.streaming.job import StreamingJob

_COUNTS_SCHEMA = "pos_id BIGINT, step_s BIGINT, declined_card BIGINT, messages BIGINT, declines BIGINT"
_ALERT_SCHEMA = "pos_id BIGINT, window_start TIMESTAMP, messages BIGINT, declines BIGINT, declined_cards BIGINT"


class TerminalBurstDetector(StreamingJob):
    """Maintains one alert per terminal and sliding event-time window with at least `min_declines` FRAUD verdicts.

    Verdicts are pre-aggregated by terminal, slide interval and declined card, and the windows affected by a
    micro-batch are recomputed from those counts. Late verdicts therefore update their alerts, and the distinct
    cards of a high-volume terminal are counted with a shuffle instead of being collected into a single set.
    """

    def __init__(
        self,
        folder: Folder,
        window_s: int = 600,
        slide_s: int = 300,
        min_declines: int = 3,
    ):
        if window_s % slide_s:
            raise ValueError("the window must be a whole number of slide steps")
        super().__init__(folder)
        self.window_s = window_s
        self.slide_s = slide_s
        self.min_declines = min_declines
        self.tallies = self.keep(
            AppendTable(
                folder / "tallies", _COUNTS_SCHEMA, find_by=["pos_id", "step_s"]
            )
        )
        self.alerts = self.keep(
            KeyedTable(folder / "alerts", _ALERT_SCHEMA, ["pos_id", "window_start"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_verdict() & isnotnull("pos_id")).select(
            "pos_id",
            period_start("unix_seconds(txn_ts)", self.slide_s).alias("step_s"),
            when(is_fraud(), col("card_id")).alias("declined_card"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        batch_counts_df = batch.groupBy(*batch.columns).agg(
            count("*").alias("messages"), count("declined_card").alias("declines")
        )
        new_counts_df = self.tallies.append(batch_counts_df, label)
        overlap_s = self.window_s - self.slide_s
        overlapping_steps = expr(
            f"explode(sequence(step_s - {overlap_s}, step_s + {overlap_s}, {self.slide_s})) AS step_s"
        )
        existing_df = self.tallies.read(
            new_counts_df.select("pos_id", overlapping_steps).distinct(), without=label
        )
        key_cols = self.alerts.key
        affected_df = self._per_window(new_counts_df)
        counts_df = affected_df.unionByName(
            self._per_window(existing_df).join(
                affected_df.select(*key_cols).distinct(), key_cols, "left_semi"
            )
        )
        windows_df = counts_df.groupBy(*key_cols).agg(
            F.sum("messages").alias("messages"),
            F.sum("declines").alias("declines"),
            count_distinct("declined_card").alias("declined_cards"),
        )
        self.alerts.upsert(
            windows_df.filter(col("declines") >= self.min_declines), label
        )

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()

    def _per_window(self, counts_df: DataFrame) -> DataFrame:
        window_starts = expr(
            f"sequence(step_s - {self.window_s - self.slide_s}, step_s, {self.slide_s})"
        )
        windows_df = counts_df.withColumn("window_start", explode(window_starts))
        return windows_df.withColumn("window_start", timestamp_seconds("window_start"))
