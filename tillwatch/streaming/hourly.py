"""Hourly metrics for the message feed and the scorer's verdicts.

Both jobs use native Spark streaming aggregations. They set no watermark, because late messages must still update
their hourly window. State size grows with the number of hours and geographic states, not with message volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, timestamp_seconds, when

from tillwatch.functions.numbers import total
from tillwatch.functions.times import HOUR, period_start
from tillwatch.functions.verdicts import has_verdict, is_fraud, is_genuine
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.job import StreamingJob, computed_batch

_HOURLY_FEED_SCHEMA = (
    "hour_start TIMESTAMP, messages BIGINT, malformed BIGINT, incomplete BIGINT, late BIGINT, ahead BIGINT, "
    "max_delay_s BIGINT"
)
_HOURLY_VERDICT_SCHEMA = (
    "hour_start TIMESTAMP, state_name STRING, genuine BIGINT, fraud BIGINT, unscored BIGINT, "
    "declined_amount DOUBLE, fraud_rate DOUBLE"
)


class _HourlyMetricsJob(StreamingJob):
    output_mode = "update"

    def __init__(self, folder: Folder, schema: str, key: list[str]):
        super().__init__(folder)
        self.table = self.keep(KeyedTable(folder / "hours", schema, key))

    def process(self, batch: DataFrame, label: str) -> None:
        with computed_batch(batch) as updates_df:
            self.table.upsert(updates_df, label)

    def result(self) -> DataFrame:
        """Return the current metrics, including incomplete hours."""
        return self.table.read()


class FeedHealth(_HourlyMetricsJob):
    """Counts malformed, incomplete, late and future-dated raw messages per hour of arrival."""

    def __init__(self, folder: Folder, tolerance_s: int = 300):
        super().__init__(folder, _HOURLY_FEED_SCHEMA, ["hour_start"])
        self.tolerance_s = tolerance_s

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_s = expr("unix_seconds(received_at) - unix_seconds(txn_ts)")
        has_missing_field = expr(
            "card_id IS NULL OR amount IS NULL OR postcode IS NULL OR txn_ts IS NULL"
        )
        return (
            parse_transactions(stream)
            .groupBy(_hour_start("received_at"))
            .agg(
                count("*").alias("messages"),
                count_if(~col("well_formed")).alias("malformed"),
                count_if(col("well_formed") & has_missing_field).alias("incomplete"),
                count_if(delay_s > self.tolerance_s).alias("late"),
                count_if(delay_s < -self.tolerance_s).alias("ahead"),
                F.max(delay_s).alias("max_delay_s"),
            )
        )


class VerdictWindows(_HourlyMetricsJob):
    """Aggregates verdict counts and declined amounts by geographic state and event-time hour."""

    def __init__(self, folder: Folder, postcodes: DataFrame):
        super().__init__(folder, _HOURLY_VERDICT_SCHEMA, ["hour_start", "state_name"])
        self.postcodes = postcodes

    def prepare(self, stream: DataFrame) -> DataFrame:
        enriched_df = enrich_with_location(
            stream.filter("txn_ts IS NOT NULL"), self.postcodes, ("state_name",)
        )
        hourly_df = enriched_df.groupBy(_hour_start("txn_ts"), "state_name").agg(
            count_if(is_genuine()).alias("genuine"),
            count_if(is_fraud()).alias("fraud"),
            count_if(~has_verdict()).alias("unscored"),
            total(when(is_fraud(), col("amount"))).alias("declined_amount"),
        )
        return hourly_df.withColumn(
            "fraud_rate", expr("try_divide(fraud, fraud + genuine)")
        )


def _hour_start(timestamp_col: str) -> Column:
    return timestamp_seconds(
        period_start(f"unix_seconds({timestamp_col})", HOUR)
    ).alias("hour_start")
