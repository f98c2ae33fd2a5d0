"""Track the most frequent cards, terminals and postcodes in live traffic, using bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, inline

from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.session import cached
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.job import StreamingJob

_SUMMARY_SCHEMA = "key_type STRING, total_messages BIGINT, counters ARRAY<STRUCT<key_id:BIGINT,weight:BIGINT,seen:BIGINT>>"
_UNPIVOT_KEYS_EXPR = "stack(3, 'card', card_id, 'terminal', pos_id, 'postcode', CAST(postcode AS BIGINT)) AS (key_type, key_id)"


class HeavyHitters(StreamingJob):
    """Maintains a Misra-Gries summary of at most `size` counters per key type.

    Each batch is counted exactly and merged into the summary as in Agarwal et al., "Mergeable Summaries" (2012):
    the `size`-th largest weight is subtracted from all counters and non-positive ones are evicted. After n messages
    a key is undercounted by at most n / `size`, regardless of ordering or batching. Each counter also tracks `seen`,
    the message count since it was last inserted, which is a tighter estimate and never overcounts.
    """

    def __init__(self, folder: Folder, size: int = 1000):
        super().__init__(folder)
        self.size = size
        self.summaries = self.keep(
            KeyedTable(folder / "summaries", _SUMMARY_SCHEMA, ["key_type"])
        )

    def process(self, batch: DataFrame, label: str) -> None:
        keys_df = (
            parse_transactions(repartition_for_parallelism(batch))
            .selectExpr(_UNPIVOT_KEYS_EXPR)
            .dropna()
        )
        summaries_df = self.summaries.read()
        with cached(keys_df.groupBy("key_type", "key_id").count()) as counts_df:
            totals_df = summaries_df.select("key_type", "total_messages").union(
                counts_df.select("key_type", "count")
            )
            totals_df = totals_df.groupBy("key_type").agg(
                F.sum("total_messages").alias("total_messages")
            )
            counters_df = summaries_df.select("key_type", inline("counters")).union(
                counts_df.select("*", "count")
            )
            self.summaries.upsert(
                self._reduced(counters_df).join(totals_df, "key_type"), label
            )

    def result(self, min_share: float = 0.005) -> DataFrame:
        """Return all keys with at least `min_share` of the messages, and none below `min_share` - 1 / `size`."""
        counters_df = self.summaries.read().select(
            "key_type", "total_messages", inline("counters")
        )
        heavy_hitters_df = counters_df.filter(
            col("seen") * self.size
            >= col("total_messages") * (min_share * self.size - 1)
        )
        return heavy_hitters_df.selectExpr(
            "key_type", "key_id", "seen AS est_messages", "total_messages"
        )

    def _reduced(self, counters_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("weight", "seen"))
        merged_df = counters_df.groupBy("key_type", "key_id").agg(*sum_exprs)
        top_k_df = top_per_group(
            merged_df, ["key_type"], [desc("weight"), "key_id"], self.size
        )
        decrement = expr(
            f"max(if(rank_no = {self.size}, weight, 0)) OVER (PARTITION BY key_type)"
        )
        positive_counter = expr("if(weight > 0, struct(key_id, weight, seen), NULL)")
        decremented_df = top_k_df.withColumn("weight", col("weight") - decrement)
        return decremented_df.groupBy("key_type").agg(
            collect_list(positive_counter).alias("counters")
        )
