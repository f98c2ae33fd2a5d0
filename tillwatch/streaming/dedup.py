"""Deduplicate redelivered messages so that each transaction is scored only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.shaping import skew_join, repartition_for_parallelism
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.schemas import parse_fields
from tillwatch.session import cached
from tillwatch.storage.tables import AppendTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.scorer import Scorer

_RESPONSE_SCHEMA = "seq BIGINT, first_seq BIGINT, redelivered BOOLEAN, card_id BIGINT, status STRING, reason STRING"
_CONTENT_SCHEMA = (
    "member_id BIGINT, amount DOUBLE, pos_id BIGINT, postcode INT, txn_ts TIMESTAMP"
)


class DedupScorer(Scorer):
    """A scorer that returns the original verdict for a redelivered message, which the base scorer would decline.

    Only first deliveries are scored and written to the ledger. Every delivery is stored by card and transaction
    time, and each micro-batch looks up only its own keys, so deduplication works across restarts with no time limit.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        rules: Rules = STANDARD_RULES,
        name: str = "scorer",
    ):
        super().__init__(warehouse, postcodes, rules, name)
        deliveries = AppendTable(
            self.folder / "deliveries",
            f"{_RESPONSE_SCHEMA}, {_CONTENT_SCHEMA}",
            find_by=["card_id", "txn_ts"],
        )
        self.deliveries = self.keep(deliveries)

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(
            parse_transactions(repartition_for_parallelism(batch))
        ) as transactions:
            deliveries_df = _with_dedup_key(transactions)
            lookup_keys_df = (
                transactions.select(*self.deliveries.find_by).dropna().distinct()
            )
            existing_df = _with_dedup_key(
                self.deliveries.read(lookup_keys_df, without=label).filter(
                    "NOT redelivered"
                )
            )
            with cached(
                _get_first_deliveries(deliveries_df)
                .join(existing_df, "identity", "left_anti")
                .drop("identity")
            ) as new_df:
                scored_df = existing_df.unionByName(
                    _with_dedup_key(self.record(new_df, label)),
                    allowMissingColumns=True,
                )
            verdicts_df = scored_df.selectExpr(
                "identity", "seq AS first_seq", "status", "reason"
            )
            responses_df = skew_join(deliveries_df, verdicts_df, "identity")
            self.deliveries.write(
                responses_df.withColumn("redelivered", expr("seq != first_seq")), label
            )

    def result(self) -> DataFrame:
        """Return the response to each message, with the `first_seq` under which its transaction was scored."""
        return self.deliveries.read().select(*parse_fields(_RESPONSE_SCHEMA))


def _with_dedup_key(messages_df: DataFrame) -> DataFrame:
    """Add the deduplication key `identity`. Messages with a null card or timestamp are never deduplicated."""
    fallback_key = expr(
        "if(card_id IS NULL OR txn_ts IS NULL, seq, NULL) AS unmatchable"
    )
    return messages_df.withColumn(
        "identity", struct("card_id", *parse_fields(_CONTENT_SCHEMA), fallback_key)
    )


def _get_first_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return first_per_group(deliveries_df, ["identity"], ["seq"])
