"""Score messages against a rolling per-card spending limit, without waiting for a profile rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    isnotnull,
    sort_array,
    struct,
)

from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.verdicts import is_genuine
from tillwatch.operators.profiles import last_n_genuine
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.scoring import score_in_order
from tillwatch.rules import COMPUTED_LIMIT_RULES, Rules
from tillwatch.storage.tables import KeyedTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.scorer import Scorer

_AMOUNTS_SCHEMA = "card_id BIGINT, amounts ARRAY<DOUBLE>"


class AdaptiveScorer(Scorer):
    """A scorer that recomputes a card's limit after each of its genuine verdicts.

    Stores each card's last `history_size` genuine amounts, initialized from the ledger on the first run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        rules: Rules = COMPUTED_LIMIT_RULES,
        name: str = "scorer",
    ):
        super().__init__(warehouse, postcodes, rules, name)
        self.amounts = self.keep(
            KeyedTable(self.folder / "amounts", _AMOUNTS_SCHEMA, ["card_id"])
        )
        self.follow_ups.append(self._remember_amounts)
        if self.amounts.version() == 0:
            self.amounts.upsert(
                _collect_amounts_oldest_first(
                    last_n_genuine(warehouse.ledger.read(), rules.history_size)
                ),
                "opening",
            )

    def judge(self, transactions: DataFrame, cards: DataFrame) -> DataFrame:
        lookup_df = self.warehouse.lookup.read(cards)
        amounts_df = self.amounts.read(cards)
        return score_in_order(
            transactions,
            lookup_df,
            self.postcodes,
            self.rules,
            recent_amounts=amounts_df,
        )

    def _remember_amounts(self, verdicts_df: DataFrame, label: str) -> None:
        history_size = self.rules.history_size
        genuine_df = verdicts_df.filter(is_genuine())
        new_amounts_df = _collect_amounts_oldest_first(
            top_per_group(
                genuine_df, ["card_id"], [desc("seq")], history_size, "recency"
            )
        )
        existing_df = self.amounts.read(
            new_amounts_df.select("card_id")
        ).withColumnRenamed("amounts", "older")
        merged_df = new_amounts_df.join(existing_df, "card_id", "left").selectExpr(
            "card_id", "concat(coalesce(older, array()), amounts) AS amounts"
        )
        latest_amounts = expr(
            f"slice(amounts, -least(size(amounts), {history_size}), {history_size})"
        )
        self.amounts.upsert(merged_df.withColumn("amounts", latest_amounts), label)


def _collect_amounts_oldest_first(recent_df: DataFrame) -> DataFrame:
    """Collect each card's finite `amounts`, oldest first. Expects a few rows per card, ranked by `recency`."""
    valid_df = recent_df.filter(isnotnull(finite_or_null("amount")))
    oldest_first = sort_array(collect_list(struct("recency", "amount")), asc=False)
    return valid_df.groupBy("card_id").agg(oldest_first["amount"].alias("amounts"))
