"""Streaming scorer: score each terminal message, record the verdict and update the card's last trusted location."""

from functools import partial

from pyspark.sql import DataFrame

from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.profiles import card_profile
from tillwatch.operators.scoring import score_in_order
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.rules import COMPUTED_LIMIT_RULES, STANDARD_RULES, Rules
from tillwatch.session import cached, run_concurrently
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.job import StreamingJob


class Scorer(StreamingJob):
    """Scores a stream of messages against a warehouse's lookup. Each card's messages must arrive in `seq` order.

    The stored lookup is the scorer's only state. Each micro-batch reads only the buckets for its cards, so its cost
    does not grow with the total number of cards. Newly published profiles and refreshed scores apply immediately,
    other jobs can read the card locations, and a high-volume card (hot key) is split across tasks as in a batch replay.

    Verdicts are written to the ledger first, and all other outputs are derived from the stored verdicts. A retried
    batch is therefore never scored against its own location updates.
    """

    interval = "1 second"

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        rules: Rules = STANDARD_RULES,
        name: str = "scorer",
    ):
        super().__init__(warehouse.job(name))
        self.tables += [
            warehouse.ledger.verdicts,
            warehouse.log.lines,
            *warehouse.lookup.tables,
        ]
        self.warehouse = warehouse
        self.postcodes = postcodes
        self.rules = rules
        self.follow_ups = [warehouse.lookup.move_positions, warehouse.log.write]

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(
            parse_transactions(repartition_for_parallelism(batch))
        ) as transactions:
            self.record(transactions, label)

    def record(self, transactions: DataFrame, label: str) -> DataFrame:
        """Score one batch of parsed messages and `store` the verdicts."""
        return self.store(
            self.judge(transactions, transactions.select("card_id").distinct()), label
        )

    def store(self, verdicts: DataFrame, label: str) -> DataFrame:
        """Append verdicts to the ledger, run the downstream writes and return the stored verdicts."""
        stored_verdicts = self.warehouse.ledger.record(
            verdicts, self.folder.name, label
        )
        run_concurrently(
            self.spark,
            *(partial(write_fn, stored_verdicts, label) for write_fn in self.follow_ups)
        )
        return stored_verdicts

    def judge(self, transactions: DataFrame, cards: DataFrame) -> DataFrame:
        """Score `transactions` and return the verdicts. `cards` holds their distinct card IDs."""
        return score_in_order(
            transactions, self.warehouse.lookup.read(cards), self.postcodes, self.rules
        )


def bootstrap_scorer(
    warehouse: Warehouse,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rules: Rules = COMPUTED_LIMIT_RULES,
    name: str = "scorer",
) -> Scorer:
    """Build profiles from the warehouse's ledger, publish them and return a scorer that uses them.

    The build is skipped if the scorer already has a checkpoint, so a restart preserves the updated card locations.
    """
    scorer = Scorer(warehouse, postcodes, rules, name)
    if not scorer.checkpoint.exists():
        warehouse.lookup.publish(
            card_profile(
                warehouse.ledger.read(), cards, warehouse.current_scores(scores), rules
            )
        )
    return scorer
