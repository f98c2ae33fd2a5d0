"""Update card profiles incrementally as ledger rows arrive, avoiding full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, isnotnull, lit, struct

from tillwatch import schemas
from tillwatch.functions.verdicts import is_genuine
from tillwatch.operators.profiles import (
    PROFILE_COLUMNS,
    last_n_genuine,
    compute_ucl_and_location,
    get_min_card_scores,
)
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.storage.folders import Folder
from tillwatch.storage.lookup import Lookup
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.job import StreamingJob

_RECENT_FIELDS = {
    "row_id": "STRING",
    "amount": "DOUBLE",
    "postcode": "INT",
    "transaction_dt": "STRING",
    "status": "STRING",
}
_RECENT_ARRAY_TYPE = f"ARRAY<STRUCT<{','.join(f'{name}:{sql_type}' for name, sql_type in _RECENT_FIELDS.items())}>>"
_CARD_STATE_SCHEMA = f"{schemas.LOOKUP}, txn_ts TIMESTAMP, has_score_row BOOLEAN, genuine_rows BIGINT, recent {_RECENT_ARRAY_TYPE}"


class ProfileUpdater(StreamingJob):
    """Upserts the profile of each card that appears in a stream of ledger rows.

    Each profile is stored with the recent rows it was computed from. New rows are ranked together with those, so
    the result matches a full rebuild regardless of arrival order.

    If `lookup` is provided, each batch also updates its limits and inserts any missing cards, so a running scorer
    picks them up. The locations and scores of existing cards are maintained by other jobs.
    """

    def __init__(
        self,
        folder: Folder,
        cards: DataFrame,
        scores: DataFrame,
        rules: Rules = STANDARD_RULES,
        lookup: Lookup | None = None,
    ):
        super().__init__(folder)
        self.rules, self.lookup = rules, lookup
        self.table = self.keep(
            KeyedTable(folder / "profiles", _CARD_STATE_SCHEMA, ["card_id"])
        )
        self.card_scores = self.keep(
            KeyedTable(folder / "card_scores", "card_id BIGINT, score INT", ["card_id"])
        )
        # Read the member tables once at startup, so each batch only has to look up its own cards.
        changed_scores = get_min_card_scores(cards, scores).subtract(
            self.card_scores.read()
        )
        if self.card_scores.version() == 0 or not changed_scores.isEmpty():
            self.card_scores.upsert(changed_scores)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_genuine() & isnotnull("card_id")).select(
            "card_id", *_RECENT_FIELDS
        )

    def process(self, batch: DataFrame, label: str) -> None:
        batch_counts = batch.groupBy("card_id").agg(count("*").alias("genuine_rows"))
        card_ids = batch_counts.select("card_id")
        existing = self.table.read(card_ids)
        counts = batch_counts.union(existing.select(*batch_counts.columns)).groupBy(
            "card_id"
        )
        counts = counts.agg(F.sum("genuine_rows").alias("genuine_rows"))
        recent = last_n_genuine(
            batch.union(existing.select("card_id", inline("recent"))),
            self.rules.history_size,
        )
        updated = compute_ucl_and_location(
            recent,
            self.rules.sigmas,
            collect_list(struct(*_RECENT_FIELDS)).alias("recent"),
        )
        scores = self.card_scores.read(card_ids).withColumn("has_score_row", lit(True))
        self.table.upsert(
            updated.join(counts, "card_id").join(scores, "card_id", "left"), label
        )
        if self.lookup is not None:
            profiles = self.table.batch(label)
            unpublished = profiles.filter("has_score_row").join(
                self.lookup.profiles.read(card_ids), "card_id", "left_anti"
            )
            if not unpublished.isEmpty():
                self.lookup.publish(unpublished, label)
            self.lookup.set_limits(profiles, label)

    def result(self) -> DataFrame:
        """Return the current profiles with each card's `genuine_rows` count."""
        return (
            self.table.read()
            .filter("has_score_row")
            .select(*PROFILE_COLUMNS, "genuine_rows")
        )
