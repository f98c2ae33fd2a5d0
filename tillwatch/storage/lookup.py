"""The card lookup table: each card's spending limit, credit score and last trusted position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tillwatch import schemas
from tillwatch.functions.verdicts import is_genuine
from tillwatch.operators.changes import get_newer_changes
from tillwatch.operators.ranking import first_per_group
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import KeyedTable

_TABLE_SCHEMAS = {
    "profiles": f"{schemas.LOOKUP}, txn_ts TIMESTAMP, score_publish_no BIGINT",
    "positions": "card_id BIGINT, postcode INT, transaction_dt STRING, txn_ts TIMESTAMP, last_seq BIGINT",
    "limits": "card_id BIGINT, ucl DOUBLE",
    "scores": "card_id BIGINT, score INT, modified_at TIMESTAMP, import_seq BIGINT",
}


class Lookup:
    """A lookup with one row per card, written by jobs that may run concurrently.

    The batch layer publishes full profiles, the scorer updates positions, and other jobs refresh limits and scores.
    Each writes to its own table to avoid lost updates. Every row records the profiles version in `publish_no`,
    so the merged view can resolve each field with last-write-wins semantics.
    """

    def __init__(self, folder: Folder):
        self.tables = [
            KeyedTable(folder / name, f"{schema}, publish_no BIGINT", ["card_id"])
            for name, schema in _TABLE_SCHEMAS.items()
        ]
        self.profiles, self.positions, self.limits, self.scores = self.tables

    def publish(self, profiles_df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert full profiles for the given cards, leaving other cards unchanged."""
        versioned_df = self._stamped(profiles_df, ahead=1)
        self.profiles.upsert(
            versioned_df.withColumn("score_publish_no", col("publish_no")), label
        )

    def publish_keeping_scores(self, profiles_df: DataFrame) -> None:
        """Atomically update the limit and position of the given cards, ignoring cards not in the lookup."""
        scores_df = self.profiles.read(profiles_df.select("card_id")).select(
            "card_id", "score", "score_publish_no"
        )
        self.profiles.upsert(
            self._stamped(profiles_df.join(scores_df, "card_id"), ahead=1)
        )

    def move_positions(self, verdicts_df: DataFrame, label: str) -> None:
        """Update each card's position from its latest genuine message in `verdicts_df`."""
        latest_df = first_per_group(
            verdicts_df.filter(is_genuine()), ["card_id"], [desc("seq")]
        )
        self.positions.upsert(
            self._stamped(latest_df.withColumn("last_seq", col("seq"))), label
        )

    def set_limits(self, limits_df: DataFrame, label: str) -> None:
        """Update each card's `ucl`, ignoring nulls. Does not add cards to the lookup."""
        self.limits.upsert(self._stamped(limits_df.filter("ucl IS NOT NULL")), label)

    def set_scores(self, changes_df: DataFrame, label: str) -> None:
        """Apply each card's latest score change unless a newer one is stored. Does not add cards to the lookup."""
        existing_df = self.scores.read(among=changes_df.select("card_id").distinct())
        self.scores.upsert(
            self._stamped(get_newer_changes(changes_df, existing_df, ["card_id"])),
            label,
        )

    def read(
        self, cards: DataFrame | None = None, refreshed_scores: bool = True
    ) -> DataFrame:
        """Read the current lookup, optionally filtered to the `card_id`s in `cards` using bucket pruning.

        In addition to the profile columns, the result has `last_seq`, the message that set the position, and
        `score_modified_at`, the timestamp of the change that set the score. Each is null until the published value
        is overridden. If `refreshed_scores` is False, only published scores are returned.
        """
        df = self.profiles.read(cards)
        exprs = {
            name: name
            for name in ("card_id", "ucl", "postcode", "transaction_dt", "txn_ts")
        }
        exprs |= {
            "last_seq": "bigint(NULL)",
            "score": "score",
            "score_modified_at": "timestamp(NULL)",
        }
        position_columns = {
            name: name for name in ("postcode", "transaction_dt", "txn_ts", "last_seq")
        }
        overlays = [
            (self.positions, "publish_no", position_columns),
            (self.limits, "publish_no", {"ucl": "ucl"}),
        ]
        if refreshed_scores:
            overlays.append(
                (
                    self.scores,
                    "score_publish_no",
                    {"score": "score", "score_modified_at": "modified_at"},
                )
            )
        for table, version_col, column_mapping in overlays:
            if table.version():
                alias = table.folder.name
                df = df.join(
                    table.read(cards).selectExpr("card_id", f"struct(*) AS {alias}"),
                    "card_id",
                    "left",
                )
                for target, source in column_mapping.items():
                    exprs[target] = (
                        f"if({alias}.publish_no >= {version_col}, {alias}.{source}, {exprs[target]})"
                    )
        return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))

    def _stamped(self, df: DataFrame, ahead: int = 0) -> DataFrame:
        return df.withColumn(
            "publish_no", lit(self.profiles.version() + ahead).cast("bigint")
        )
