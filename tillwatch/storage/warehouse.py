"""Warehouse directory shared by the batch layer and the streaming jobs."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.operators.shaping import skew_join
from tillwatch.storage.decision_log import DecisionLog
from tillwatch.storage.folders import Folder
from tillwatch.storage.ledger import Ledger
from tillwatch.storage.lookup import Lookup
from tillwatch.storage.tables import AppendTable, MergedSnapshot


class Warehouse:
    """Provides access to the ledger, card lookup, decision log and each streaming job's state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.ledger = Ledger(self.folder / "ledger")
        self.lookup = Lookup(self.folder / "lookup")
        self.log = DecisionLog(self.folder / "decision_log")
        self.score_imports = AppendTable(
            self.folder / "score_imports", schemas.MEMBER_SCORE_CHANGE
        )

    def member_scores(self) -> MergedSnapshot:
        """Return the snapshot of member credit scores that imports are merged into."""
        return MergedSnapshot(
            self.folder / "member_score", schemas.MEMBER_SCORE_CHANGE, ["member_id"]
        )

    def current_scores(self, scores_df: DataFrame) -> DataFrame:
        """Apply imported changes to the full snapshot `scores_df`, so that a rebuild does not revert them."""
        snapshot = MergedSnapshot.found_in(
            self.folder / "member_score", schemas.MEMBER_SCORE_CHANGE
        )
        if snapshot is None:
            return scores_df
        changes_df = snapshot.changes.read().select("member_id", "score")
        return changes_df.unionByName(
            skew_join(
                scores_df.select("member_id", "score"),
                changes_df,
                "member_id",
                "left_anti",
            )
        )

    def open_from(self, ledger_path: str, lookup_df: DataFrame) -> Self:
        """Initialize from an existing Parquet ledger and lookup without modifying either. Idempotent."""
        self.ledger.attach(ledger_path)
        if self.lookup.profiles.version() == 0:
            self.lookup.publish(lookup_df, "opening")
        return self

    def create_views(self) -> None:
        """Register current snapshots as the temp views `card_transactions`, `verdicts` and `card_lookup`."""
        self.ledger.read().createOrReplaceTempView("card_transactions")
        self.ledger.verdicts.read().createOrReplaceTempView("verdicts")
        self.lookup.read().createOrReplaceTempView("card_lookup")

    def staging(self, table_name: str) -> str:
        """Return the path of a batch-layer staging table."""
        return f"{self.folder.path}/staging/{table_name}"

    def job(self, name: str) -> Folder:
        """Return the directory for the checkpoint and tables of the streaming job `name`."""
        return self.folder / f"jobs/{name}"
