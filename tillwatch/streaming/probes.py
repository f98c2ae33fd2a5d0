"""Detect card testing: a large purchase that follows small test charges (probes) on the same card."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from tillwatch.functions.times import HOUR, period_start
from tillwatch.operators.messages import parse_transactions
from tillwatch.operators.shaping import repartition_for_parallelism
from tillwatch.operators.trailing import aggregate_trailing_window
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable, KeyedTable
from tillwatch.streaming.job import StreamingJob

_CHARGE_SCHEMA = "seq BIGINT, card_id BIGINT, amount DOUBLE, txn_s BIGINT, period BIGINT, is_probe BOOLEAN"
_ALERT_SCHEMA = "seq BIGINT, card_id BIGINT, amount DOUBLE, probes BIGINT, probe_seq BIGINT, gap_s BIGINT"


class ProbeThenSpend(StreamingJob):
    """Maintains one alert per purchase whose event time is 1 to `within_s` seconds after a probe on the same card.

    Probes and purchases may arrive out of order. Both are stored by card and period, and each batch reads and
    re-evaluates only the purchases it could affect. Matching uses a trailing window aggregation per card, which
    avoids a pairwise join of its charges.
    """

    def __init__(
        self,
        folder: Folder,
        max_probe: float = 2.0,
        min_purchase: float = 100.0,
        within_s: int = HOUR,
    ):
        super().__init__(folder)
        self.max_probe = max_probe
        self.min_purchase = min_purchase
        self.within_s = within_s
        self.charges = self.keep(
            AppendTable(
                folder / "charges", _CHARGE_SCHEMA, find_by=["card_id", "period"]
            )
        )
        self.alerts = self.keep(KeyedTable(folder / "alerts", _ALERT_SCHEMA, ["seq"]))

    def process(self, batch: DataFrame, label: str) -> None:
        amount = col("amount")
        charges = (
            parse_transactions(repartition_for_parallelism(batch))
            .dropna(subset=["card_id", "txn_ts"])
            .withColumns(
                {
                    "txn_s": unix_seconds("txn_ts"),
                    "period": period_start("unix_seconds(txn_ts)", self.within_s),
                    "is_probe": (amount > 0) & (amount <= self.max_probe),
                }
            )
        )
        new_charges = self.charges.append(
            charges.filter(col("is_probe") | (amount >= self.min_purchase)), label
        )
        new_probes = new_charges.filter("is_probe")
        new_purchases = new_charges.filter("NOT is_probe")
        purchases = new_purchases.unionByName(
            self._beside(new_probes, self.within_s, label).filter("NOT is_probe")
        )
        probes = new_probes.unionByName(
            self._beside(purchases, -self.within_s, label).filter("is_probe")
        )
        self.alerts.upsert(self._matches(purchases, probes), label)

    def result(self) -> DataFrame:
        """Return the current alerts, each with its probe count and latest probe."""
        return self.alerts.read()

    def _beside(self, charges: DataFrame, offset_s: int, label: str) -> DataFrame:
        """Read earlier batches' rows for the cards in `charges`, in the same periods or those offset by `offset_s`."""
        lookup_keys = charges.selectExpr(
            "card_id", f"explode(array(period, period + {offset_s})) AS period"
        )
        return self.charges.read(lookup_keys.distinct(), without=label)

    def _matches(self, purchases: DataFrame, probes: DataFrame) -> DataFrame:
        events = probes.selectExpr(
            "card_id", "txn_s", "1 AS probes", "struct(txn_s, seq) AS latest"
        ).unionByName(purchases.select("card_id", "txn_s"), allowMissingColumns=True)
        probe_stats = aggregate_trailing_window(
            events, "card_id", self.within_s, ["probes"], ["latest"]
        ).filter("probes > 0")
        return purchases.join(probe_stats, ["card_id", "txn_s"]).selectExpr(
            "seq",
            "card_id",
            "amount",
            "probes",
            "latest.seq AS probe_seq",
            "txn_s - latest.txn_s AS gap_s",
        )
