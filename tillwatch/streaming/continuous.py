"""End-to-end job combining scoring, score imports and a nightly refresh of spending limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    unix_seconds,
)

from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import DAY, period_start
from tillwatch.operators.profiles import (
    card_ucl,
    last_n_genuine,
    compute_ucl_and_location,
)
from tillwatch.rules import COMPUTED_LIMIT_RULES, Rules
from tillwatch.storage.folders import VersionedValue
from tillwatch.storage.tables import AppendTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.score_imports import RefreshingScorer

_RECENT_SCHEMA = (
    "card_id BIGINT, recency INT, amount DOUBLE, transaction_dt STRING, txn_ts TIMESTAMP, status STRING, "
    "postcode INT, seq BIGINT, file_name STRING, line_no BIGINT, row_id STRING"
)
_MIN_LONG = -(2**63)


class ContinuousScorer(RefreshingScorer):
    """A `RefreshingScorer` that refreshes all card limits from the ledger before the first message of each UTC day.

    Most micro-batches do not start a new day and are scored against the current lookup. When one does, each card's
    latest genuine transactions are snapshotted first. The snapshot is built incrementally from the previous one and
    subsequent verdicts, so a full ledger scan is needed only on the first run or after a load or correction.
    Sequential scoring refreshes limits from that history at each day boundary, so a multi-day backlog takes a single
    pass. The final limits are written to the lookup.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        cards: DataFrame,
        imports: DataFrame,
        rules: Rules = COMPUTED_LIMIT_RULES,
        name: str = "scorer",
        wait_s: float = 0,
    ):
        super().__init__(warehouse, postcodes, cards, imports, rules, name, wait_s)
        self.recent = AppendTable(self.folder / "recent_rows", _RECENT_SCHEMA)
        self.renewals = VersionedValue(self.folder / "renewals")

    def record(self, transactions: DataFrame, label: str) -> DataFrame:
        last_refresh = self.renewals.last({"day": _MIN_LONG})
        latest_day = last_refresh["day"]
        day_start_seqs = []
        day_starts_df = transactions.groupBy(
            period_start("unix_seconds(received_at)", DAY)
        ).agg(F.min("seq"))
        for received_day, first_seq in sorted(
            day_starts_df.collect(), key=lambda row: row[1]
        ):
            if received_day > latest_day:
                latest_day = received_day
                day_start_seqs = [*day_start_seqs, first_seq]
        if not day_start_seqs:
            return super().record(transactions, label)

        ledger = self.warehouse.ledger
        history_size = self.rules.history_size
        revision = [ledger.loaded.version(), ledger.corrections.version()]
        if revision == last_refresh.get("revision"):
            new_verdicts_df = ledger.verdicts.read(since=last_refresh["verdicts"])
            history_df = self.recent.batch(last_refresh["label"]).unionByName(
                new_verdicts_df, allowMissingColumns=True
            )
        else:
            history_df = ledger.read()
        recent_df = self.recent.append(last_n_genuine(history_df, history_size), label)

        cards = transactions.select("card_id").distinct()
        renewal_no = size(
            F.filter(lit(day_start_seqs), lambda first_seq: first_seq <= col("seq"))
        )
        verdicts_df = self.judge(
            transactions.withColumn("renewal_no", renewal_no),
            cards,
            self._per_card(recent_df, cards),
        )
        committed_df = self.store(verdicts_df, label)
        pre_refresh_df = committed_df.filter(col("seq") < day_start_seqs[-1])
        limit_history_df = last_n_genuine(
            recent_df.unionByName(pre_refresh_df, allowMissingColumns=True),
            history_size,
        )
        self.warehouse.lookup.set_limits(
            card_ucl(limit_history_df, self.rules.sigmas), label
        )
        previous_version = ledger.verdicts.number_of(label) - 1
        self.renewals.add(
            {
                "day": latest_day,
                "label": label,
                "revision": revision,
                "verdicts": previous_version,
            }
        )
        return committed_df

    def _per_card(self, recent_df: DataFrame, cards: DataFrame) -> DataFrame:
        txn_struct = struct(
            coalesce(unix_seconds("txn_ts"), lit(_MIN_LONG)), finite_or_null("amount")
        ).alias("row")
        oldest_first = sort_array(
            collect_list(struct("recency", txn_struct)), asc=False
        )["row"].alias("recent")
        profiles_df = compute_ucl_and_location(
            recent_df.join(cards, "card_id", "left_semi"),
            self.rules.sigmas,
            oldest_first,
        )
        return profiles_df.selectExpr("card_id", "recent", "ucl AS renewed_ucl")
