"""Daily accuracy metrics comparing the scorer's verdicts with confirmed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_seconds

from tillwatch.functions.numbers import positive_or_null, total
from tillwatch.functions.times import utc_date
from tillwatch.operators.findings import get_latest_outcomes
from tillwatch.rules import FRAUD, UNSCORED
from tillwatch.session import cached
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.job import StreamingJob

_OUTCOME_CATEGORIES = (
    "unscored",
    "unconfirmed",
    "true_pos",
    "false_pos",
    "false_neg",
    "true_neg",
)
_CASE_SCHEMA = (
    "seq BIGINT, received_date DATE, status STRING, amount DOUBLE, "
    "finding STRUCT<decided_at:TIMESTAMP,report_id:BIGINT,outcome:STRING>"
)
_COUNTS_SCHEMA = (
    "received_date DATE, kind STRING, unit DOUBLE, messages BIGINT, units DECIMAL(38,0)"
)
_DAILY_METRICS_SCHEMA = (
    f"received_date DATE, messages BIGINT, {', '.join(f'{category} BIGINT' for category in _OUTCOME_CATEGORIES)}, "
    "missed_amount DOUBLE, blocked_amount DOUBLE, precision_rate DOUBLE, recall_rate DOUBLE"
)


class VerdictAccuracy(StreamingJob):
    """Maintains a confusion matrix, with precision and recall, for each received date.

    Consumes the stream returned by `merge`. A message's verdict and reports may arrive out of order and weeks apart,
    so per-message state is stored in `cases`. Each micro-batch looks up only the affected cases, retracts their
    previous contribution to the daily counts, and adds the new one. Amounts are accumulated as integer multiples of
    a power of two, so retractions introduce no floating-point error.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.cases = self.keep(KeyedTable(folder / "cases", _CASE_SCHEMA, ["seq"]))
        counts_key = ["received_date", "kind", "unit"]
        self.tallies = self.keep(
            KeyedTable(
                folder / "tallies",
                _COUNTS_SCHEMA,
                counts_key,
                find_by=["received_date"],
            )
        )
        self.days = self.keep(
            KeyedTable(folder / "days", _DAILY_METRICS_SCHEMA, ["received_date"])
        )

    @staticmethod
    def merge(verdicts_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Union the verdict and report streams so that a single checkpoint covers both."""
        received_date = utc_date(unix_seconds("received_at")).alias("received_date")
        scored_df = verdicts_df.select("seq", received_date, "status", "amount")
        return scored_df.unionByName(
            reports_df.select("seq", "report_id", "outcome", "decided_at"),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, label: str) -> None:
        outcomes_df = get_latest_outcomes(batch).selectExpr(
            "seq", "struct(decided_at, report_id, outcome) AS finding"
        )
        verdicts_df = batch.filter("status IS NOT NULL").select(
            "seq", "received_date", "status", "amount"
        )
        updates_df = verdicts_df.unionByName(outcomes_df, allowMissingColumns=True)
        existing_df = self.cases.read(updates_df.select("seq"))
        max_exprs = (F.max(name).alias(name) for name in updates_df.columns[1:])
        # Write the cases last so that a retried batch still reads their previous state.
        with cached(
            updates_df.unionByName(existing_df).groupBy("seq").agg(*max_exprs)
        ) as cases_df:
            previous_counts_df = self.tallies.read(
                cases_df.select("received_date").distinct()
            )
            combined_df = previous_counts_df.unionByName(
                _to_count_deltas(cases_df, 1)
            ).unionByName(_to_count_deltas(existing_df, -1))
            sum_exprs = (F.sum(name).alias(name) for name in ("messages", "units"))
            counts_df = self.tallies.append(
                combined_df.groupBy(*self.tallies.key).agg(*sum_exprs), label
            )
            self.days.upsert(_compute_daily_metrics(counts_df), label)
            self.cases.upsert(cases_df, label)

    def result(self) -> DataFrame:
        """Return the current daily metrics. Late data may still update any day."""
        return self.days.read()


def _to_count_deltas(cases_df: DataFrame, sign: int) -> DataFrame:
    category_sql = f"""CASE WHEN status = '{UNSCORED}' THEN 'unscored'
                    WHEN finding IS NULL THEN 'unconfirmed'
                    ELSE concat(string(status = finding.outcome), if(status = '{FRAUD}', '_pos', '_neg')) END"""
    return (
        cases_df.filter("status IS NOT NULL")
        .withColumn("amount", positive_or_null("amount"))
        .selectExpr(
            "received_date",
            f"{category_sql} AS kind",
            "pow(2, greatest(floor(log2(amount)) - 54, -1074)) AS unit",
            f"{sign}L AS messages",
            f"CAST({sign} * bigint(amount / unit) AS DECIMAL(38,0)) AS units",
        )
    )


def _compute_daily_metrics(counts_df: DataFrame) -> DataFrame:
    amount_categories = {"missed_amount": "false_neg", "blocked_amount": "false_pos"}
    daily_df = counts_df.groupBy("received_date").agg(
        F.sum("messages").alias("messages"),
        *(
            expr(f"sum(if(kind = '{category}', messages, 0)) AS {category}")
            for category in _OUTCOME_CATEGORIES
        ),
        *(
            total(expr(f"if(kind = '{category}', units * unit, NULL)")).alias(name)
            for name, category in amount_categories.items()
        ),
    )
    return daily_df.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
        "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
    )
