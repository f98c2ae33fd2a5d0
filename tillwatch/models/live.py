"""Streaming inference with the saved fraud model, alongside the three rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, inline, unix_seconds

from tillwatch.functions.verdicts import has_verdict, is_fraud, is_genuine
from tillwatch.models.classifier import HISTORY_SIZE, FraudModel, with_features
from tillwatch.operators.event_time import card_uses
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.screening import OUTCOME_COLUMNS
from tillwatch.operators.slices import KeySlices
from tillwatch.operators.timeline import with_rolling_stats, with_latest_prior_events
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.storage.tables import AppendTable, KeyedTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.scorer import Scorer

_CARD_HISTORY_SCHEMA = "card_id BIGINT, recent ARRAY<STRUCT<seq:BIGINT,amount:DOUBLE,txn_s:BIGINT,status:STRING>>"
_ASSESSMENT_SCHEMA = (
    "seq BIGINT, card_id BIGINT, low_score BOOLEAN, over_ucl BOOLEAN, too_fast BOOLEAN, status STRING, "
    "reason STRING, probability DOUBLE, model_alert BOOLEAN"
)
# History rows get sequence numbers counting down from this value, so they sort before every message.
_HISTORY_BASE_SEQ = -(2**62)


class ModelScorer(Scorer):
    """A scorer that runs the model in shadow mode: predictions go to `assessments` and the rules set the verdict.

    The model needs each card's latest genuine amounts and latest decline. This state is bootstrapped from the
    ledger on first start, then updated from the verdicts in arrival order and persisted with each batch. Messages
    missing a card, amount or time get a null probability; other UNSCORED messages still get a prediction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        model: FraudModel,
        rules: Rules = STANDARD_RULES,
        name: str = "scorer",
        alert_threshold: float = 0.5,
    ):
        super().__init__(warehouse, postcodes, rules, name)
        self.model = model
        self.alert_above = alert_threshold
        self.behaviour = self.keep(
            KeyedTable(self.folder / "behaviour", _CARD_HISTORY_SCHEMA, ["card_id"])
        )
        self.assessments = self.keep(
            AppendTable(self.folder / "assessments", _ASSESSMENT_SCHEMA)
        )
        self.follow_ups.append(self._assess)
        if self.behaviour.version() == 0:
            self.behaviour.upsert(
                _collect_recent_history(
                    card_uses(warehouse.ledger.read()), "txn_s", "row_id"
                ),
                "opening",
            )

    def _assess(self, verdicts: DataFrame, batch_label: str) -> None:
        history = self.behaviour.read(verdicts.select("card_id").distinct()).select(
            "card_id", inline("recent")
        )
        events = verdicts.withColumn("txn_s", unix_seconds("txn_ts")).unionByName(
            history, allowMissingColumns=True
        )
        slices = KeySlices.fit(verdicts, "card_id", ["seq"])
        timeline = slices.with_lead_in(
            events, has_verdict(), HISTORY_SIZE, [is_genuine()]
        ).repartition(*slices.group)
        timeline = with_latest_prior_events(
            with_rolling_stats(timeline, slices, [HISTORY_SIZE]),
            slices,
            {"last_fraud": is_fraud()},
        )
        is_complete = expr(
            "card_id IS NOT NULL AND amount IS NOT NULL AND txn_s IS NOT NULL AS complete"
        )
        messages = timeline.filter("NOT lead_in AND row_id IS NOT NULL")
        predictions = self.model.score(
            with_features(messages, "seq", "card_id", *OUTCOME_COLUMNS, is_complete)
        )
        predictions = predictions.withColumn(
            "probability", expr("if(complete, probability, NULL)")
        )
        self.assessments.write(
            predictions.withColumn(
                "model_alert", col("probability") > self.alert_above
            ),
            batch_label,
        )
        self.behaviour.upsert(_collect_recent_history(events, "seq"), batch_label)


def _collect_recent_history(events: DataFrame, *order_columns: str) -> DataFrame:
    """Collect each card's latest genuine rows and latest declined row into the `recent` array."""
    latest_first = [desc(name) for name in order_columns]
    latest_events = top_per_group(
        events.filter(has_verdict()),
        ["card_id", "status"],
        latest_first,
        HISTORY_SIZE,
        "recency",
    )
    history_entry = expr(
        f"struct({_HISTORY_BASE_SEQ} - recency AS seq, amount, txn_s, status)"
    )
    retained_events = latest_events.filter(is_genuine() | expr("recency = 1"))
    return retained_events.groupBy("card_id").agg(
        collect_list(history_entry).alias("recent")
    )
