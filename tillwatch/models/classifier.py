"""Logistic regression model that predicts each transaction's fraud probability, trained on recorded verdicts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, timestamp_seconds

from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.numbers import finite_or_null, sql_double
from tillwatch.functions.times import DAY, HOUR, utc_literal
from tillwatch.functions.verdicts import has_verdict, is_fraud, is_genuine
from tillwatch.operators.postcodes import COORDINATES
from tillwatch.operators.profiles import get_min_card_scores
from tillwatch.operators.timeline import with_card_history
from tillwatch.rules import STANDARD_RULES
from tillwatch.session import checkpoint

HISTORY_SIZE = STANDARD_RULES.history_size
_HISTORY_COLUMN = f"history_{HISTORY_SIZE}"
_UCL_EXPR = (
    f"{_HISTORY_COLUMN}.mean + {STANDARD_RULES.sigmas} * {_HISTORY_COLUMN}.deviation"
)
_SECONDS_SINCE_FRAUD_EXPR = "abs(txn_s - last_fraud.txn_s)"

# Feature expressions over a transaction and its card's prior history. Null features default to 0.
FEATURES = {
    "low_score": f"score < {STANDARD_RULES.min_score}",
    "tiny_amount": "amount > 0 AND amount <= 2",
    "log_amount": "least(log1p(abs(coalesce(amount, 0))), 10)",
    "above_mean": f"least(greatest(log1p(abs(amount)) - log1p(abs({_HISTORY_COLUMN}.mean)), 0), 3)",
    "above_limit": f"least(greatest(log1p(abs(amount)) - log1p(abs({_UCL_EXPR})), 0), 2) * {_HISTORY_COLUMN}.rows",
    "history_rows": f"{_HISTORY_COLUMN}.rows",
    "far_away": "distance_km > 300",
    "too_fast": f"distance_km > {STANDARD_RULES.max_kmps} * abs(elapsed_s)",
    "fraud_within_minutes": f"{_SECONDS_SINCE_FRAUD_EXPR} <= 600",
    "fraud_within_hour": f"{_SECONDS_SINCE_FRAUD_EXPR} <= {HOUR}",
    "fraud_within_week": f"{_SECONDS_SINCE_FRAUD_EXPR} <= {7 * DAY}",
    "at_night": f"pmod(txn_s, {DAY}) < {6 * HOUR}",
}


def with_features(df: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Select `passthrough_columns` and the `features` array. Shared by training and live scoring."""
    feature_exprs = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0)" for feature in FEATURES.values()
    )
    return df.withColumn("amount", finite_or_null("amount")).select(
        *passthrough_columns, expr(f"array({feature_exprs}) AS features")
    )


def build_labelled_examples(
    ledger: DataFrame, cards: DataFrame, scores: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Build `label` and `features` for ledger rows with a verdict, using only strictly earlier rows as history."""
    prior_event_filters = {
        "last_fraud": is_fraud(),
        "trusted": is_genuine() & isnotnull("latitude"),
    }
    history = with_card_history(
        ledger,
        [HISTORY_SIZE],
        postcodes,
        get_min_card_scores(cards, scores),
        prior_event_filters,
    )
    history = history.filter(has_verdict()).withColumns(
        {
            "distance_km": great_circle_km(
                *COORDINATES, "trusted.latitude", "trusted.longitude"
            ),
            "elapsed_s": expr("txn_s - trusted.txn_s"),
        }
    )
    return with_features(
        history, "row_id", "card_id", "txn_s", is_fraud().cast("int").alias("label")
    )


class FraudModel:
    """A trained fraud classifier that can be saved and reloaded across runs."""

    def __init__(self, regression: LogisticRegressionModel):
        self.regression = regression

    @classmethod
    def train(cls, examples: DataFrame) -> FraudModel:
        """Fit on `build_labelled_examples` output, adding one all-zero example per class so any ledger yields a model."""
        dummy_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
            "int(id)", f"array_repeat(0D, {len(FEATURES)})"
        )
        training_data = (
            examples.select("label", "features")
            .union(dummy_examples)
            .withColumn("features", array_to_vector("features"))
        )
        return cls(
            LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-3).fit(training_data)
        )

    @classmethod
    def load(cls, model_dir: str) -> FraudModel:
        """Load the model that `save` wrote to `model_dir`."""
        return cls(LogisticRegressionModel.load(f"{model_dir}/fraud_model"))

    def save(self, model_dir: str) -> None:
        """Save the model to `<model_dir>/fraud_model`, overwriting any existing model."""
        self.regression.write().overwrite().save(f"{model_dir}/fraud_model")

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with the fraud `probability`, using a native SQL expression compiled with the query."""
        weights = self.regression.coefficients.toArray()
        terms = [
            f"{sql_double(weight)} * features[{index}]"
            for index, weight in enumerate(weights)
        ]
        log_odds = " + ".join([sql_double(self.regression.intercept), *terms])
        return df.withColumn("probability", expr(f"1 / (1 + exp(-({log_odds})))")).drop(
            "features"
        )


def train_and_score(
    ledger: DataFrame,
    cards: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    train_until: str,
    model_dir: str,
) -> DataFrame:
    """Train on rows before `train_until` (UTC), save the model, and return the scored holdout rows."""
    examples = checkpoint(build_labelled_examples(ledger, cards, scores, postcodes))
    is_training = timestamp_seconds("txn_s") < utc_literal(train_until)
    model = FraudModel.train(examples.filter(is_training))
    model.save(model_dir)
    return model.score(examples.filter(~is_training).drop("txn_s"))
