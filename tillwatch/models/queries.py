"""Machine learning queries. Each takes a Spark session and the path to a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import anomalies, classifier, rule_learning
from tillwatch.models.classifier import FraudModel
from tillwatch.models.live import ModelScorer
from tillwatch.operators.profiles import card_ucl, last_n_genuine
from tillwatch.session import checkpoint, create_scratch_dir
from tillwatch.sources.tables import TableReader

TRAIN_UNTIL = "2024-04-01"


def fraud_classifier(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Train a fraud classifier on the ledger's verdicts, save the model, and score the later transactions."""
    tables = TableReader(spark, data_dir)
    return classifier.train_and_score(
        tables.ledger,
        tables.cards,
        tables.scores,
        tables.postcodes,
        train_until,
        create_scratch_dir(spark, "model"),
    )


def stream_model_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the message stream with a saved fraud model and the three rules. Train a model first if none is given."""
    tables = TableReader(spark, data_dir)
    if model_dir is None:
        model_dir = create_scratch_dir(spark, "model")
        examples = classifier.build_labelled_examples(
            tables.ledger, tables.cards, tables.scores, tables.postcodes
        )
        FraudModel.train(checkpoint(examples.select("label", "features"))).save(
            model_dir
        )
    scorer = ModelScorer(
        tables.scratch_warehouse(), tables.postcodes, FraudModel.load(model_dir)
    )
    return scorer.drain(tables.stream("pos_messages")).assessments.read()


def learned_rules(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Learn interpretable rules over score, excess amount and speed, and evaluate them on later transactions."""
    tables = TableReader(spark, data_dir)
    features = rule_learning.build_rule_features(
        tables.ledger, tables.cards, tables.scores, tables.postcodes, train_until
    )
    return rule_learning.learn_rules(features)


def transaction_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its card, without using recorded verdicts."""
    tables = TableReader(spark, data_dir)
    return anomalies.transaction_anomaly_score(tables.ledger, tables.postcodes)
