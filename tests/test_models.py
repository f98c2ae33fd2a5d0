"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from math import exp, log1p
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import (
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    substring,
)

from tests.awkward import write_tables
from tests.building import (
    AWAY,
    HOME,
    FileStreamSource,
    create_df,
    make_ledger_row,
    make_message_rows,
    payload,
    create_postcode_dim,
    format_timestamp,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from tillwatch import schemas
from tillwatch.models import queries
from tillwatch.models.anomalies import transaction_anomaly_score
from tillwatch.models.classifier import (
    FEATURES,
    FraudModel,
    build_labelled_examples,
    train_and_score,
)
from tillwatch.models.live import ModelScorer
from tillwatch.models.rule_learning import THRESHOLDS, learn_rules
from tillwatch.operators.profiles import card_ucl, last_n_genuine
from tillwatch.plain_sql import load_statement
from tillwatch.sources.tables import TableReader


def area_under_roc(scores: pd.Series, is_fraud: pd.Series) -> float:
    n_positive = is_fraud.sum()
    n_negative = (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def build_examples(tables: TableReader):
    return build_labelled_examples(
        tables.ledger, tables.cards, tables.scores, tables.postcodes
    )


def create_dimensions_without_members(spark):
    return (
        create_df(spark, schemas.CARD_MEMBER, []),
        create_df(spark, schemas.MEMBER_SCORE, []),
        create_postcode_dim(spark),
    )


def test_classifier_beats_base_rate_on_holdout_set(spark, sample_dir):
    labelled_sql = f"FROM ({load_statement('timed_ledger')}) WHERE card_id IS NOT NULL AND status IN ('FRAUD', 'GENUINE')"
    conn = connect_duckdb(sample_dir)
    [(base_rate,)] = conn.sql(
        f"SELECT avg((status = 'FRAUD')::INT) {labelled_sql} AND txn_ts < '2024-04-01'"
    ).fetchall()
    holdout_rows = conn.sql(
        f"SELECT row_id, (status = 'FRAUD')::INT {labelled_sql} AND txn_ts >= '2024-04-01'"
    ).fetchall()

    scored_pdf = queries.fraud_classifier(spark, sample_dir).toArrow().to_pandas()

    assert sorted(zip(scored_pdf.row_id, scored_pdf.label)) == sorted(holdout_rows)
    assert scored_pdf.probability.between(0, 1).all()
    assert area_under_roc(scored_pdf.probability, scored_pdf.label == 1) >= 0.9
    assert ((scored_pdf.probability - scored_pdf.label) ** 2).mean() <= 0.5 * (
        (base_rate - scored_pdf.label) ** 2
    ).mean()


def test_features_ignore_own_label_and_concurrent_or_future_rows(spark):
    def get_target_row_features(*rows):
        history = [
            make_ledger_row("a", 0, 20.0),
            make_ledger_row("b", 10, 30.0, "FRAUD"),
        ]
        examples_df = build_labelled_examples(
            create_df(spark, schemas.LEDGER, [*history, *rows]),
            *create_dimensions_without_members(spark),
        )
        return examples_df.where("row_id = 'm'").first().features

    leakage_cases = [
        ("c", 9000, "GENUINE"),
        ("d", 9000, "FRAUD"),
        ("z", 9000, "FRAUD"),
        ("e", 9001, "FRAUD"),
    ]
    leakage_rows = [
        make_ledger_row(row_id, second, 900.0, status, postcode=AWAY)
        for row_id, second, status in leakage_cases
    ]
    assert get_target_row_features(
        make_ledger_row("m", 9000, status="FRAUD"), *leakage_rows
    ) == get_target_row_features(make_ledger_row("m", 9000))


def test_features_do_not_depend_on_slicing(spark, awkward_dir, request):
    def build_features():
        return build_examples(TableReader(spark, awkward_dir)).select(
            "row_id", posexplode("features")
        )

    unsliced_rows = collect_sorted_rows(build_features())
    request.getfixturevalue("tiny_slices")
    assert_rows_equal(build_features(), unsliced_rows)


def test_empty_training_set_yields_default_probabilities(spark, tmp_path):
    ledger_df = create_df(
        spark,
        schemas.LEDGER,
        [
            make_ledger_row("a", 0, None, postcode=None),
            make_ledger_row("b", 1, float("nan")),
        ],
    )
    scored_df = train_and_score(
        ledger_df,
        *create_dimensions_without_members(spark),
        "2024-04-01",
        str(tmp_path),
    )
    assert_rows_equal(
        scored_df.select("row_id", "probability"), [("a", 0.5), ("b", 0.5)]
    )


def test_saved_model_predictions_are_stable_across_restarts_and_slices(
    spark, awkward_dir, tmp_path, request
):
    tables = TableReader(spark, awkward_dir)
    model_dir = str(tmp_path / "model")
    FraudModel.train(build_examples(tables)).save(model_dir)
    single_run_df = queries.stream_model_score(spark, awkward_dir, model_dir)
    expected_sql = f"""
        SELECT seq, status, card_id IS NULL OR amount IS NULL OR txn_ts IS NULL AS no_opinion
        FROM ({load_statement("stream_score")})"""
    assert_matches_sql(
        single_run_df.selectExpr("seq", "status", "probability IS NULL AS no_opinion"),
        expected_sql,
        awkward_dir,
    )

    request.getfixturevalue("tiny_slices")
    warehouse = tables.scratch_warehouse()
    source = FileStreamSource(spark, tmp_path / "messages", "pos_messages")
    model = FraudModel.load(model_dir)
    scorer = source.deliver_in_parts(
        tables,
        lambda: ModelScorer(warehouse, tables.postcodes, model).drain(source.stream()),
    )
    assert_rows_equal(scorer.assessments.read(), collect_sorted_rows(single_run_df))


def test_streaming_probabilities_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            make_ledger_row("a", -20, 10.0),
            make_ledger_row("b", -10, 30.0),
        ],
        card_lookup=[(1, 100.0, HOME, format_timestamp(0), 700)],
        pos_messages=make_message_rows(
            [
                payload(100, AWAY, 80.0),
                payload(1000, HOME, 2.0),
                payload(30_000, HOME, 20.0),
            ]
        ),
    )
    tables = TableReader(spark, data_dir)
    weights = {name: 0.05 * index for index, name in enumerate(FEATURES, 1)}
    model = FraudModel(
        SimpleNamespace(
            coefficients=Vectors.dense(list(weights.values())), intercept=-3.0
        )
    )
    scorer = ModelScorer(
        tables.scratch_warehouse(), create_postcode_dim(spark), model
    ).drain(tables.stream("pos_messages"))
    # The first message is declined by the travel speed rule. The second is accepted and lowers the mean from 20 to 14.
    declined_features = {
        "above_mean": log1p(80) - log1p(20),
        "above_limit": 2 * (log1p(80) - log1p(50)),
        "too_fast": 1,
    }
    recent_fraud_features = {"fraud_within_hour": 1, "fraud_within_week": 1}
    features = [
        {
            "log_amount": log1p(80),
            "history_rows": 2,
            "at_night": 1,
            **declined_features,
        },
        {
            "log_amount": log1p(2),
            "history_rows": 2,
            "at_night": 1,
            "tiny_amount": 1,
            **recent_fraud_features,
        },
        {
            "log_amount": log1p(20),
            "history_rows": 3,
            "above_mean": log1p(20) - log1p(14),
            "fraud_within_week": 1,
        },
    ]
    expected = [
        1 / (1 + exp(3 - sum(weights[name] * value for name, value in row.items())))
        for row in features
    ]
    assert_rows_equal(
        scorer.assessments.read().select("seq", "probability"),
        list(enumerate(expected, 1)),
    )


def test_streaming_probabilities_rank_future_chargebacks_better_than_rules(
    spark, sample_dir
):
    findings_pdf = connect_duckdb(sample_dir).sql(load_statement("findings")).df()
    scored_pdf = (
        queries.stream_model_score(spark, sample_dir)
        .dropna(subset="probability")
        .toArrow()
        .to_pandas()
    )
    labelled_pdf = scored_pdf.merge(findings_pdf)
    is_fraud = labelled_pdf.finding == "FRAUD"
    assert area_under_roc(labelled_pdf.probability, is_fraud) > max(
        0.75, area_under_roc(labelled_pdf.status == "FRAUD", is_fraud)
    )


def test_learned_rules_cover_every_row_once_and_beat_fixed_rules(spark, sample_dir):
    pdf = connect_duckdb(sample_dir).sql(f"""
        SELECT coalesce(score, 500) AS score, t.status = 'FRAUD' AS fraud, txn_ts < '2024-04-01' AS train,
               if(isfinite(amount - ucl), round(amount - ucl, 6), 0) AS excess,
               coalesce(if(elapsed_s = 0, 1000, distance_km / elapsed_s), 0) AS speed
        FROM ({load_statement("timed_ledger")}) t JOIN ({load_statement("moving_ucl")}) USING (row_id, card_id)
        LEFT JOIN ({load_statement("past_travel")}) USING (row_id, card_id)
        LEFT JOIN ({load_statement("lowest_card_scores")}) USING (card_id)
        WHERE t.status IN ('FRAUD', 'GENUINE')""").df()

    rules = sorted(queries.learned_rules(spark, sample_dir).collect())

    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 16
    match_counts = np.zeros(len(pdf))
    flagged = np.zeros(len(pdf), bool)
    for rule in rules:
        rule_mask = np.ones(len(pdf), bool)
        for feature in THRESHOLDS:
            low = rule[f"{feature}_low"]
            high = rule[f"{feature}_high"]
            rule_mask &= pdf[feature].between(
                -np.inf if low is None else low,
                np.inf if high is None else high,
                "right",
            )
        subset_masks = [
            pdf.train,
            pdf.train & pdf.fraud,
            ~pdf.train,
            ~pdf.train & pdf.fraud,
        ]
        assert list(rule[-4:]) == [
            (rule_mask & subset_mask).sum() for subset_mask in subset_masks
        ]
        match_counts += rule_mask
        flagged |= rule_mask & rule.flags_fraud
    assert (match_counts == 1).all()

    def compute_test_f1(predictions):
        is_test = ~pdf.train
        return (
            2
            * (predictions & pdf.fraud & is_test).sum()
            / ((predictions & is_test).sum() + (pdf.fraud & is_test).sum())
        )

    assert compute_test_f1(flagged) > compute_test_f1(
        (pdf.score < 200) | (pdf.excess > 0) | (pdf.speed > 0.25)
    )


def test_learned_rules_do_not_depend_on_test_set(spark):
    def learn_with_test_rows(test_rows):
        train_rows = [(500, -5.0, 0.0, False, True), (500, 400.0, 0.0, True, True)] * 20
        schema = "score INT, excess DOUBLE, speed DOUBLE, fraud BOOLEAN, train BOOLEAN"
        return collect_sorted_rows(
            learn_rules(create_df(spark, schema, train_rows + test_rows)).drop(
                "test_rows", "test_fraud"
            )
        )

    assert len(learn_with_test_rows([])) == 2
    assert learn_with_test_rows(
        [(500, 60.0, 0.0, False, False)]
    ) == learn_with_test_rows([])


def test_anomaly_scores_rank_fraud_better_than_amount_baseline(spark, sample_dir):
    valid_filter = "card_id IS NOT NULL AND isfinite(amount) AND txn_ts IS NOT NULL"
    ledger_pdf = (
        connect_duckdb(sample_dir)
        .sql(
            f"SELECT row_id, amount, status FROM ({load_statement('timed_ledger')}) WHERE {valid_filter}"
        )
        .df()
    )
    scores_pdf = (
        queries.transaction_anomaly_score(spark, sample_dir).toArrow().to_pandas()
    )
    assert (
        sorted(scores_pdf.row_id) == sorted(ledger_pdf.row_id)
        and np.isfinite(scores_pdf.anomaly_score).all()
    )
    labelled_pdf = ledger_pdf.merge(scores_pdf).query("status in ('FRAUD', 'GENUINE')")
    is_fraud = labelled_pdf.status == "FRAUD"
    assert area_under_roc(labelled_pdf.anomaly_score, is_fraud) > max(
        0.7, area_under_roc(labelled_pdf.amount, is_fraud)
    )


def test_anomaly_scores_ignore_statuses_and_row_ids(spark, awkward_dir):
    tables = TableReader(spark, awkward_dir)
    scores_df = transaction_anomaly_score(tables.ledger, tables.postcodes)
    relabelled_scores_df = transaction_anomaly_score(
        tables.ledger.withColumn("status", lit("FRAUD")), tables.postcodes
    )
    assert_rows_equal(relabelled_scores_df, collect_sorted_rows(scores_df))
    content_columns = [
        name for name in tables.ledger.columns if name not in ("row_id", "status")
    ]
    duplicate_groups = tables.ledger.join(scores_df, ["row_id", "card_id"]).groupBy(
        *content_columns
    )
    assert_rows_equal(
        duplicate_groups.agg(count_distinct("anomaly_score").alias("scores"))
        .select("scores")
        .distinct(),
        [(1,)],
    )


def test_duplicate_rows_do_not_change_anomaly_scores(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    duplicates_df = tables.ledger.where("startswith(row_id, '0')").withColumn(
        "copy", explode(expr("sequence(1, 8)"))
    )
    with_duplicates_df = tables.ledger.union(
        duplicates_df.withColumn("row_id", concat("row_id", "copy")).drop("copy")
    )
    scores_df = transaction_anomaly_score(
        with_duplicates_df, tables.postcodes
    ).withColumn("row_id", substring("row_id", 1, 32))
    assert_rows_equal(
        scores_df.distinct(),
        collect_sorted_rows(transaction_anomaly_score(tables.ledger, tables.postcodes)),
    )
