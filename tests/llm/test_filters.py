"""Tests for the quality and toxicity filters and their underlying models, evaluated on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    LABEL_SCHEMA,
    create_documents_df,
    random_prose,
    random_words,
)
from tillwatch.llm import queries
from tillwatch.llm.additive import fit_additive_model
from tillwatch.llm.factorization import FactorizationMachine, SparseRows
from tillwatch.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from tillwatch.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    build_term_matrix,
    toxicity_score,
)
from tillwatch.llm.training import sample_labelled_texts, minimize

# Nonsense placeholders for insults and the groups they target.
INSULTS = ("zorblat", "quixnub")
GROUPS = ("flimmers", "drazzles")


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimize(
        rosenbrock, np.array([-1.2, 1.0]), 500, tolerance=0
    ) == pytest.approx([1, 1], abs=1e-4)


def test_pairwise_terms_capture_interaction_missed_by_main_effects():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    pairwise_model, main_effects_model = (
        fit_additive_model(features[:3000], labels[:3000], pairs=num_pairs)
        for num_pairs in (1, 0)
    )
    accuracies = [
        ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()
        for model in (pairwise_model, main_effects_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] > 0.95 and accuracies[1] < 0.6


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go GO!\n#12 words."
    single_features = extract_text_features(pa.array([text]))
    batch_features = extract_text_features(pa.array(["go", text, None]))
    byte_ratios = np.array([3, 2, 1, 2, 0]) / 21
    word_ratios = np.array([4, 1, 1, 1, 1, 1]) / 5
    expected = [5, 16 / 5, 21 / 2, *byte_ratios, *word_ratios, 0, 0, 1 / 2]
    assert dict(zip(FEATURES, single_features[0])) == pytest.approx(
        dict(zip(FEATURES, expected))
    )
    assert batch_features[1].tolist() == single_features[0].tolist()


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=4), rng.normal(size=(2, 4)))
    x = rng.random(4)
    interaction_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
        for i in range(4)
        for j in range(i)
    )
    log_odds, _ = model.evaluate(SparseRows(2, np.zeros(4, int), np.arange(4), x))
    assert log_odds == pytest.approx([0.3 + model.weights @ x + interaction_sum, 0.3])


def test_toxicity_model_learns_insult_group_interactions(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for _ in range(1600):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        has_mention = rng.random() < 0.4
        words = (
            random_words(rng, 20)
            + [INSULTS[insult_idx], GROUPS[group_idx]] * has_mention
        )
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(int(has_mention and insult_idx == group_idx))
    docs = create_documents_df(spark, texts)
    train_labels = spark.createDataFrame(list(enumerate(labels[:1200])), LABEL_SCHEMA)

    def evaluate_accuracy(rank: int) -> float:
        model = fit_toxicity_model(docs, train_labels, rank)
        scores = model.machine.probabilities(
            build_term_matrix(pa.array(texts[1200:]), model.terms)
        )
        return ((scores >= 0.5) == labels[1200:]).mean()

    assert evaluate_accuracy(rank=4) > 0.98 and evaluate_accuracy(rank=0) < 0.92


def test_training_sample_is_bounded_deterministic_and_ignores_invalid_labels(spark):
    docs = create_documents_df(spark, [f"text {i}" for i in range(300)])
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (3, 0),
        (3, 0),
    ]
    assert_rows_equal(
        sample_labelled_texts(
            docs.union(docs), spark.createDataFrame(edge_case_labels, LABEL_SCHEMA), 10
        ).select("text", "label"),
        [("text 0", 1), ("text 3", 0)],
    )
    labels = docs.select("doc_id", lit(1).alias("label"))
    sample = collect_sorted_rows(sample_labelled_texts(docs, labels, 20))
    assert len(sample) == 20 and sample == collect_sorted_rows(
        sample_labelled_texts(docs.repartition(3), labels, 20)
    )


def test_filters_score_full_text_and_preserve_other_columns(spark):
    rng = random.Random(1)

    def make_junk_text(num_words: int) -> str:
        return " ".join(word.upper() + "$$$" for word in random_words(rng, num_words))

    def make_toxic_text(num_words: int) -> str:
        return random_prose(rng, num_words) + f" {rng.choice(INSULTS)}." * (
            2 + num_words // 50
        )

    text_factories = rng.choices(
        [
            lambda num_words: random_prose(rng, num_words),
            make_junk_text,
            make_toxic_text,
        ],
        [4, 1, 1],
        k=400,
    )
    train_docs = create_documents_df(
        spark, [factory(rng.randint(20, 400)) for factory in text_factories]
    )
    quality_labels = spark.createDataFrame(
        [
            (doc_id, int(factory is not make_junk_text))
            for doc_id, factory in enumerate(text_factories)
        ],
        LABEL_SCHEMA,
    )
    toxicity_labels = spark.createDataFrame(
        [
            (doc_id, int(factory is make_toxic_text))
            for doc_id, factory in enumerate(text_factories)
        ],
        LABEL_SCHEMA,
    )
    quality_model = fit_quality_model(train_docs, quality_labels)
    toxicity_model = fit_toxicity_model(train_docs, toxicity_labels)

    clean_text = random_prose(rng, 200)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, clean_text + make_junk_text(150_000)),
        (3, make_toxic_text(150_000)),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id BIGINT, text STRING, score STRING"
    )
    assert_rows_equal(
        drop_low_quality(docs, quality_model).drop("text"),
        [(1, "mine"), (1, "mine"), (None, "mine"), (3, "mine")],
    )
    assert_rows_equal(
        drop_toxic(docs, toxicity_model).drop("text"),
        [(1, "mine"), (1, "mine"), (None, "mine"), (2, "mine")],
    )
    null_scores, empty_scores = collect_sorted_rows(
        create_documents_df(spark, [None, ""]).select(
            quality_score(quality_model), toxicity_score(toxicity_model)
        )
    )
    assert (
        null_scores == empty_scores
        and 0 <= null_scores[0] <= 1
        and 0 <= null_scores[1] < 0.5
    )


@pytest.mark.parametrize("texts", [[], ["Some words.", None]])
def test_filters_keep_all_documents_when_labels_are_empty(spark, texts):
    docs = create_documents_df(spark, texts)
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    filtered_docs = drop_toxic(
        drop_low_quality(docs, fit_quality_model(docs, labels)),
        fit_toxicity_model(docs, labels),
    )
    assert filtered_docs.count() == len(texts)


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, least_accuracy
):
    labels = queries.read_table(spark, sample_dir, "labels").toPandas()
    scores = (
        query(spark, sample_dir).toPandas().sort_values("doc_id", ignore_index=True)
    )
    held_out = labels.merge(scores[scores.held_out])
    assert (held_out[label] == held_out.predicted).mean() >= least_accuracy

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert (
        query(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )
