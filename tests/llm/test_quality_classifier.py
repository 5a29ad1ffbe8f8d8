import random

import numpy as np
import pyarrow as pa
import pytest

from partdemand.llm.ordinal import fit_ordinal
from partdemand.llm.quality_classifier import (
    CLEAN,
    POOR,
    TOXIC,
    TrainingConfig,
    grade_documents,
    extract_hashed_features,
    ratings_from_labels,
    train_quality_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    table,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_graded_text(seed: int, n_words: int = 120) -> tuple[str, int]:
    """Return a synthetic text and its grade. Made-up words starting with 'zorg' represent toxic terms."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    grade = rng.choice([TOXIC, POOR, CLEAN, CLEAN, CLEAN])
    if grade == TOXIC:
        words[-2:] = (f"zorg{rng.randrange(1000)}" for _ in range(2))
    return (
        " ".join(f"{word.upper()}!!" if grade == POOR else word for word in words),
        grade,
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [generate_graded_text(seed) for seed in range(600)]
    rows = [
        *enumerate(text for text, _ in examples),
        (0, examples[0][0]),
        (600, None),
        (None, "text"),
    ]
    ratings = [
        *enumerate(grade for _, grade in examples),
        (600, 2),
        (1, None),
        (2, 9),
        (None, 0),
    ]
    return train_quality_classifier(
        documents(spark, rows),
        table(spark, ratings, RATINGS_SCHEMA),
        TrainingConfig(max_texts=500),
    )


def test_grades_holdout_texts_correctly_regardless_of_length(spark, model):
    holdout = [
        generate_graded_text(seed, 50_000 if seed < 1010 else 120)
        for seed in range(1000, 1300)
    ]
    docs_df = documents(spark, enumerate(text for text, _ in holdout))
    for row in grade_documents(docs_df, model).drop("text").collect():
        grade = holdout[row.doc_id][1]
        assert (round(row.expected_grade), row.kept, row.result) == (
            grade,
            grade == CLEAN,
            "mine",
        )


def test_edge_case_texts_get_valid_grades(spark, model):
    actual = grade_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model, min_grade=POOR
    ).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS)
    for row in actual:
        assert 0 <= row.tail_probability <= row.expected_grade <= 2
        assert (row.text or "").strip() or (row.expected_grade, row.kept) == (0, False)


def test_keeps_all_rows_when_no_ratings_match(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    graded_df = grade_documents(
        docs_df,
        train_quality_classifier(docs_df, table(spark, [(7, 0)], RATINGS_SCHEMA)),
    )
    assert to_multiset(graded_df.select("expected_grade", "kept")) == {(None, True): 2}


def test_labels_map_to_ordinal_grades(spark):
    labels = [
        (1, 1, 1),
        (2, None, 1),
        (3, 0, 0),
        (4, 0, None),
        (5, 1, 0),
        (6, 1, None),
        (7, None, 0),
    ]
    ratings_df = ratings_from_labels(
        table(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    grades = [row.grade for row in sorted(ratings_df.collect())]
    assert grades == [TOXIC, TOXIC, POOR, POOR, CLEAN, None, None]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0.5, 0, 0, -3])
    thresholds = np.array([-2, -0.5, 1, 2.5])
    features = rng.random((20_000, 6)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        *np.nonzero(features), grades, n_grades=5, n_features=6, penalty=1.0
    )
    assert fitted.weights == pytest.approx(weights, abs=0.1)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)


def test_thresholds_are_increasing_when_grades_are_missing():
    row_indices = np.arange(50)
    fitted = fit_ordinal(
        row_indices,
        row_indices % 3,
        np.full(50, 3),
        n_grades=4,
        n_features=3,
        penalty=1.0,
    )
    assert np.all(np.diff(fitted.thresholds) > 0)
    assert fitted.tail_probabilities(row_indices, row_indices % 3, 50)[:, 3].min() > 0.9


def test_every_predictive_feature_gets_correctly_signed_weight():
    row_indices = np.arange(4000 * 12)
    feature_indices = row_indices % 4000
    fitted = fit_ordinal(
        row_indices,
        feature_indices,
        feature_indices % 2,
        n_grades=2,
        n_features=4000,
        penalty=1.0,
    )
    assert (np.sign(fitted.weights) == np.where(np.arange(4000) % 2, 1, -1)).all()


def test_fit_matches_reference_proximal_gradient_descent():
    rng = np.random.default_rng(1)
    features = np.concatenate([rng.random((300, 8)) < 0.3, np.zeros((3, 8), bool)])
    grades = np.searchsorted(
        [-1, 1], features[:300] @ np.linspace(-2, 2, 8) + rng.logistic(size=300)
    )
    all_grades = np.append(grades, [0, 1, 2])
    l1_penalties = np.sqrt(features.sum(axis=0) / 16)

    def loss(params):
        thresholds = np.array([-99, *params[8:], 99])
        scores = features @ params[:8]
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(scores - thresholds[all_grades + offset]))
            for offset in (0, 1)
        )
        return -np.log(upper_cdf - lower_cdf).sum()

    params = np.array([*[0.0] * 8, -1, 1])
    for _ in range(1500):
        loss_diffs = np.array(
            [loss(params + step) - loss(params - step) for step in 1e-5 * np.eye(10)]
        )
        params -= 0.003 * loss_diffs / 2e-5
        params[:8] = np.sign(params[:8]) * np.maximum(
            np.abs(params[:8]) - 0.003 * l1_penalties, 0
        )
    fitted = fit_ordinal(
        *np.nonzero(features), grades, 3, 8, penalty=1.0, tolerance=1e-6
    )
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(params, abs=1e-3)


def test_scores_match_formula_and_min_probability_is_inclusive(spark, model):
    text = generate_graded_text(2000)[0]
    score = sum(
        float(model.weights[feature])
        for feature in extract_hashed_features(pa.array([text]))[1]
    )
    tail_probs = [1 / (1 + np.exp(threshold - score)) for threshold in model.thresholds]
    docs_df = documents(spark, [(1, text)])
    actual = grade_documents(docs_df, model).first()
    assert (actual.expected_grade, actual.tail_probability) == pytest.approx(
        (sum(tail_probs), tail_probs[1])
    )
    boundary = actual.tail_probability
    above_boundary = np.nextafter(actual.tail_probability, 2)
    assert grade_documents(docs_df, model, min_probability=boundary).first().kept
    assert (
        not grade_documents(docs_df, model, min_probability=above_boundary).first().kept
    )
