"""Cumulative-link regression (McCullagh, 1980) on sparse binary features.

A sample's score is the sum of its feature weights, and P(grade > k) = sigmoid(score - t[k]) for
ordered thresholds t. An L1 penalty keeps the weights of uninformative features at zero, so noise
does not accumulate in long texts. The penalty scales with the square root of a feature's frequency,
as does the noise in that feature's gradient.
"""

import itertools
from typing import NamedTuple

import numpy as np

from partdemand.llm.batches import run_starts

# Each full gradient check adds the features with the steepest gradients to the active set. The
# limit is this value or the current size of the active set, whichever is larger.
_MAX_ENTERING_FEATURES = 200
# Features that occur in at most this many samples get the unscaled penalty.
_RARE_FEATURE_THRESHOLD = 16


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(
        self, sample_ids: np.ndarray, features: np.ndarray, n_samples: int
    ) -> np.ndarray:
        """Return P(grade >= k) for each sample and each grade k, starting at 0."""
        scores = np.bincount(sample_ids, self.weights[features], minlength=n_samples)
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_ordinal(
    sample_ids: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    penalty: float,
    tolerance: float = 1e-2,
) -> OrdinalModel:
    """Maximise the penalised likelihood using coordinate-wise Newton steps.

    Sample `sample_ids[i]` has the feature `features[i]`. One featureless sample is added per grade,
    which keeps the thresholds finite and distinct when a grade is missing from the data. Iteration
    stops once no weight, active or inactive, would change by `tolerance` or more.
    """
    grades = np.concatenate([grades, np.arange(n_grades)])
    observed_features, offsets, postings = _group_by_feature(sample_ids, features)
    l1 = penalty * np.sqrt(np.maximum(np.diff(offsets) / _RARE_FEATURE_THRESHOLD, 1))

    weights = np.zeros(len(observed_features))
    scores = np.zeros(len(grades))
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    cutpoints = np.concatenate(
        [[-np.inf], np.log(grade_cdf / (1 - grade_cdf)), [np.inf]]
    )

    def compute_cdf(samples: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return P(grade < label) and P(grade <= label) for the given samples."""
        label, score = grades[samples], scores[samples]
        return _sigmoid(cutpoints[label] - score), _sigmoid(
            cutpoints[label + 1] - score
        )

    def update_weight(feature: int) -> float:
        samples = postings[offsets[feature] : offsets[feature + 1]]
        cdf_lo, cdf_hi = compute_cdf(samples)
        hessian = np.sum(cdf_lo * (1 - cdf_lo) + cdf_hi * (1 - cdf_hi)) + 1e-9
        unpenalised = weights[feature] - np.sum(1 - cdf_lo - cdf_hi) / hessian
        soft_thresholded = np.sign(unpenalised) * max(
            abs(unpenalised) - l1[feature] / hessian, 0
        )
        step = min(max(soft_thresholded - weights[feature], -1.0), 1.0)
        weights[feature] += step
        scores[samples] += step
        return abs(step)

    for iteration in itertools.count():
        active = np.flatnonzero(weights)
        is_full_check = iteration % 5 == 0
        if is_full_check:
            grad = (1 - sum(compute_cdf(slice(None)))).astype(np.float32)
            grad_ratio = (
                np.abs(np.add.reduceat(grad[postings], offsets[:-1]))
                * (weights == 0)
                / l1
            )
            steepest = np.argsort(-grad_ratio, kind="stable")[
                : max(_MAX_ENTERING_FEATURES, len(active))
            ]
            active = np.concatenate([active, steepest[grad_ratio[steepest] > 1]])
            all_entered = np.count_nonzero(grad_ratio > 1) <= len(steepest)
        max_change = max(map(update_weight, active), default=0.0)
        step = _threshold_step(cutpoints[1:-1], grades, *compute_cdf(slice(None)))
        cutpoints[1:-1] += step
        if is_full_check and all_entered and max(max_change, *np.abs(step)) < tolerance:
            break
    all_weights = np.zeros(n_features, np.float32)
    all_weights[observed_features] = weights
    return OrdinalModel(all_weights, cutpoints[1:-1])


def _group_by_feature(
    sample_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index: distinct features, offsets, and sample ids grouped by feature."""
    pairs = features.astype(np.int64)
    pairs <<= 32
    pairs |= sample_ids
    pairs.sort()
    starts = run_starts(np.sort(features))
    return pairs[starts] >> 32, np.append(starts, len(pairs)), pairs.astype(np.int32)


def _threshold_step(
    thresholds: np.ndarray, grades: np.ndarray, cdf_lo: np.ndarray, cdf_hi: np.ndarray
) -> np.ndarray:
    """Compute a joint Newton step for all thresholds, damped to preserve their order."""

    def sum_by_threshold(
        lower_terms: np.ndarray, upper_terms: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(grades, lower_terms)[1:] + np.bincount(grades, upper_terms)[:-1]
        )

    # The likelihood is cdf_hi * (1 - cdf_lo) * (1 - exp(-gap)), where only inner grades have a gap.
    gaps = np.diff(thresholds)
    inner_counts = np.bincount(grades)[1:-1]
    diff_matrix = np.diff(np.eye(len(thresholds)), axis=0)
    odds = 1 / np.expm1(gaps)
    grad = sum_by_threshold(cdf_lo, cdf_hi - 1) - (inner_counts * odds) @ diff_matrix
    hessian = np.diag(
        sum_by_threshold(cdf_lo * (1 - cdf_lo), cdf_hi * (1 - cdf_hi)) + 1e-9
    )
    hessian += diff_matrix.T * (inner_counts * odds * (1 + odds)) @ diff_matrix
    step = -np.linalg.solve(hessian, grad)
    return step / max(1.0, *np.abs(step), *(-2 * np.diff(step) / gaps))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
