import itertools
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.brute_force import LABELS, Corpus
from tests.samples import make_df, rows
from tonemill.functions.decisions import (
    couple_pairwise_probabilities,
    majority_vote_label,
)
from tonemill.learning.calibration import fit_sigmoid

LABEL_PAIR = ("Negative", "Positive")


def _unpack_coefficients(
    coefficients_df, num_outputs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term-by-output weight matrix and the intercepts, which sort first because their term is empty."""
    values = (
        np.array([row[-1] for row in rows(coefficients_df)]).reshape(num_outputs, -1).T
    )
    return values[1:], values[0]


def _logistic_optimality_gap(
    corpus: Corpus, weights, intercepts, labels=LABELS, c=1.0, row_selector=slice(None)
) -> float:
    matrix = corpus.matrix[row_selector]
    targets = (corpus.labels[:, None] == np.array(labels))[row_selector]
    objective = brute_force.logistic_objective(matrix, targets, weights, intercepts, c)
    return objective / brute_force.logistic_minimum(matrix, targets, c) - 1


def _hinge_duality_gap(
    corpus: Corpus, weights, intercept, label_pair=LABEL_PAIR
) -> float:
    mask = np.isin(corpus.labels, label_pair)
    matrix = corpus.matrix[mask]
    signs = np.where(corpus.labels[mask] == label_pair[0], 1, -1)
    objective = brute_force.hinge_objective(matrix, signs, weights, intercept)
    return objective / brute_force.hinge_lower_bound(matrix, signs) - 1


def _make_noisy_reviews(count: int = 90) -> list[tuple]:
    rng = random.Random(4)
    words_by_rating = {1.0: ["bad", "poor"], 3.0: ["okay"], 5.0: ["good", "fine"]}
    noise_words = ["cable", "lamp", "box", "bad", "good"]
    ratings = rng.choices(list(words_by_rating), [2, 1, 5], k=count)
    return [
        (
            " ".join(
                rng.choices(
                    words_by_rating[rating] * 2 + noise_words, k=rng.randrange(5)
                )
            ),
            rating,
        )
        for rating in ratings
    ]


def test_pairwise_majority_vote_breaks_ties_by_label_order(spark):
    margins = [[1.0, 1.0, -1.0], [-1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [-1.0, 1.0, -1.0]]
    margins_df = make_df(
        spark, list(enumerate(margins)), "number int, margins array<double>"
    )
    actual = rows(
        margins_df.select("number", majority_vote_label(LABELS, col("margins")))
    )
    assert [label for _, label in actual] == [
        "Negative",
        "Neutral",
        "Positive",
        "Negative",
    ]


def test_pairwise_coupling_matches_least_squares_solution(spark):
    cases = list(itertools.product([1e-7, 0.2, 0.5, 0.9, 1 - 1e-7], repeat=3))
    pairwise_df = make_df(spark, cases, "ab double, ac double, bc double")
    for ab, ac, bc, *actual in pairwise_df.select(
        "*", *couple_pairwise_probabilities([col(name) for name in pairwise_df.columns])
    ).collect():
        residuals = np.array([[1 - ab, -ab, 0], [1 - ac, 0, -ac], [0, 1 - bc, -bc]])
        kkt_matrix = np.block(
            [[residuals.T @ residuals, np.ones((3, 1))], [np.ones(3), 0]]
        )
        assert actual == pytest.approx(
            np.linalg.solve(kkt_matrix, [0, 0, 0, 1])[:3].tolist(), abs=1e-9
        )
        assert min(actual) >= 0


def test_fit_sigmoid_recovers_parameters_and_stays_finite():
    margins = np.linspace(-3, 3, 61)
    positive_counts = 1e6 / (1 + np.exp(-2 * margins + 0.5))
    assert fit_sigmoid(
        margins, positive_counts, 1e6 - positive_counts
    ) == pytest.approx((2, -0.5), abs=1e-4)
    separable_params = fit_sigmoid(
        np.array([-1.0, 1.0]), np.array([0.0, 8.0]), np.array([8.0, 0.0])
    )
    assert separable_params == pytest.approx((np.log(9), 0), abs=1e-6)


def test_first_fit_in_new_process_avoids_openblas_deadlock():
    env_without_thread_limits = {
        name: value
        for name, value in os.environ.items()
        if not name.endswith("_NUM_THREADS")
    }
    command = [sys.executable, "-m", __name__]
    repo_root = Path(__file__).parent.parent
    result = subprocess.run(
        command,
        cwd=repo_root,
        env=env_without_thread_limits,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
