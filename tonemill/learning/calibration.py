"""Probability calibration for a one-vs-one SVM using Platt scaling (Platt 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    sinh,
)

from tonemill.functions.decisions import (
    couple_pairwise_probabilities,
    majority_vote_label,
)
from tonemill.functions.labels import LABELS, probability_column
from tonemill.functions.text import Analyzer
from tonemill.learning.fitting import fit_linear
from tonemill.learning.model import PairwiseSvm
from tonemill.learning.objectives import label_pairs, one_vs_one
from tonemill.operators.splitting import Split
from tonemill.operators.vocabulary import Vocabulary

PLATT_FOLDS = 5

# Equal-width bins in asinh(margin) give high resolution near the decision boundary with few bins overall.
_BINS_PER_UNIT = 1000
_MIN_PROBABILITY = 1e-7
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class CalibratedSvm(PairwiseSvm):
    """An SVM with a calibration sigmoid (slope and offset) for each label pair's margin."""

    sigmoids: Sequence[tuple[float, float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add class probabilities and a majority-vote ``prediction``, which may not be the most probable class."""
        margins = col("scores")
        pairwise_probs = {}
        for pair_index, (slope, offset) in enumerate(self.sigmoids):
            probability = greatest(
                1 / (1 + exp(-slope * margins[pair_index] - offset)),
                lit(_MIN_PROBABILITY),
            )
            pairwise_probs[f"_pair{pair_index}"] = least(
                probability, lit(1 - _MIN_PROBABILITY)
            )
        class_probs = dict(
            zip(
                self.labels,
                couple_pairwise_probabilities([col(name) for name in pairwise_probs]),
            )
        )
        scored = self.scorer.with_scores(df).withColumns(pairwise_probs)
        return scored.select(
            *df.columns,
            majority_vote_label(self.labels, margins).alias("prediction"),
            *[
                class_probs.get(label, lit(0.0)).alias(probability_column(label))
                for label in LABELS
            ],
        )


def fit_sigmoid(
    margins: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid to the class counts at each margin and return its slope and offset.

    The pair's first label is the positive class. Targets are smoothed away from 0 and 1, so the
    slope is finite even if the classes are separable.
    """
    total_counts = pos_counts + neg_counts
    targets = pos_counts * (pos_counts.sum() + 1) / (
        pos_counts.sum() + 2
    ) + neg_counts / (neg_counts.sum() + 2)
    design = np.array([margins, np.ones(len(margins))])

    def loss(parameters: np.ndarray) -> float:
        logits = parameters @ design
        return total_counts @ np.logaddexp(0, logits) - targets @ logits

    parameters = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(parameters @ design / 2)) / 2
        hessian = (
            design * (total_counts * probabilities * (1 - probabilities)) @ design.T
        )
        step = np.linalg.lstsq(
            hessian, design @ (total_counts * probabilities - targets)
        )[0]
        while loss(parameters - step) > loss(parameters):
            step /= 2
        parameters -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(parameters[0]), float(parameters[1])


def train_calibrated_svm(
    split: Split, analyzer: Analyzer, folds: int = PLATT_FOLDS
) -> CalibratedSvm:
    """Fit an SVM on the training set and calibrate it on out-of-fold margins. Requires a ``fold`` column.

    The final and per-fold classifiers are fitted in the same passes over the data.
    """
    labels = sorted(split.train_sizes)
    pairs = label_pairs(labels)
    vocabulary = Vocabulary.fit(split.train, analyzer)
    objectives = [
        objective
        for fold in (None, *range(folds))
        for objective in one_vs_one(labels, held_out=fold)
    ]
    scorer = fit_linear(
        vocabulary.vectorize(split.train), vocabulary, objectives, group=col("fold")
    )

    out_of_fold_margins = F.slice(
        "scores", (col("fold") + 1) * len(pairs) + 1, len(pairs)
    )
    label_matches = [
        array(*map(lit, label_by_pair))[col("pair")] == col("sentiment")
        for label_by_pair in zip(*pairs)
    ]
    histogram = (
        scorer.with_scores(split.train)
        .select("sentiment", posexplode(out_of_fold_margins).alias("pair", "margin"))
        .where(label_matches[0] | label_matches[1])
        .groupBy(
            "pair",
            sinh(rint(asinh("margin") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias(
                "margin"
            ),
        )
        .agg(
            count_if(label_matches[0]).alias("firsts"),
            count_if(label_matches[1]).alias("seconds"),
        )
        .toArrow()
        .sort_by("margin")
        .to_pandas()
    )
    bins_by_pair = [
        histogram.loc[histogram["pair"] == i, ["margin", "firsts", "seconds"]]
        for i in range(len(pairs))
    ]
    return CalibratedSvm(
        scorer.outputs(0, len(pairs)),
        labels,
        [fit_sigmoid(*bins.to_numpy().T) for bins in bins_by_pair],
    )
