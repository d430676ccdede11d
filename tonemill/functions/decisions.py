"""Convert linear classifier scores to labels and probabilities."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, exp, greatest, lit


def argmax_label(labels: Sequence[str], scores: Column) -> Column:
    """Return the label with the highest score in an array; ties resolve to the first label."""
    return array(*map(lit, labels))[array_position(scores, array_max(scores)) - 1]


def softmax(scores: Column, num_classes: int) -> list[Column]:
    """Return class probabilities proportional to ``exp(score)``."""
    max_score = array_max(scores)
    exp_scores = [exp(scores[index] - max_score) for index in range(num_classes)]
    total = sum(exp_scores[1:], exp_scores[0])
    return [value / total for value in exp_scores]


def majority_vote_label(labels: Sequence[str], margins: Column) -> Column:
    """Return the one-vs-one majority vote over the sorted labels; ties resolve to the first label.

    A positive margin votes for the first label of its pair, and any other for the second.
    """
    votes = {label: lit(0) for label in labels}
    for index, (first, second) in enumerate(itertools.combinations(labels, 2)):
        vote_for_first = (margins[index] > 0).cast("int")
        votes[first] += vote_for_first
        votes[second] += 1 - vote_for_first
    return argmax_label(labels, array(*votes.values()))


def couple_pairwise_probabilities(pairwise_probs: Sequence[Column]) -> list[Column]:
    """Combine each pair's first-label probability into one distribution over two or three labels.

    With ``r[i][j]`` the probability of ``i`` against ``j``, the result minimises the sum over pairs of
    ``(r[j][i] * p[i] - r[i][j] * p[j]) ** 2`` (second method of Wu, Lin and Weng 2004). The solution
    is proportional to the row sums of the adjugate of that quadratic form's matrix.
    """
    if len(pairwise_probs) == 1:
        return [pairwise_probs[0], 1 - pairwise_probs[0]]
    ab, ac, bc = pairwise_probs
    ba, ca, cb = 1 - ab, 1 - ac, 1 - bc
    a = ba * ba + ca * ca
    b = ab * ab + cb * cb
    c = ac * ac + bc * bc
    x, y, z = ab * ba, ac * ca, bc * cb
    cofactor_ab = x * c + y * z
    cofactor_ac = y * b + x * z
    cofactor_bc = z * a + x * y
    weights = [
        b * c - z * z + cofactor_ab + cofactor_ac,
        a * c - y * y + cofactor_ab + cofactor_bc,
        a * b - x * x + cofactor_ac + cofactor_bc,
    ]
    weights = [greatest(weight, lit(0.0)) for weight in weights]
    return [weight / (weights[0] + weights[1] + weights[2]) for weight in weights]
