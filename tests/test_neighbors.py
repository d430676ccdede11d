import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType

from tests.brute_force import LABELS, Corpus
from tests.samples import make_df, make_labelled_df, make_review_rows, rows
from tonemill.functions.text import Analyzer
from tonemill.operators.sparse_vectors import interpolate
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import materialize


def _make_edge_case_reviews() -> list[dict]:
    """Build reviews with many duplicates, zero vectors, scalar multiples, unshared terms and a three-row class."""
    rng = random.Random(2)
    words = [first + second for first in "abcdefgh" for second in "klmnopqr"]

    def generate_texts(count: int) -> list[str]:
        weights = [1 / rank for rank in range(1, len(words) + 1)]
        return [
            " ".join(rng.choices(words, weights, k=rng.randint(1, 9)))
            for _ in range(count)
        ]

    negative = [
        *generate_texts(110),
        *["ak al"] * 60,
        *["ak ak al al"] * 3,
        None,
        "",
        "!!",
        "lonely",
        "solitary",
    ]
    positive = [*generate_texts(90), "unique", "singular"]
    texts_by_rating = {1.0: negative, 5.0: positive, 3.0: ["ak", None, "zz"]}
    reviews = [
        (text, rating) for rating, texts in texts_by_rating.items() for text in texts
    ]
    rng.shuffle(reviews)
    return make_review_rows(reviews)


def _vectorize_reviews(spark, reviews):
    labelled_df = make_labelled_df(spark, reviews)
    return materialize(Vocabulary.fit(labelled_df, Analyzer()).vectorize(labelled_df))


def _collect_neighbor_lists(pairs_df) -> dict[int, list[tuple[float, int]]]:
    neighbors_by_id = defaultdict(list)
    for review_id, rank, _, neighbor_id, distance in rows(pairs_df):
        neighbors_by_id[review_id].append((distance, neighbor_id))
        assert rank == len(neighbors_by_id[review_id])
    return dict(neighbors_by_id)


def _assert_neighbors_close_to_exact(
    actual: dict, corpus: Corpus, labels: list[str]
) -> None:
    exact = corpus.neighbors(labels)
    assert actual.keys() == exact.keys()
    for review_id, matches in actual.items():
        assert matches == sorted(matches)
        assert (
            len({neighbor_id for _, neighbor_id in matches} - {review_id})
            == len(matches)
            == len(exact[review_id])
        )
        for distance, neighbor_id in matches:
            assert corpus.label_of[neighbor_id] == corpus.label_of[review_id]
            assert distance == pytest.approx(
                corpus.squared_distance(review_id, neighbor_id), abs=1e-9
            )
    for label in labels:
        review_ids = [
            review_id for review_id in exact if corpus.label_of[review_id] == label
        ]
        actual_total, exact_total = (
            sum(
                match[0] ** 0.5
                for review_id in review_ids
                for match in neighbors[review_id]
            )
            for neighbors in (actual, exact)
        )
        assert actual_total <= 1.1 * exact_total


@pytest.fixture(scope="module")
def corpus(small_tables):
    return Corpus.of(small_tables)


@pytest.fixture(scope="module")
def awkward(spark):
    return Corpus(_make_edge_case_reviews()), _vectorize_reviews(
        spark, _make_edge_case_reviews()
    )


def test_interpolation_drops_zero_entries(spark):
    pairs = [
        ([1, 5], [0.6, 0.8], [2, 5], [0.8, 0.6], 0.5),
        ([], [], [], [], 0.5),
        ([3], [1.0], [1], [1.0], 0.0),
    ]
    endpoints_df = make_df(
        spark,
        pairs,
        "a array<bigint>, x array<double>, b array<bigint>, y array<double>, gap double",
    )
    interpolated_df = endpoints_df.select(
        interpolate(("a", "x"), ("b", "y"), "gap", LongType()).alias("vector")
    ).select("vector.*")
    assert rows(interpolated_df) == [
        ([], []),
        ([1, 2, 5], [0.3, 0.4, 0.7]),
        ([3], [1.0]),
    ]
