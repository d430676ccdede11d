import random

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import table, with_conflicting_columns
from tonemill.llm.queries import HIGHEST_INNER_PRODUCTS_SQL, nearest_embeddings
from tonemill.llm.vector_search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_search(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_nearest_embeddings_match_reference_sql(spark, small_tables):
    assert_matches_sql(
        nearest_embeddings(spark, small_tables),
        HIGHEST_INNER_PRODUCTS_SQL,
        small_tables,
    )


@pytest.mark.parametrize(
    ("largest", "block_bytes"), [(1, 1 << 20), (200, 4000), (2**28, 1 << 20)]
)
def test_search_matches_brute_force_with_ties_duplicates_and_large_scores(
    spark, largest, block_bytes
):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(21)] for _ in range(2000)]
    rows = list(
        enumerate([*vectors, *[vectors[0]] * 1000, [0] * 21, [], vectors[1][:5]], -40)
    )
    queries = rows[::40] + rows[-3:]
    actual_df = top_inner_products(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        3,
        block_bytes=block_bytes,
    )
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_search(dict(queries).items(), rows, 3)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [3e38, 0.0],
        [1e12, 0.0],
    ]
    rows = [
        *enumerate([[0.5, -0.001], [1.0, 1.0], *invalid_vectors]),
        (1, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<float>"), "score", "mass"
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 256))
    score = 128 * 256 - 256
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, 5).collect())
    ) == [(0, 1, 1, score), (1, 1, 0, score)]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()
