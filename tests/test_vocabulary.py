from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.samples import make_labelled_df, make_review_rows, rows
from tonemill.functions.text import Analyzer
from tonemill.operators.vocabulary import BroadcastVocabulary, Vocabulary
from tonemill.plans import text, traffic

TEXTS = [
    "good good cable",
    "bad cable",
    "Good, sound!",
    "the 123",
    None,
    "ｚｚ 𐐀𐐀 " + "long" * 30,
    "bad cable",
]


def _make_documents_df(spark, texts):
    return make_labelled_df(spark, make_review_rows((text, 5.0) for text in texts))


def test_vectors_match_brute_force(spark, either_size):
    documents = _make_documents_df(spark, TEXTS)
    vocabulary = Vocabulary.fit(documents, Analyzer(("the",)))
    assert isinstance(vocabulary, BroadcastVocabulary) == (either_size == "broadcast")
    terms, matrix = brute_force.tfidf(TEXTS, {"the"})
    term_vectors = rows(
        vocabulary.spell(vocabulary.vectorize(documents), "review_id"),
        "review_id",
        "indices",
        "weights",
    )
    assert vocabulary.size == len(terms)
    for (_, actual_terms, weights), expected in zip(term_vectors, matrix, strict=True):
        assert actual_terms == [term for term, weight in zip(terms, expected) if weight]
        assert weights == pytest.approx(expected[expected > 0].tolist())


def test_unknown_terms_are_dropped_before_normalization(spark, either_size):
    vocabulary = Vocabulary.fit(_make_documents_df(spark, TEXTS), Analyzer())
    vectors = vocabulary.vectorize(
        _make_documents_df(spark, ["cable zzz CABLE", "zzz"])
    )
    assert rows(vectors, "indices", "counts", "weights") == [
        ([], [], []),
        ([0], [2], [1.0]),
    ]


@pytest.mark.parametrize("texts", [[None, "1 2"], []])
def test_corpus_without_terms_yields_empty_vectors(spark, texts):
    documents = _make_documents_df(spark, texts)
    vocabulary = Vocabulary.fit(documents, Analyzer())
    assert rows(vocabulary.vectorize(documents), "weights") == [([],)] * len(texts)
    assert (
        rows(vocabulary.entries(vocabulary.vectorize(documents), ["review_id"])) == []
    )


def test_estimated_vocabulary_size(spark, small_tables):
    stop_words = brute_force.stop_words(small_tables)
    documents = defaultdict(list)
    for review in brute_force.read_table(small_tables, "reviews"):
        for sentiment in ("All", brute_force.label(review["overall"])):
            documents[sentiment].append(
                brute_force.terms(review["review_text"], stop_words)
            )
    actual = text.approx_vocabulary_size(spark, small_tables).collect()
    assert sorted(row.sentiment for row in actual) == sorted(documents)
    for row in actual:
        terms = [term for document in documents[row.sentiment] for term in document]
        assert (row.review_count, row.term_count) == (
            len(documents[row.sentiment]),
            len(terms),
        )
        assert row.distinct_terms == pytest.approx(len(set(terms)), rel=0.03)


def test_frequent_unknown_terms(spark, small_tables):
    known_terms = {
        row["term"]
        for row in brute_force.read_table(small_tables, "model_terms")
        if row["model_name"] == "live"
    }
    ignored_terms = known_terms | brute_force.stop_words(small_tables)
    messages = brute_force.read_valid_messages(small_tables).values()
    counts = Counter(
        term
        for message in messages
        for term in brute_force.terms(message["reviewText"], ignored_terms)
    )
    total = counts.total()
    actual = traffic.approx_frequent_unknown_terms(spark, small_tables).collect()
    assert (
        {row.term for row in actual}
        >= {term for term, count in counts.items() if count >= 0.002 * total}
        > set()
    )
    for row in actual:
        assert row.unknown_total == total
        assert (
            counts[row.term] >= 0.001 * total >= abs(row.occurrences - counts[row.term])
        )
