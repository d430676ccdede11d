"""The insults in these texts are made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tonemill.llm.frames import read_table
from tonemill.llm.queries import toxicity_scores
from tonemill.llm.toxicity import train_toxicity_model
from tonemill.llm.toxicity_features import FEATURES, dense_features, plain_words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def features(*texts):
    rows = dense_features(
        pa.array(texts, pa.string()), {"grolp": 2.0, "snar*": 3.0}
    ).to_pylist()
    return [dict(zip(FEATURES, row, strict=True)) for row in rows]


def test_normalizes_obfuscated_words():
    assert plain_words(pa.array(["ID10T! i.d.i.o.t (l0$er) it's"])).to_pylist() == [
        ["idiot", "idiot", "loser", "its"]
    ]


def test_features_match_hand_computed_values():
    (actual,) = features("YOU are a gr0lp, snarky idiot!!")
    assert actual == pytest.approx(
        {
            "lexicon_density": 2 / 6,
            "insult_density": 1 / 6,
            "swearing_density": 0,
            "second_person_density": 1 / 6,
            "shouting_rate": 1 / 6,
            "obfuscation_rate": 1 / 6,
            "capitals_rate": 3 / 26,
            "punctuation_rate": 3 / 26,
            "exclamation_rate": 2 / 26,
            "lexicon_hits": 2,
            "lexicon_strength": 3,
            "second_person_proximity": 1 / 3,
            "log_words": 1.791759,
        }
    )


def test_features_do_not_leak_across_adjacent_texts():
    rows = features("thank you", "grolp", None, "", "you")
    assert [row["second_person_proximity"] for row in rows] == [0] * 5
    assert rows[2] == rows[3] == dict.fromkeys(FEATURES, 0)


def test_classifies_held_out_documents(spark, small_tables):
    scored_df = toxicity_scores(spark, small_tables).join(
        read_table(spark, small_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.7


def test_learns_new_toxic_terms_and_scores_edge_cases(spark):
    texts = [
        f"{generate_text(30, doc_id)} {'grolpish snarfle' * (doc_id % 4 == 0)}"
        for doc_id in range(160)
    ] + [None]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)] + [
        (0, 1),
        (160, 0),
        (999, 1),
        (3, None),
        (None, 1),
    ]
    model = train_toxicity_model(
        documents(spark, texts), table(spark, labels, LABEL_SCHEMA), sample_rows=150
    )
    unseen_texts = [
        f"{generate_text(30, 500)} GR0LPING snarfle!",
        f"{generate_text(30, 501)} grolpish snarfle",
    ]
    unseen_texts += [generate_text(50_000, 502), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        documents(spark, unseen_texts),
        "score",
        "dense",
        "raw",
        "features",
        "prediction",
    )
    scored_df = model.score(docs_df.union(docs_df))
    rows = sorted(scored_df.collect(), key=lambda row: row.doc_id)
    assert scored_df.columns == docs_df.columns and rows[::2] == rows[1::2]
    assert [row.score >= 0.5 for row in rows[::2]] == [True, True] + [False] * (
        len(unseen_texts) - 2
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["plain words", "more words"])
    assert {
        row.score
        for row in train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    } == {0}
