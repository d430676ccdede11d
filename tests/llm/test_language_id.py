import random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, table, with_conflicting_columns
from tonemill.llm.frames import read_table
from tonemill.llm.language_id import train_language_identifier
from tonemill.llm.queries import predicted_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"ka": ["ka", "ki", "to", "ru", "ne"], "zo": ["zo", "bé", "ul", "wy", "ог"]}


def generate_language_text(lang, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_language_text(lang, 80, i), lang)
        for i, lang in enumerate(["ka", "zo", "zo"] * 10)
    ]
    rows += [
        (90, None, "ka"),
        (91, "123", "digits"),
        (92, "unlabelled words", None),
        (None, "kaki", "ka"),
        rows[0],
    ]
    return train_language_identifier(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "word", "count")
    )


def test_identifies_language_of_held_out_documents(spark, small_tables):
    scored_df = predicted_languages(spark, small_tables).join(
        read_table(spark, small_tables, "documents"), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    accuracy, reject_rate = (
        scored_df.filter("held_out")
        .agg(avg(is_correct), avg(col("rejected").cast("int")))
        .first()
    )
    assert accuracy > 0.98 and reject_rate < 0.02


def test_scores_full_text_and_rejects_low_margin_predictions(spark, identifier):
    texts = [
        generate_language_text("ka", 10, 100).upper(),
        f"{generate_language_text('ka', 300, 101)} {generate_language_text('zo', 100_000, 102)}",
        f"{generate_language_text('ka', 100, 103)} {generate_language_text('zo', 90, 104)}",
        "qqfx jjvd",
    ]
    rows = sorted(
        identifier.predict(documents(spark, texts), min_margin=0.15).collect()
    )
    assert [row.rejected for row in rows] == [False, False, True, True]
    assert [row.lang_pred for row in rows[:2]] == ["ka", "zo"]
    assert (rows[3].lang_pred, rows[3].score) == ("zo", 0)


def test_handles_non_alphabetic_text_duplicate_rows_and_conflicting_columns(
    spark, identifier
):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 !? 😀", generate_language_text("ka", 9, 1)]),
        "score",
        "fields",
    )
    rows = sorted(
        identifier.predict(docs.union(docs)).collect(), key=lambda row: row.doc_id
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:6]] == [
        ("und", 0, True)
    ] * 6
    assert rows[6] == rows[7] and rows[6].fields == "extra" and 0 < rows[6].score <= 1
    assert (
        identifier.drop_rejected(docs).collect() == docs.filter("doc_id = 3").collect()
    )
    assert list(identifier.dictionaries) == ["zo", "ka"]
    assert identifier.predict(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([(1, generate_language_text("ka", 500, 1), "ka")], "ka")],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    identifier = train_language_identifier(table(spark, rows, LABELLED_SCHEMA))
    row = identifier.predict(
        documents(spark, [generate_language_text("ka", 20, 2)])
    ).first()
    assert (row.lang_pred, row.rejected) == (expected, expected == "und")
