import json
import random
import time
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.samples import (
    make_df,
    once,
    make_page_html,
    make_review_html,
    rows,
    make_keyword_model,
)
from tonemill.learning.storage import load_catalog_model
from tonemill.operators.page_markup import BODY_CLASSES, find_product_id, find_reviews
from tonemill.plans import feeds, monitoring, pages
from tonemill.sources.stores import Collection
from tonemill.sources.tables import Tables
from tonemill.streaming.page_feed import PAGE_REVIEW_SCHEMA, score_new_reviews

# All markup in this file is synthetic, and much of it is deliberately malformed.
REVIEW_TAG = '<li class="review aok-relative">'
BODY_TAG = f'<div class="{BODY_CLASSES}">'
TITLE_TAG = '<a data-hook="review-title">'


def _extract_review_texts(html: str) -> list[str | None]:
    return [review["review_text"] for review in find_reviews(html)["reviews"]]


def test_extracts_review_fields():
    block = f"""{REVIEW_TAG}<span class="a-profile-name">&nbsp;Sam </span>
        {TITLE_TAG}<span>5 stars</span><span> Small &amp; <i>very</i> sturdy </span></a>
        <span class="review-date-help">Useful?</span><span class="muted review-date">3 May 2024</span>
        {BODY_TAG}<span>Works well. <br> No <!-- edited --> noise, 1 < 2.</span><span>More</span></div></li>"""
    review = {
        "customer_name": "Sam",
        "review_date": "3 May 2024",
        "review_title": "Small & very sturdy",
        "review_text": "Works well.Nonoise, 1 < 2.",
    }
    assert find_reviews(make_page_html("B7", block)) == {
        "asin": "B7",
        "block_count": 1,
        "reviews": [review],
    }


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, ""),
        ("<INPUT value=' A&amp;B ' name=ASIN ID=ASIN />", " A&B "),
        (
            '<input name="ASIN" value="list"><input title="a > b" id="ASIN" name="ASIN" value="B">',
            "B",
        ),
        ('<input id="ASIN" name="ASIN">' + make_page_html("later"), ""),
        ('<input id="asin" name="asin" value="B">', ""),
        (
            f"<!-- {make_page_html('no')} --><script>'{make_page_html('no')}'</SCRIPT>{make_page_html('B')}",
            "B",
        ),
        (f"<!-- {make_page_html('no')}", ""),
        *(
            (f"{comment}{make_page_html('B')}<!-- -->", "B")
            for comment in ("<!-->", "<!--->", "<!-- a --!>")
        ),
        ('<input id="ASIN" name="ASIN" value="cut', ""),
    ],
)
def test_extracts_product_id(html, expected):
    assert find_product_id(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            make_review_html("a")
            + f"{REVIEW_TAG}{BODY_TAG}bare</div></li>"
            + make_review_html("c"),
            ["a"],
        ),
        (
            make_review_html("a")
            + f"{REVIEW_TAG}{TITLE_TAG}bare</a></li>"
            + make_review_html("c"),
            ["a"],
        ),
        (f"{REVIEW_TAG}</li>{REVIEW_TAG}{BODY_TAG}<span/></div></li>", [None, ""]),
        (make_review_html().replace("review aok-relative", "aok-relative review"), []),
        (make_review_html().replace("aok-relative", "aok-relative promoted"), []),
        (
            make_review_html("a").replace('li class="review ', 'LI CLASS=" review \t'),
            ["a"],
        ),
        (f"<ul>{REVIEW_TAG}{BODY_TAG}<span>open</ul>outside", ["open"]),
        (f"{REVIEW_TAG}{BODY_TAG}<span>cut <b title='", ["cut"]),
        (make_review_html("a<style>b</style><![odd c>d"), ["ad"]),
        (
            make_review_html("&#" + "9" * 5000 + ";&#65;"),
            ["\N{REPLACEMENT CHARACTER}A"],
        ),
    ],
)
def test_handles_malformed_review_blocks(html, expected):
    assert _extract_review_texts(html) == expected


@pytest.mark.parametrize("comment", ["<!-- <span> -->", "<!-- <span> --!>", "<!-->"])
def test_parser_matches_tree_based_reference_on_fuzzed_html(comment):
    fragments = [
        REVIEW_TAG,
        REVIEW_TAG,
        BODY_TAG,
        TITLE_TAG,
        "<span>",
        "<span>",
        "<span/>",
        "<div>",
        "<ul>",
        "<br>",
        comment,
    ]
    fragments += [
        '<span class="x a-profile-name">',
        "<SPAN class=review-date>",
        "<script><li></script>",
        make_page_html("B"),
    ]
    fragments += [
        "</li>",
        "</div>",
        "</a>",
        "</span>",
        "</span>",
        "</ul>",
        "</p>",
        " one ",
        "two &lt; ",
        "\n",
    ]
    rng = random.Random(11)
    for _ in range(3000):
        html = "".join(rng.choices(fragments, k=30))
        actual = find_reviews(html)
        reviews = [tuple(review.values()) for review in actual["reviews"]]
        # All three forms close an HTML comment, but older versions of html.parser only recognize the first.
        expected = brute_force.parse_page(html.replace(comment, "<!-- <span> -->"))
        assert (actual["asin"], actual["block_count"], reviews) == expected, html


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        "<script ",
        "<script>",
        "<div>",
        "</p>",
        "<a b='",
        "&#",
        REVIEW_TAG,
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    find_reviews(piece * 50_000)
    assert time.perf_counter() - start_time < 5


@pytest.fixture(scope="module")
def stored(small_tables):
    """Return ``(page, asin, block count, reviews)`` for each stored page."""
    page_rows = brute_force.read_table(small_tables, "product_pages")
    return [(row, *brute_force.parse_page(row["html"])) for row in page_rows]


@pytest.fixture(scope="module")
def extracted(stored):
    """Return ``(page id, review number, asin, name, date, title, text)`` for each review on the stored pages."""
    return sorted(
        (row["page_id"], review_no, asin, *review)
        for row, asin, _, reviews in stored
        for review_no, review in enumerate(reviews)
    )


@pytest.fixture(scope="module")
def served_label(spark, small_tables, stored):
    texts_df = make_df(
        spark,
        list({review[3:] for *_, reviews in stored for review in reviews}),
        "review_text string",
    )
    return dict(
        rows(
            load_catalog_model(Tables(spark, small_tables)).predict(texts_df),
            "review_text",
            "prediction",
        )
    )


def test_extracts_product_ids_and_reviews_from_stored_pages(
    spark, small_tables, stored, extracted
):
    expected_ids = sorted((row["page_id"], asin) for row, asin, *_ in stored)
    assert rows(pages.extract_product_id(spark, small_tables)) == expected_ids
    assert rows(pages.extract_reviews(spark, small_tables)) == extracted


def test_daily_extraction_health_metrics(spark, small_tables, stored):
    daily_counts = defaultdict(lambda: np.zeros(6, int))
    for row, asin, block_count, reviews in stored:
        dropped_count = block_count - len(reviews)
        daily_counts[row["fetched_at"].date()] += [
            1,
            asin == "",
            block_count == 0,
            dropped_count > 0,
            len(reviews),
            dropped_count,
        ]
    assert rows(pages.page_extraction_health(spark, small_tables)) == sorted(
        (day, *counts) for day, counts in daily_counts.items()
    )


def test_sentiment_counts_use_latest_page_per_product(
    spark, small_tables, stored, served_label
):
    latest_by_asin = {}
    for row, asin, _, reviews in sorted(
        stored, key=lambda item: (item[0]["fetched_at"], item[0]["page_id"])
    ):
        label_counts = Counter(served_label[review[3]] for review in reviews)
        latest_by_asin[asin] = (
            asin,
            row["page_id"],
            row["fetched_at"],
            *[label_counts[label] for label in (*brute_force.LABELS, "")],
        )
    assert rows(pages.latest_page_sentiment(spark, small_tables)) == sorted(
        row for row in latest_by_asin.values() if row[0]
    )


def test_published_page_reviews_are_keyed_by_product(spark, small_tables, stored):
    actual = [
        (*row[:-1], json.loads(row[-1]))
        for row in rows(feeds.publish_page_reviews(spark, small_tables))
    ]
    assert actual == sorted(
        (
            row["page_id"],
            review_no,
            asin,
            text,
            asin or "unknown",
            {"asin": asin, "reviewText": text},
        )
        for row, asin, _, reviews in stored
        for review_no, (*_, text) in enumerate(reviews)
    )


def test_page_reviews_are_scored_and_exported(
    spark, small_tables, extracted, served_label
):
    actual = feeds.pages_to_results(spark, small_tables).collect()
    expected = [
        (asin, text, served_label[text])
        for _, _, asin, *_, text in extracted
        if asin and text
    ]
    assert sorted(
        (row.asin, row.review_text, row.prediction) for row in actual
    ) == sorted(expected)
    assert len({uuid.UUID(row.id) for row in actual}) == len(actual)
    assert all(row.processing_time for row in actual)


def test_reviews_from_polled_pages_are_deduplicated(
    spark, small_tables, stored, served_label
):
    distinct_reviews = {
        (asin, *review)
        for _, asin, _, reviews in stored
        for review in reviews
        if asin and review[3]
    }
    actual = rows(monitoring.stream_new_page_reviews(spark, small_tables))
    assert Counter(actual) == Counter(
        (*review, served_label[review[-1]]) for review in distinct_reviews
    )


def test_deduplication_state_persists_across_restart(spark, tmp_path):
    page_store = Collection(spark, f"{tmp_path}/pages", "html string")
    review_store = Collection(spark, f"{tmp_path}/reviews", PAGE_REVIEW_SCHEMA)
    anonymous_review = make_review_html("bad", None)
    named_review = make_review_html("bad")
    first = [
        make_page_html("A", anonymous_review, anonymous_review),
        make_page_html("", named_review),
    ]
    second = [
        make_page_html("A", named_review, anonymous_review),
        make_page_html("B", anonymous_review),
    ]
    for batch in (first, second):
        page_store.write(make_df(spark, [(html,) for html in batch], "html string"))
        score_new_reviews(
            page_store.stream(), make_keyword_model(spark), review_store, once(tmp_path)
        )
    actual = rows(review_store.read(), "asin", "customer_name", "prediction")
    assert actual == [
        ("A", None, "Negative"),
        ("A", "Sam", "Negative"),
        ("B", None, "Negative"),
    ]
