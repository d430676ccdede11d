import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tonemill.llm.multiset_hash import (
    LANES,
    apply_edit,
    combine_fingerprints,
    fingerprint,
    estimate_cosine_similarity,
)

PARAGRAPHS = [generate_text(12, seed) for seed in range(200)]


def text(paragraphs):
    return lit("\n".join(paragraphs))


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    a, b = PARAGRAPHS[:2]
    texts = [
        f"{a}\n{b}",
        f"{b}\r\n\n{a}\n",
        f"{a}\n{b}\n{a}",
        f"{a} {b}",
        f"{a}\n" * 2**16,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint")
    rows = sorted(
        docs.union(docs)
        .withColumn("fingerprint", fingerprint("text"))
        .drop("text")
        .collect()
    )
    fingerprints = [row.fingerprint for row in rows[::2]]
    assert rows[::2] == rows[1::2]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[5:8] == [bytes(4 * LANES)] * 3
    )
    assert len(set(fingerprints)) == len(texts) - 3


def test_incremental_edits_and_unions_match_recomputed_fingerprints(spark):
    before = fingerprint(text(PARAGRAPHS[:50]))
    after = fingerprint(text(PARAGRAPHS[10:70]))
    null_text = lit(None).cast("string")
    checks_df = spark.range(1, numPartitions=1).select(
        apply_edit(before, text(PARAGRAPHS[:10]), text(PARAGRAPHS[50:70])) == after,
        apply_edit(null_text.cast("binary"), null_text, text(PARAGRAPHS[:50]))
        == before,
        combine_fingerprints(
            fingerprint(text(PARAGRAPHS[:20])), fingerprint(text(PARAGRAPHS[20:50]))
        )
        == before,
    )
    assert all(checks_df.first())


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    shifts = [0, 25, 50, 100]
    rows = [
        (shift, "\n".join(PARAGRAPHS[:100]), "\n".join(PARAGRAPHS[shift : shift + 100]))
        for shift in shifts
    ]
    pairs_df = table(
        spark,
        [*rows, (200, None, ""), (300, "", "words")],
        "no int, one string, other string",
    )
    similarities = [
        row[1]
        for row in sorted(
            pairs_df.select(
                "no",
                estimate_cosine_similarity(fingerprint("one"), fingerprint("other")),
            ).collect()
        )
    ]
    assert similarities[1:4] == pytest.approx([0.75, 0.5, 0], abs=0.2)
    assert (similarities[0], *similarities[4:]) == (1, 1, 0)


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
