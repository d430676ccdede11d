import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tonemill.llm.minhash import Banding
from tonemill.llm.repeated_paragraphs import ParagraphRules, remove_repeated_paragraphs


def reference_remove_paragraphs(texts):
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (i, j)
        for i, lines in enumerate(doc_lines)
        for j, line in enumerate(lines)
        if line.encode().split()
    ]
    shingle_sets = [set(brute_force.shingles(doc_lines[i][j], 5)) for i, j in positions]
    roots = brute_force.connected_components(
        shingle_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )
    for paragraph_index, (i, j) in enumerate(positions):
        if roots[paragraph_index] != paragraph_index:
            doc_lines[i][j] = ""
    return list(map("\n".join, doc_lines))


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = Banding.for_recall(0.8, 0.999, 64)
    hashes = np.random.default_rng(0).integers(0, 2**63, (4000, 50)).astype(np.uint64)
    left, right = (
        banding.keys(part.ravel(), np.arange(4000) * 45)
        for part in (hashes[:, :45], hashes[:, 5:])
    )
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.1) < 0.01
    assert (left == right).any(axis=1).mean() >= 0.997
    assert not (left[1:] == right[:-1]).any()


@pytest.mark.parametrize("tile_size", [1000, 4])
def test_removal_matches_brute_force_with_and_without_oversized_buckets(
    spark, tile_size
):
    chain = [generate_text(80, 0)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 1, seed))
    variants = [
        replace_random_words(
            generate_text(60 + 30 * (seed % 2), 1 + seed % 2), seed % 5, seed
        )
        for seed in range(90)
    ]
    texts = [
        f"{generate_text(35, 100 + i)}\nall rights reserved\n{line}"
        for i, line in enumerate(chain[::-1] + variants)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join([generate_text(30, 5), generate_text(29, 6)] * 2),
        generate_text(30_000, 7),
        replace_random_words(generate_text(30_000, 7), 9, 8),
    ]
    rules = ParagraphRules(passage_words=None, tile_size=tile_size)
    rows = sorted(remove_repeated_paragraphs(documents(spark, texts), rules).collect())
    assert [row.kept for row in rows] == reference_remove_paragraphs(texts)
    assert sum("all rights reserved" in row.kept for row in rows) == 1
    removed_per_doc = [
        {row.text.encode()[start:end] for start, end in row.removed} for row in rows
    ]
    assert (
        30
        < sum(bool(removed - {b"all rights reserved"}) for removed in removed_per_doc)
        < 90
    )


def test_keeps_only_first_occurrence_of_short_paragraphs(spark):
    lines = [generate_text(count, count) for count in range(1, 30)]
    near_duplicates = [f"{generate_text(count, count)} more" for count in (9, 15, 28)]
    distinct_texts = [
        "a b c",
        "a b b c",
        "c b a",
        "a b",
        "a",
        "a a",
        f"{generate_text(4, 4)} more",
        f"{generate_text(7, 7)} more",
    ]
    texts = [
        "\n".join(lines),
        *lines,
        *near_duplicates,
        *distinct_texts,
        "A  b\tC",
        "x y\nx y",
    ]
    rows = sorted(remove_repeated_paragraphs(documents(spark, texts)).collect())
    assert [row.kept for row in rows] == [
        texts[0],
        *[""] * len(lines + near_duplicates),
        *distinct_texts,
        "",
        "x y\n",
    ]


def test_keeps_only_first_occurrence_of_passage_shared_by_distinct_paragraphs(spark):
    passage = generate_text(50, 1)
    contexts = [
        (generate_text(100, seed), generate_text(100, seed + 50))
        for seed in range(10, 30)
    ]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts] + [
        generate_text(200, 2)
    ]
    first_row, *later_rows, unrelated_row = sorted(
        remove_repeated_paragraphs(documents(spark, texts)).collect()
    )
    assert first_row.kept == texts[0] and unrelated_row.kept == texts[-1]
    for row, (prefix, suffix) in zip(later_rows, contexts[1:], strict=True):
        assert row.kept == f"{prefix}  {suffix}"


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(60, 1)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (5, replace_random_words(text, 1, 2)),
        (6, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "node",
        "cluster",
        "bands",
        "removed",
        "kept",
    )
    deduped_df = remove_repeated_paragraphs(docs)
    assert deduped_df.columns == docs.columns
    actual = sorted((row.doc_id or 0, row.kept) for row in deduped_df.collect())
    assert actual == [(0, text), (3, text), (3, text), (5, ""), (6, "")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).isEmpty()
