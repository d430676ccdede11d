import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tonemill.llm.passages import find_repeated_passages
from tonemill.llm.spans import remove_spans, select_keyed_texts


def reference_remove_passages(texts, passage_words):
    seen, deduped_texts = set(), []
    for text in texts:
        content = (text or "").encode()
        words, removed_offsets = list(re.finditer(rb"\S+", content.lower())), set()
        for start in range(len(words) - passage_words + 1):
            window = words[start : start + passage_words]
            if (passage := tuple(word[0] for word in window)) in seen:
                removed_offsets.update(range(window[0].start(), window[-1].end()))
            seen.add(passage)
        deduped_texts.append(
            bytes(
                byte
                for offset, byte in enumerate(content)
                if offset not in removed_offsets
            )
        )
    return deduped_texts


def run_passage_removal(spark, texts, passage_words, anchor_words):
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id % 3 = 0"))
    rows = remove_spans(
        docs,
        find_repeated_passages(select_keyed_texts(docs), passage_words, anchor_words),
    ).collect()
    return [
        content
        for _, content in sorted({(row.doc_id, bytes(row.kept)) for row in rows})
    ]


def test_fully_removes_long_duplicate_passages_and_keeps_short_ones(spark):
    shared_words = generate_text(200, 1).split()
    parts = [
        " ".join(shared_words[start : start + count])
        for start, count in [(0, 200), (3, 49), (9, 50), (20, 131)]
    ]
    texts = [
        f"{generate_text(70, 10 + i)} {part}\n{generate_text(70, 20 + i)}"
        for i, part in enumerate(parts)
    ]
    texts += [
        replace_random_words(texts[0], num_edits, num_edits) for num_edits in range(6)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        parts[2].replace(" ", "\n"),
        "la " * 53,
        "tick tock " * 3000,
        generate_text(20_000, 2) * 2,
    ]
    actual = run_passage_removal(spark, texts, 50, 30)
    assert actual == reference_remove_passages(texts, 50)
    assert [len(content.split()) for content in actual[:4]] == [340, 189, 140, 140]


@pytest.mark.parametrize("anchor_words", [1, 4, 9])
def test_small_vocabulary_matches_brute_force_across_anchor_sizes(spark, anchor_words):
    rng = random.Random(anchor_words)
    texts = [" ".join(rng.choices("aAbc", k=rng.randrange(80))) for _ in range(60)]
    assert run_passage_removal(
        spark, texts, 9, anchor_words
    ) == reference_remove_passages(texts, 9)
