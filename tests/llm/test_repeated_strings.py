import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tonemill.llm.repeated_strings import remove_repeated_strings
from tonemill.llm.suffix_array import longest_previous_factors, find_previous_smaller


def reference_remove_strings(texts, min_bytes):
    seen = set()
    for content in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(content[start : start + min_bytes])
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], deduped


@settings(max_examples=100)
@given(st.lists(st.integers(0, 99), max_size=70, unique=True))
def test_finds_previous_smaller_values(values):
    expected = [
        next((v for v in reversed(values[:i]) if v < current), -1)
        for i, current in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values, np.int64)).tolist() == expected


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=25).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_longest_previous_factors_match_brute_force(content, depth):
    starts = range(len(content) - depth + 1)
    lcp_lengths = [
        [
            len(os.path.commonprefix([content[i : i + depth], content[j:]]))
            for j in range(i)
        ]
        for i in starts
    ]
    actual = longest_previous_factors(
        np.frombuffer(content, np.uint8), np.array(starts, np.int64), depth
    )
    assert actual.tolist() == [max(lengths, default=0) for lengths in lcp_lengths]


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(100, 1 << 18), (100, 3000), (7, 1 << 18)]
)
def test_removal_matches_brute_force_across_shard_sizes(spark, min_bytes, shard_bytes):
    passage = generate_text(40, 1)
    line = generate_text(12, 2)
    long_text = generate_text(9000, 3)
    texts = [
        f"{generate_text(15, seed)} {line} {generate_text(15, -seed - 1000)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{generate_text(seed % 5, seed)}{replace_random_words(passage, seed % 2, seed)}"
        for seed in range(100, 160)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "xyz" * 9000,
        "é" * 80,
        long_text,
        f"ê{long_text[9:]}",
    ]
    texts += [
        generate_text(30, 4)[:70],
        generate_text(30, 4)[70:140],
        generate_text(30, 4),
    ]
    rows = sorted(
        remove_repeated_strings(
            documents(spark, texts), min_bytes, shard_bytes
        ).collect()
    )
    assert [(list(map(tuple, row.removed)), row.kept) for row in rows] == list(
        reference_remove_strings(texts, min_bytes)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(40, 1)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (5, text),
        (5, "another text under one id"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "variant",
        "cuts",
        "spans",
        "fields",
        "kept",
        "start",
    )
    deduped_df = remove_repeated_strings(docs)
    assert deduped_df.columns == [*docs.columns, "removed"]
    actual = sorted(
        (row.doc_id or 0, row.kept.decode()) for row in deduped_df.collect()
    )
    assert actual == [
        (0, text),
        (3, text),
        (3, text),
        (5, ""),
        (5, "another text under one id"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
