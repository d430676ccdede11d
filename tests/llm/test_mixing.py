from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import table, with_conflicting_columns
from tonemill.llm.frames import read_table
from tonemill.llm.mixing import MixConfig, mix, plan_mix
from tonemill.llm.queries import source_mix

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_words, total_weight = 1.5 * sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_words * weight / total_weight
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        group = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in group if row.size
        )


def test_full_table_mix_meets_source_targets(spark, small_tables):
    plan_df = source_mix(spark, small_tables)
    rows = plan_df.join(
        read_table(spark, small_tables, "documents"), "doc_id"
    ).collect()
    assert all(
        row.size == len(row.text.encode().split())
        and row.taken == row.copies * row.size
        for row in rows
    )
    assert_meets_targets(rows)


def test_plan_handles_edge_case_rows_and_mix_matches_plan(spark, either_size):
    sources = ["hot"] * 4 + [None, "", "Zed", "é", "😀", "￿"]
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), sources[doc_id % 10])
        for doc_id in range(300)
    ]
    rows += [
        (300, None, "silent"),
        (301, " ", "hot"),
        (302, "long " * 100_000, "a"),
        (None, "no id", "Zed"),
        rows[6],
    ]
    docs = with_conflicting_columns(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "copies",
        "row_key",
        "planned",
        "place",
        "rank",
    )
    config = MixConfig((5, 2, 1), volume=1.5)
    plan = plan_mix(docs, config).collect()
    assert len(plan) == len(rows) - 1
    assert_meets_targets(plan)
    mixed_df = mix(docs.repartition(5), config)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_samples_by_priority_and_excludes_unconfigured_sources(spark):
    rows = [
        (doc_id, "word", "web" if doc_id < 4000 else "other") for doc_id in range(4100)
    ]
    priority = when(col("doc_id") < 10, 100).otherwise(1 + 2 * (col("doc_id") % 2))
    config = MixConfig({"web": 1.0}, volume=1000 / 4100, priority=lambda size: priority)
    sampled_ids = {
        row.doc_id
        for row in plan_mix(table(spark, rows, SOURCE_DOCUMENT_SCHEMA), config)
        .filter("copies = 1")
        .collect()
    }
    assert (
        len(sampled_ids) == 1000
        and sampled_ids >= set(range(10))
        and max(sampled_ids) < 4000
    )
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=40)


def test_empty_input_returns_no_rows(spark):
    assert mix(table(spark, [], SOURCE_DOCUMENT_SCHEMA), MixConfig((1,))).isEmpty()
