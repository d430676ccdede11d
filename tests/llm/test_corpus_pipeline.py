from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import table, with_conflicting_columns
from tonemill.llm.frames import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tiny_tables, tmp_path):
    source_df = read_table(spark, tiny_tables, "documents")
    english_rows = source_df.filter("lang = 'en'").orderBy("doc_id").collect()
    words = list(
        dict.fromkeys(
            word for row in english_rows for word in row.text.split() if word.isalpha()
        )
    )
    passage, first, second, clean = (" ".join(words[start:600:4]) for start in range(4))
    # Synthetic documents built from the corpus vocabulary.
    synthetic_texts = {-1: None, -2: "123 !!!", -3: clean, -4: clean.upper()}
    synthetic_texts |= {-5: f"{second}\n{passage}", -6: f"{first}\n{passage}"}
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in synthetic_texts.items()
    ]
    docs = source_df.union(table(spark, [*rows, rows[3]], SCHEMA))
    docs = with_conflicting_columns(
        docs, "row", "kept", "removed", "size", "score", "copies", "n_tokens"
    )
    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, tiny_tables).write.parquet(f"{tmp_path}/{name}")
        result_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode_pieces
        outputs.append((docs := result_df).collect())

    identified, deduped, trimmed = (
        {row.doc_id: row.text for row in out if row.doc_id < 0} for out in outputs[:3]
    )
    assert (
        set(identified) == {-3, -4, -5, -6}
        and len(outputs[0]) >= 0.97 * source_df.count()
    )
    assert set(deduped) == {-4, -5, -6} and len(
        {row.doc_id for row in outputs[1]}
    ) == len(outputs[1])
    assert trimmed == {
        -4: synthetic_texts[-4],
        -5: f"{second}\n",
        -6: synthetic_texts[-6],
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra" for row in outputs[2]
    )
    assert set(Counter(outputs[3]).values()) == {1, 2} and set(outputs[3]) < set(
        outputs[2]
    )
    assert Counter(row.doc_id for row in outputs[4]) == Counter(
        row.doc_id for row in outputs[3]
    )
    assert docs.filter(~col("round_trip")).isEmpty()


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
