"""Test each corpus pipeline stage on the previous stage's output. All PII is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from filmstar.runtime import materialize
from tests.llm.conftest import read_dataset_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMAIL_ADDRESS = "ann.lee@example.com"


def test_each_stage_produces_expected_output(spark):
    base_rows = [
        tuple(row.values()) for row in read_dataset_rows("documents", "sf0.001")
    ]
    long_id, long_text, lang, *_ = max(
        base_rows, key=lambda row: len(set(row[1].split()))
    )
    injected_texts = {
        -1: None,
        -2: "12345",
        -3: "совсем другой язык",
        -4: f"{long_text[:300]} {EMAIL_ADDRESS}",
        10**6: long_text,
        10**6 + 1: f"{long_text} more",
    }
    injected_rows = [
        (doc_id, text, None, "src0", len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, base_rows + injected_rows + injected_rows, CORPUS_SCHEMA)
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, documents_df, ""))
        assert (
            result_df.dtypes == documents_df.dtypes
            or name == corpus_pipeline.STAGES[-1][0]
        )
        documents_df = result_df
        outputs.append(collect_rows(documents_df))
    filtered, deduplicated, pseudonymized, mixed, packed = outputs

    assert {row[0] for row in base_rows + injected_rows} - {
        row[0] for row in filtered
    } == {-1, -2, -3}
    assert {row[2] for row in filtered if row[0] in injected_texts} == {lang}
    id_counts = Counter(row[0] for row in deduplicated)
    assert (
        set(id_counts.values()) == {1}
        and long_id in id_counts
        and not {10**6, 10**6 + 1} & id_counts.keys()
    )
    assert len(id_counts) > 0.85 * len(base_rows)
    assert Counter(row[0] for row in pseudonymized) == id_counts and -4 in id_counts
    assert all(
        EMAIL_ADDRESS not in row[1] and len(row[1]) == row[4] for row in pseudonymized
    )
    assert {row[:5] for row in mixed} < {row[:5] for row in pseudonymized} and len(
        mixed
    ) > len(pseudonymized)
    assert_same_rows(
        [row[:1] for row in packed if row[1] == 0], [row[:1] for row in mixed]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    schema = create_df(spark, [], CORPUS_SCHEMA).toArrow().schema
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
