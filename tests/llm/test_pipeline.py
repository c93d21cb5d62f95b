"""Tests that each stage of the corpus pipeline removes exactly the expected rows."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import make_corrupted_text
from tests.llm.test_toxicity import make_toxic_text
from txnlens.sources.scratch import create_literal_df, materialize

BENCHMARK_QUESTION = generate_text(9000, 30)
CLEAN_ROWS = [(n, generate_text(n, 150)) for n in range(100)]
CLEAN_ROWS += [(100, generate_text(100, 4000)), (None, generate_text(101, 150))]
REMOVED_ROWS_BY_STAGE = {
    "quality": [(200 + n, make_corrupted_text(200 + n, 0.6)) for n in range(30)],
    "toxicity": [(300 + n, make_toxic_text(300 + n, 150)) for n in range(30)],
    "near_duplicates": [
        CLEAN_ROWS[1],
        (400, CLEAN_ROWS[2][1]),
        (401, replace_random_words(CLEAN_ROWS[3][1], 0, 2)),
    ],
    "decontamination": [
        (500, f"{generate_text(500, 90)} {BENCHMARK_QUESTION} {generate_text(501, 30)}")
    ],
}
ROWS = CLEAN_ROWS + [row for rows in REMOVED_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture
def tables(spark, tmp_path):
    labelled_ids = sorted({doc_id for doc_id, _ in ROWS if doc_id and doc_id % 4})
    labels = [
        (doc_id, int(doc_id // 100 != 2), int(doc_id // 100 == 3))
        for doc_id in labelled_ids
    ]
    labels_df = create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, tables):
    documents_df, expected = with_conflicting_columns(
        make_documents_df(spark, ROWS)
    ), list(ROWS)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, tables), name)
        for row in REMOVED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert filtered_df.dtypes == documents_df.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text"), expected)
        documents_df = filtered_df
    assert {
        piece.doc_id for piece in pack_stage(spark, documents_df, tables).collect()
    } == dict(CLEAN_ROWS).keys()


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (2, "")]], ids=["empty", "blank"]
)
def test_empty_or_blank_corpus_passes_through(spark, tables, rows):
    make_documents_df(spark, rows).write.parquet(f"{tables}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, tables).select(
        "doc_id", "length", "sequence_id"
    )
    assert sorted(to_tuples(packed_df)) == [(doc_id, 1, 0) for doc_id, _ in rows]
