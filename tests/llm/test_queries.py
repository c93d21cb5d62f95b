"""Tests for the predefined corpus queries, run against the sample tables."""

import html
import re
import zlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rank_auc, to_tuples
from tests.llm.corpus import assert_leading_columns_match_sql
from txnlens.llm import queries, queries_sql
from txnlens.sources.tables import read_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.jaccard_duplicates, queries_sql.JACCARD_DUPLICATES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.license_mentions, queries_sql.LICENSE_FAMILY_MENTIONS),
        (queries.url_verdicts, queries_sql.URL_RULE_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, larger_tables, query, sql):
    assert_leading_columns_match_sql(query(spark, larger_tables), sql, larger_tables)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.license_mentions, queries.url_verdicts],
)
def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_tables, monkeypatch, query
):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    captured_dfs.append(query(spark, sample_tables))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs]
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("query", [queries.stored_tokens, queries.packed_sequences])
def test_token_output_is_unchanged_after_shuffle_data_loss(
    spark, sample_tables, request, query
):
    expected = to_tuples(query(spark, sample_tables))
    request.getfixturevalue("as_if_huge")
    request.getfixturevalue("losing_executors")
    assert_same_rows(query(spark, sample_tables), expected)


def test_page_texts_extracts_article_text_blocks(spark, larger_tables):
    html_by_page_id = dict(
        read_table(spark, larger_tables, "pages").select("page_id", "html").collect()
    )
    extracted_pages = queries.page_texts(spark, larger_tables).collect()
    assert len(extracted_pages) == len(html_by_page_id)
    for page in extracted_pages:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[page.page_id], re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert page.text == "\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)


@pytest.mark.parametrize(
    ("query", "aspect", "folds", "fold", "least_auc"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.8),
    ],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, larger_tables, tmp_path, query, aspect, folds, fold, least_auc
):
    labels_df = read_table(spark, larger_tables, "labels")
    scored_pdf = query(spark, larger_tables).toPandas().set_index("doc_id").sort_index()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored_pdf.index
    ]
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].join(
        labels_df.toPandas().set_index("doc_id"), how="inner"
    )
    assert rank_auc(held_out_pdf[aspect], held_out_pdf.score) >= least_auc
    assert (held_out_pdf[aspect] == held_out_pdf.predicted).mean() >= 0.95

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_labels_df = labels_df.withColumn(
        aspect, F.col(aspect).bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_table(spark, larger_tables, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert list(rescored_pdf.score) == pytest.approx(list(scored_pdf.score), abs=1e-6)
