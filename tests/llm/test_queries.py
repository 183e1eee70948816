"""Tests for the built-in corpus queries on sample tables, validated against SQL, each other or held-out labels."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelmill.llm import queries, queries_sql
from panelmill.sources.inputs import read_input
from tests.support import assert_same_rows, values

SQL_BY_QUERY = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP,
    queries.jaccard_classes: queries_sql.JACCARD_CLASSES,
    queries.quality_rules: queries_sql.QUALITY_BASE_COUNTS,
    queries.lm_scores: queries_sql.UNIGRAM_BASE_SCORES,
    queries.license_scan: queries_sql.LICENSE_BASE_PLACES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, query):
    documents = pq.read_table(f"{sample_tables}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        conn.register(
            "folds", pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
        )
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, sample_tables).toArrow().select(range(expected.num_columns))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(
    spark, sample_tables
):
    labelled_df = queries.quality_rules(spark, sample_tables).join(
        read_input(spark, sample_tables, "labels"), "doc_id"
    )
    pass_rate = (
        labelled_df.where("n_words >= 50").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rate[0] <= 0.02 and pass_rate[1] >= 0.98


def test_toxicity_is_predicted_on_held_out_documents(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables).join(
        read_input(spark, large_tables, "labels"), "doc_id"
    )
    positive_rate = (
        scores_df.where("held_out").toPandas().groupby("toxic").predicted.mean()
    )
    assert positive_rate[0] <= 0.01 and positive_rate[1] >= 0.75


def test_packed_pieces_match_token_counts_with_minimal_padding(spark, sample_tables):
    pieces_pdf = queries.retrieval_packing(spark, sample_tables).toPandas()
    token_counts = values(
        queries.token_counts(spark, sample_tables), "doc_id", "n_tokens", "over_limit"
    )
    assert token_counts == [
        (doc_id, n - 1, n > 2049)
        for doc_id, n in pieces_pdf.groupby("doc_id").length.sum().items()
    ]
    assert pieces_pdf.length.sum() > 0.99 * 2048 * pieces_pdf.sequence_id.nunique()


def test_source_mix_upsamples_corpus_to_150_percent(spark, sample_tables):
    audit_pdf = queries.source_mix(spark, sample_tables).toPandas()
    source_totals = audit_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * audit_pdf["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.1
    )
    assert (audit_pdf.taken <= 2 * audit_pdf["size"]).all()
