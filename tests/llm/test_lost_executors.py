"""Tests that multi-step operators return the same results when all shuffle output is lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from panelmill.llm.exact_dedup import exact_duplicates
from panelmill.llm.line_dedup import dedup_lines
from panelmill.llm.mixing import MixConfig, audit_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import values

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(n % 20, 30, line_words=10) + "!" * (n % 3), f"source {n % 4}")
        for n in range(100)
    ),
]


def mix(docs_df):
    return audit_mix(docs_df, MixConfig([1, 2], max_epochs=2, shard_words=500))


@pytest.mark.parametrize("operator", [exact_duplicates, dedup_lines, mix])
def test_results_are_unchanged_after_executor_loss(spark, monkeypatch, operator):
    expected = values(operator(make_corpus(spark, ROWS)))
    original_write = DataFrameWriter.parquet
    spark_env = spark.sparkContext._jsc.sc().env()

    def write_and_drop_shuffle_output(writer, path):
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_output)
    assert values(operator(make_corpus(spark, ROWS))) == expected
