"""Tests for exact deduplication against a Python reference implementation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from panelmill.llm.text import lower_ascii
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    uses_only_efficient_operators,
    lowered,
    generate_text,
    written_plans,
)
from tests.support import get_physical_plan, values

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "Hot Text" if n % 2 else "hot text") for n in range(30)),
    (40, "É"),
    (41, "é"),
    (42, "A text without an id"),
    (43, LONG_TEXT),
    (44, LONG_TEXT),
    (45, LONG_TEXT + "."),
]


def compute_expected_rows(normalise, select_id):
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if normalise(other_text) == normalise(text)
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            normalise(text).encode()
        ).hexdigest()


def test_keeps_smallest_id_per_text_without_python_udfs(spark):
    with written_plans() as plans:
        result_df = exact_duplicates(make_corpus(spark, ROWS))
    assert values(result_df) == sort_rows(
        compute_expected_rows(lambda text: text or "", min)
    )
    assert uses_only_efficient_operators([*plans, get_physical_plan(result_df)])


@pytest.mark.parametrize("weak_hash", [False, True])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, as_if_large, monkeypatch, weak_hash
):
    if weak_hash:
        monkeypatch.setattr(
            "panelmill.llm.exact_dedup.content_hash",
            lambda content: F.length(content) % 4,
        )
    assert values(
        exact_duplicates(make_corpus(spark, ROWS), lower_ascii, "largest")
    ) == sort_rows(compute_expected_rows(lowered, max))


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(text or "" for text in values(deduped_df, "text")) == sorted(
        {text or "" for _, text in ROWS}
    )


def test_empty_input_returns_no_rows(spark):
    assert values(exact_duplicates(make_corpus(spark, []))) == []
