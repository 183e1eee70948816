"""Tests for quality metrics against a Python reference implementation, and for rule thresholds."""

from collections import Counter

import pytest

from panelmill.llm.quality import Rule, filter_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    uses_only_efficient_operators,
    generate_text,
    split_into_words,
)
from tests.support import make_df, get_physical_plan, values


def compute_base_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_high_quality_text(seed, n_words=100):
    return "\n".join(
        f"the {line} of"
        for line in generate_text(seed, n_words, line_words=10).split("\n")
    )


def test_counts_match_python_reference(spark):
    repetitive_rows = [
        (n, generate_text(n, n, vocabulary=2 + n % 5, line_words=2)) for n in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        (70, "a\n\n \na\na \n<a>|##"),
        (71, generate_text(1, 200_000, 80, line_words=3)),
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = values(
        evaluate_quality(make_corpus(spark, rows)), "doc_id", *count_columns
    )
    assert actual == sort_rows(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    failing_text_by_rule = {
        "too_short": generate_high_quality_text(1, 40),
        "repeated_phrases": generate_high_quality_text(2)
        + " "
        + generate_high_quality_text(2).replace("\n", " "),
        "word_length": generate_high_quality_text(3).replace("a", "a" * 20),
        "symbols": generate_high_quality_text(4).replace("the", "the ##"),
        "few_stop_words": generate_text(5, 100).replace("la", "lu").replace("de", "di"),
        "capitals": generate_high_quality_text(6).upper().replace("THE", "The"),
        "repeated_lines": generate_high_quality_text(7).replace("\n", "\nmenu\nhome\n"),
        "bullet_lines": generate_high_quality_text(8).replace("the", " - the"),
        "ellipsis_lines": generate_high_quality_text(9).replace(" of", " of … "),
    }
    rows = list(
        enumerate([*failing_text_by_rule.values(), generate_high_quality_text(0), None])
    )
    results = [
        row[1:]
        for row in values(
            evaluate_quality(make_corpus(spark, rows)), "doc_id", "failed_rules", "kept"
        )
    ]
    assert results == [
        *(([rule], False) for rule in failing_text_by_rule),
        ([], True),
        (["too_short"], False),
    ]


def test_ratio_thresholds_are_inclusive_and_input_columns_are_preserved(spark):
    docs = make_corpus(
        spark, [(n, "# " * n + "a " * (100 - n)) for n in (6, 7, 29, 30)]
    )
    filtered_df = filter_quality(
        docs, [Rule("symbols", "n_symbols", "n_words", at_least=0.07, at_most=0.29)]
    )
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "kept") == [(7, "kept"), (29, "kept")]


def test_filter_scans_each_text_once_without_shuffle_or_python_udfs(spark):
    plan = get_physical_plan(
        filter_quality(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert uses_only_efficient_operators([plan]) and "Exchange" not in plan
    assert plan.count(r"\S+") == 1


def test_empty_input_returns_no_rows(spark):
    assert values(evaluate_quality(make_df(spark, "doc_id int, text string", []))) == []


@pytest.mark.parametrize(
    "settings", [{"count": "n_pages", "at_most": 1}, {"count": "n_words"}]
)
def test_invalid_rule_raises_value_error(settings):
    with pytest.raises(ValueError, match="rule faulty"):
        Rule("faulty", **settings)
