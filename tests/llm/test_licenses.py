"""Tests for license scanning, using randomly placed phrases and synthetically edited notices."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelmill.llm.license_templates import BASE_PHRASES, NOTICES, Template
from panelmill.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    uses_only_efficient_operators,
    lowered,
    generate_text,
)
from tests.support import get_physical_plan, values

MIT_NOTICE = next(notice for notice in NOTICES if notice.label == "mit")


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def places(text, templates):
    words = tokenize_license_text(text)
    phrases = [
        (tokenize_license_text(template.text), template.label) for template in templates
    ]
    candidates = (
        (start, phrase, label)
        for start in range(len(words))
        for phrase, label in phrases
    )
    return [
        (start, start + len(phrase) - 1, label)
        for start, phrase, label in candidates
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_exact_phrase_matches_including_overlaps(spark):
    templates = [*BASE_PHRASES, Template("echo", "by by by")]
    fragments = [
        "GNU general",
        "Public_License",
        "CC",
        "by",
        "BY,by",
        "MIT",
        "license.",
        "Apache",
        "é",
        "\n",
    ]
    random_rows = [
        (n, " ".join(random.Random(n).choices(fragments, k=3 * n))) for n in range(50)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *random_rows,
        random_rows[-1],
        (None, "cc by"),
        (60, generate_text(1, 200_000) + " MIT License"),
    ]
    result_df = scan_licenses(make_corpus(spark, rows), templates)
    actual = [
        (*row[:2], [(*span[:2], span.label) for span in row.spans])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (n, len(tokenize_license_text(text)), places(text, templates))
        for n, text in rows
    )
    assert uses_only_efficient_operators([get_physical_plan(result_df)])


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    notice = tokenize_license_text(MIT_NOTICE.text)
    edited = [
        *notice[:9],
        "inserted",
        "words",
        *notice[9:20],
        *notice[21:30],
        "changed",
        *notice[31:],
    ]
    texts = [
        edited,
        notice[:25],
        [*notice, "and", *notice],
        [*notice[:25], generate_text(3, 40), *notice[25:]],
    ]
    rows = [
        (n, " ".join([generate_text(1, 10), *words, generate_text(2, 10)]))
        for n, words in enumerate(texts)
    ]
    actual = [
        [
            (
                span.first_word,
                span.last_word,
                span.label,
                round(span.coverage * len(notice)),
            )
            for span in spans
        ]
        for _, spans in values(
            scan_licenses(make_corpus(spark, rows)), "doc_id", "spans"
        )
    ]
    n = len(notice)
    assert actual == [
        [(10, 10 + n, "mit", n - 2)],
        [],
        [(10, 9 + n, "mit", n), (11 + n, 10 + 2 * n, "mit", n)],
        [],
    ]


def test_verification_rejects_candidates_from_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "panelmill.llm.licenses._gram_hash",
        lambda position_col, _: F.length(F.get("words", F.col(position_col))),
    )
    result_df = scan_licenses(
        make_corpus(spark, [(1, "ab cd, not licensed"), (2, "cc by")]), BASE_PHRASES
    )
    assert [len(spans) for _, spans in values(result_df, "doc_id", "spans")] == [0, 1]


def test_empty_input_returns_no_rows_and_single_word_template_raises(spark):
    assert values(scan_licenses(make_corpus(spark, []))) == []
    with pytest.raises(ValueError, match="fewer than 2 words"):
        scan_licenses(make_corpus(spark, []), [Template("short", "copyleft!")])
