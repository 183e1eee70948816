"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from panelmill.llm import queries
from panelmill.llm.line_dedup import dedup_lines
from panelmill.session import session_defaults
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    uses_only_efficient_operators,
    generate_text,
    written_plans,
)
from tests.support import get_physical_plan, stage_metrics, values


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def deduplicate_lines_brute_force(rows, max_edits, min_near_chars):
    def is_duplicate(line, other):
        is_candidate = (
            min(len(line), len(other)) >= min_near_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or is_candidate and edit_distance(line, other) <= max_edits

    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(line.strip() for line in lines):
            if line and any(is_duplicate(line, other) for other in seen_lines):
                removed.append(index)
            seen_lines |= {line} - {""}
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), removed


def generate_mutated_lines(seed):
    """Yield short lines of varying length over a small alphabet, each a few random edits from one of 12 base lines."""
    rng = random.Random(seed)
    for _ in range(6):
        length = rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 24, 33, 50])
        line = random.Random(length).choices("abé😀 ", k=length)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(line) + 1)
            line[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "z", "😀"]
            )
        yield "".join(line)


@pytest.mark.parametrize(("max_edits", "min_near_chars"), [(0, 1), (1, 1), (2, 6)])
def test_removes_exactly_the_lines_within_max_edits_of_an_earlier_line(
    spark, as_if_large, max_edits, min_near_chars
):
    rows = [(n, "\n".join(generate_mutated_lines(n))) for n in range(60)]
    result_df = dedup_lines(make_corpus(spark, rows), max_edits, min_near_chars)
    assert values(result_df, "doc_id", "text", "removed_lines") == list(
        deduplicate_lines_brute_force(rows, max_edits, min_near_chars)
    )


def test_query_removes_exactly_the_lines_within_one_character_or_word_edit(
    spark, tmp_path
):
    rng, lines = random.Random(1), []
    for _ in range(90):
        length = rng.choice([7, 8, 9, 17])
        line = generate_text(length, length, vocabulary=30).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            line[position : position + rng.randrange(2)] = rng.choice(
                [[], ["or"], ["of"], ["however"]]
            )
        lines.append(" ".join(line))

    def is_near_duplicate(a, b, min_length):
        return (
            min(len(a), len(b)) >= min_length
            and abs(len(a) - len(b)) <= 1
            and edit_distance(a, b) <= 1
        )

    def compute_expected_row(n, line):
        matches = (
            line == other
            or is_near_duplicate(line.split(), other.split(), 8)
            or is_near_duplicate(line, other, 20)
            for other in lines[:n]
        )
        return n, "" if any(matches) else line

    make_corpus(spark, enumerate(lines)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.line_dedup(spark, str(tmp_path))
    assert values(result_df, "doc_id", "text") == [
        compute_expected_row(*row) for row in enumerate(lines)
    ]


def test_word_comparison_ignores_whitespace_differences(spark):
    words = generate_text(1, 12).split()
    lines = [
        " ".join(words),
        "\t".join(words[2:]),
        " \x0b ".join(["or", *words[:5], *words[6:]]),
        " ".join(words[:9]),
    ]
    result_df = dedup_lines(
        make_corpus(spark, enumerate(lines)), max_edits=0, max_word_edits=2
    )
    assert values(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, [0]),
        (3, []),
    ]


def test_lines_without_candidate_matches_are_excluded_from_join_shuffles(
    spark, as_if_large
):
    docs_df = make_corpus(
        spark, [(n, generate_text(n, 1000, line_words=10)) for n in range(50)]
    )
    with session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stage_metrics(spark) as stages:
        dedup_lines(docs_df)
    # Each of the 5,000 lines is counted once by its hash and once by each of its four coarse blocking keys.
    assert 5 * 5000 <= sum(stage.shuffled_rows for stage in stages) < 6 * 5000


def test_handles_edge_cases_and_long_lines_and_preserves_other_columns(spark):
    long_line = generate_text(1, 50_000)
    many_lines = generate_text(2, 60_000, line_words=6)
    rows = [
        (1, long_line),
        (2, many_lines),
        (3, "short\n\n \nshirt"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 905),
    ]
    duplicate_cases = {
        (4, f"{long_line[:77_777]}{long_line[77_778:]}\n{long_line}.."): (
            f"{long_line}..",
            [0],
        ),
        (5, many_lines): ("", list(range(10_000))),
        (6, "\n  short\r\n"): ("\n", [1]),
        (None, "word\nis later than any id"): ("is later than any id", [0]),
    }
    docs_df = make_corpus(spark, [*rows, *duplicate_cases])
    with written_plans() as plans:
        result_df = dedup_lines(docs_df)
    expected = [
        *((*row, []) for row in rows),
        *((doc_id, *result) for (doc_id, _), result in duplicate_cases.items()),
    ]
    assert values(result_df, "doc_id", "text", "removed_lines") == sort_rows(expected)
    assert result_df.columns == docs_df.columns and values(
        result_df.select("doc", "`a.b`").distinct()
    ) == [("doc", "a.b")]
    assert uses_only_efficient_operators([*plans, get_physical_plan(result_df)])


def test_template_line_with_many_variants_is_kept_only_in_copies_of_first_row(spark):
    rows = [
        (n, f"Posted in the made-up forum by member {chr(0x4E00 + n)}")
        for n in range(5000)
    ]
    result_df = dedup_lines(make_corpus(spark, rows + rows[:1] * 5000))
    assert values(result_df.filter("text <> ''"), "doc_id") == [0] * 5001


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_xxhash64(*cols[:2]))
    rows = [(1, "a" * 30), (2, "b" * 30), (3, "a" * 29 + "b")]
    assert values(dedup_lines(make_corpus(spark, rows)), "doc_id", "removed_lines") == [
        (1, []),
        (2, []),
        (3, [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(dedup_lines(make_corpus(spark, []))) == []
