"""Quality filtering: threshold rules compiled into a single projection of built-in expressions.

No shuffle is needed and no Python runs on the executors. The default rules follow Rae et al., "Scaling language
models" (2021), relaxed to support four languages.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.documents import doc_id
from panelmill.llm.text import WHITE_SPACE, let, text_or_empty, extract_words

# Markup and code characters, list item prefixes, and suffixes that mark truncated text.
SYMBOLS = "[#*$%&|<>]"
BULLETS = ("-", "*", "•", "‣", "◦")
ELLIPSES = ("...", "…")
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this at are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur pas au avec
    el y los se del las por con no una su lo para es
    """.split())
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of ``COUNT_COLUMNS``, or on its ratio to ``per``. Ratios are compared exactly."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (*COUNT_COLUMNS, None):
            raise ValueError(
                f"rule {self.name} must use the counts {', '.join(COUNT_COLUMNS)}"
            )
        if self.at_least is None and self.at_most is None:
            raise ValueError(f"rule {self.name} has no bound")

    def broken(self) -> Column:
        total = F.col(self.per) if self.per else F.lit(1)
        bounds = ((operator.lt, self.at_least), (operator.gt, self.at_most))
        rational_bounds = [
            (op, Fraction(bound).limit_denominator())
            for op, bound in bounds
            if bound is not None
        ]
        violations = [
            op(F.col(self.count) * bound.denominator, total * bound.numerator)
            for op, bound in rational_bounds
        ]
        return reduce(operator.or_, violations)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.04),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules and return each row's ``doc_id``, ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` flag.

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts the words covered by any repeated trigram. Stop words match as given or capitalised.
    All counts are 0 for a null or empty text, and a 0/0 ratio never fails a rule. Rows are evaluated independently, so
    duplicate rows and null ids are preserved.
    """
    return _apply_rules(docs, doc_id(), rules, stop_words)


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    return (
        _apply_rules(docs, F.struct("*").alias("row"), rules, stop_words)
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[Rule],
    stop_words: Sequence[str],
) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parsed = F.struct(
        text.alias("text"), extract_words(text).alias("words"), lines.alias("lines")
    )
    # Use a generator expression: with a plain column, the optimizer would recompute the counts in every later filter.
    counts = F.inline(
        F.transform(F.array(parsed), lambda doc: _compute_counts(doc, stop_words))
    )
    failed = F.array_compact(
        F.array(*(F.when(rule.broken(), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    return docs.select(passthrough, counts).withColumns(
        {"failed_rules": failed, "kept": F.size(failed) == 0}
    )


def _compute_counts(doc: Column, stop_words: Sequence[str]) -> Column:
    text = doc["text"]
    words = doc["words"]
    lines = doc["lines"]
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    def starts_with_bullet(line: Column) -> Column:
        return F.left(F.ltrim(line, F.lit(WHITE_SPACE)), F.lit(1)).isin(*BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        return reduce(
            operator.or_,
            (F.rtrim(line, F.lit(WHITE_SPACE)).endswith(suffix) for suffix in ELLIPSES),
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, starts_with_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent in O(n log n) and avoids hash collisions."""
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            matches_prev, matches_next = (
                F.get(ngrams, index + offset)["phrase"] == ngram["phrase"]
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram)
    )
    return F.when(
        n_ngrams > 1,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
