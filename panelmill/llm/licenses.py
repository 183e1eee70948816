"""Licence detection using k-gram matching and diagonal voting.

Every rolling word k-gram of a text is hashed and joined with the template k-grams. A hit at text position p and template
position q votes for the diagonal p - q. An exact copy puts all its votes on one diagonal. Each inserted or deleted word
shifts the remaining votes to an adjacent diagonal, so nearby diagonals are merged into a span. Each span is then
verified by comparing its words with the template's. The texts are scanned once, and only hits are shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.llm.documents import keyed_texts
from panelmill.llm.license_templates import DEFAULT_TEMPLATES, Template

# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 2_000_000
# Minimum gram length. These leading words form the join key; a longer gram is hashed only if they match.
LEAD_WORDS = 2

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Each document keeps a sentinel row at this position through the join, so documents without hits need no second scan.
_SENTINEL_ID = -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` that match a template, in text order, for every input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Only ASCII letters are lower-cased.
    A span has ``first_word``, ``last_word``, ``template`` (an index into ``templates``), ``label``, ``votes`` and
    ``coverage``, the fraction of template words matched. Every occurrence of an exact template is a span, including
    overlapping ones. For fuzzy templates, diagonals up to ``max_drift`` apart are merged and must reach ``min_coverage``.

    Null and empty texts have no words and no spans. Duplicate rows and rows with a null id each get a result.
    """
    if gram_words < LEAD_WORDS:
        raise ValueError(f"gram_words must be at least {LEAD_WORDS}")
    grams = _template_grams(docs.sparkSession, templates, gram_words)
    diagonals = _count_diagonal_votes(_hits(keyed_texts(docs), grams, gram_words))
    bands = _merge_diagonals(diagonals, max_drift)

    coverage = F.size(F.array_distinct("matches.in_template")) / F.col("template_words")
    span = F.struct(
        F.array_min("matches.in_text").cast("long").alias("first_word"),
        F.array_max("matches.in_text").cast("long").alias("last_word"),
        "template",
        "label",
        "votes",
        coverage.alias("coverage"),
    )
    meets_coverage = coverage >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)
    doc_spans = bands.groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.max("n_rows").alias("n_rows"),
        F.sort_array(F.collect_list(F.when(meets_coverage, span))).alias("spans"),
    )
    row_spans = doc_spans.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return row_spans.select("doc.doc_id", "n_words", "spans")


def _split_words(text: Column) -> Column:
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalised, " "), "")


def _gram_hash(position_col: str, length: int) -> Column:
    return F.xxhash64(
        *(F.get("words", F.col(position_col) + offset) for offset in range(length))
    )


def _gram_neighbour_offsets(gram_words: int) -> range:
    """Return the offsets of a gram's words and of adjacent words that an edit may have left outside any matching gram."""
    return range(-gram_words, 2 * gram_words)


def _template_grams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Build one row per template gram. A template shorter than ``gram_words`` yields a single, shorter gram."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    separator_map = dict.fromkeys(map(ord, _SEPARATORS), " ")
    for template in templates:
        if (
            sum(map(bool, template.text.translate(separator_map).split(" ")))
            < LEAD_WORDS
        ):
            raise ValueError(
                f"the template {template.text!r} has fewer than {LEAD_WORDS} words"
            )

    fields = [
        F.lit([getattr(tmpl, name) for tmpl in templates]).alias(name)
        for name in ("label", "text", "exact")
    ]
    template_rows = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("template", "is")
    )
    tokenized = template_rows.select(
        "template",
        "is.label",
        "is.exact",
        _split_words(F.col("is.text")).alias("words"),
    )
    length = F.least(F.size("words"), F.lit(gram_words))
    return tokenized.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - length))
    ).select(
        "template",
        "label",
        "exact",
        "offset",
        F.size("words").alias("template_words"),
        length.alias("gram_length"),
        _gram_hash("offset", LEAD_WORDS).alias("lead"),
        _hash_of_length("offset", length, gram_words).alias("gram"),
        F.array(
            *(
                F.get("words", F.col("offset") + delta)
                for delta in _gram_neighbour_offsets(gram_words)
            )
        ).alias("expected"),
    )


def _hash_of_length(position_col: str, length: Column, gram_words: int) -> Column:
    return F.coalesce(
        *(
            F.when(length == n, _gram_hash(position_col, n))
            for n in range(LEAD_WORDS, gram_words + 1)
        )
    )


def _hits(texts: DataFrame, grams: DataFrame, gram_words: int) -> DataFrame:
    """Find text grams that occur in a template, with the surrounding word-level ``matches`` on the same diagonal."""
    tokenized = texts.select("doc", _split_words(F.col("text")).alias("words"))
    positions = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(_SENTINEL_ID), F.size("words") - 1))
    )
    join_condition = (
        (_gram_hash("position", LEAD_WORDS) == F.col("lead"))
        & (
            _hash_of_length("position", F.col("gram_length"), gram_words)
            == F.col("gram")
        )
        & (F.col("position") != _SENTINEL_ID)
    )
    joined = positions.join(F.broadcast(grams), join_condition, "left")

    def match_word(index: int, delta: int) -> Column:
        text_position = F.col("position") + delta
        template_position = F.col("offset") + delta
        is_match = F.get("words", text_position) == F.col("expected")[index]
        return F.when(
            is_match,
            F.struct(
                text_position.alias("in_text"), template_position.alias("in_template")
            ),
        )

    return joined.filter(
        F.col("template").isNotNull() | (F.col("position") == _SENTINEL_ID)
    ).select(
        "doc",
        F.size("words").alias("n_words"),
        F.struct("template", "label", "exact", "template_words").alias("wording"),
        (F.col("position") - F.col("offset")).alias("diagonal"),
        "offset",
        F.array(
            *(
                match_word(index, delta)
                for index, delta in enumerate(_gram_neighbour_offsets(gram_words))
            )
        ).alias("matches"),
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Aggregate hits by document, template and diagonal. Collected sets hold at most one entry per template gram."""
    return hits.groupBy("doc", "n_words", "wording", "diagonal").agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.array_compact(F.flatten(F.collect_set("matches"))).alias("matches"),
        F.count_if(F.col("offset").isNull()).alias("n_rows"),
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    diagonal_window = Window.partitionBy("doc", "wording").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    with_boundaries = diagonals.repartition("doc").withColumn(
        "apart", F.col("wording.exact") | (drift > max_drift)
    )
    banded = with_boundaries.withColumn(
        "band", F.count_if("apart").over(diagonal_window)
    )
    merged = banded.groupBy("doc", "n_words", "wording", "band").agg(
        F.sum("votes").alias("votes"),
        F.flatten(F.collect_list("matches")).alias("matches"),
        F.max("n_rows").alias("n_rows"),
    )
    return merged.select("*", "wording.*")
