"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A variant of a line has k gaps, each of which either deletes a character or is inserted between two. Two lines are within
k edits if and only if they have a variant with the same gaps and the same remaining characters (Bocek et al., "Fast
similarity search in large dictionaries", 2007). All lines that share a variant are therefore within k edits of each
other, so each only needs to be compared with the earliest, regardless of bucket size.

A line of n characters has about (2n)^k variants, nearly all unique to that line. Variants are therefore generated
coarse to fine: first with gaps spanning 1/(k+1) of the line, then with narrower gaps inside those shared with another
line, and finally with single-character gaps. Lines that share a variant also share the enclosing coarser variants, so
there are no false negatives, and most lines are pruned after a few keys.

The same join handles word-level edit distance by using words instead of characters as the unit.
"""

from functools import reduce
from itertools import combinations_with_replacement, product
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.execution import split_join_candidates, with_join_hint
from panelmill.llm.documents import keyed_rows, keyed_texts
from panelmill.llm.tables import Scratch, hot_keys, join_salted, materialize_table
from panelmill.llm.text import WHITE_SPACE, let
from panelmill.session import session_defaults

# Spark's levenshtein takes quadratic time even with a threshold. Longer lines are verified by their shared variant.
LEVENSHTEIN_CHARS = 2000
_COARSE, _FINE, _SINGLE = range(3)
# The JVM does not JIT-compile methods above this size, such as the one Spark would generate for all keys of a line.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class _EditThreshold(NamedTuple):
    """Maximum edit distance between lines of at least ``min_units`` characters or words."""

    max_edits: int
    min_units: int
    in_words: bool

    @property
    def keys(self) -> str:
        return "word_keys" if self.in_words else "char_keys"

    def with_line(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the pre-trimmed ``text`` as ``line`` and its length as ``units``. Word mode collapses whitespace."""
        if not self.in_words:
            return df.withColumn("line", text).withColumn("units", F.length("line"))
        has_irregular_spacing = reduce(
            or_,
            (text.contains(space) for space in ["  ", *WHITE_SPACE.replace(" ", "")]),
        )
        normalised = df.withColumn(
            "line",
            F.when(
                has_irregular_spacing, F.regexp_replace(text, r"\s+", " ")
            ).otherwise(text),
        )
        return normalised.withColumn(
            "units",
            F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1,
        )

    def head(self, line: Column, length: Column) -> Column:
        return (
            F.call_function("substring_index", line, F.lit(" "), length)
            if self.in_words
            else F.left(line, length)
        )

    def tail(self, length: Column) -> Column:
        if self.in_words:
            return F.call_function(
                "substring_index", F.col("line"), F.lit(" "), -length
            )
        return F.substring(
            "line", F.greatest(F.col("units") - length, F.lit(0)) + 1, length
        )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = 20,
    max_word_edits: int = 0,
    min_near_words: int = 8,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record their zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds, trimmed for comparison, and ordered by document and then by line number. A line is
    removed if it equals an earlier line, or if both have at least ``min_near_chars`` characters and are within
    ``max_edits`` insertions, deletions or substitutions, even if the earlier line is itself removed. It is also removed
    if both have at least ``min_near_words`` words and are within ``max_word_edits`` word-level edits. Cost grows steeply
    with either edit limit; values above 2 are only practical for short lines.

    Blank lines are always kept. Null texts and texts without duplicates are unchanged, and a text with every line
    removed becomes empty. Rows with the same id and text are treated as one document and get the same result.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    thresholds = [
        _EditThreshold(max_edits, min_near_chars, False),
        _EditThreshold(max_word_edits, min_near_words, True),
    ]
    thresholds = [threshold for threshold in thresholds if threshold.max_edits]
    texts = keyed_texts(docs)
    with session_defaults(docs.sparkSession, _CODEGEN_LIMIT_CONF), Scratch(
        docs.sparkSession, "line-dedup"
    ) as scratch:
        lines = scratch.table(_fingerprint_lines(texts, thresholds), "lines")
        keys = (
            F.any_value(threshold.keys).alias(threshold.keys)
            for threshold in thresholds
        )
        distinct_lines = lines.groupBy("hash").agg(
            F.min("place").alias("place"), F.count("*").alias("count"), *keys
        )
        distinct_lines = scratch.table(distinct_lines, "distinct-lines")
        duplicates = _find_exact_duplicates(lines, distinct_lines)
        for threshold in thresholds:
            duplicates = duplicates.unionByName(
                _find_near_duplicates(texts, distinct_lines, threshold, scratch)
            )
        line_numbers = F.sort_array(F.collect_set("place.line_no")).alias(
            "removed_lines"
        )
        removals = materialize_table(
            duplicates.groupBy("place.doc").agg(line_numbers), "removed-lines"
        )
    return _remove_lines(docs, removals)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, because trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in WHITE_SPACE)
    )
    return F.when(is_padded, F.trim(line, F.lit(WHITE_SPACE))).otherwise(line)


def _fingerprint_lines(texts: DataFrame, thresholds: list[_EditThreshold]) -> DataFrame:
    """Return each non-blank line's location (``place``), 128-bit ``hash`` and coarse variant keys for each threshold."""
    exploded = texts.select(
        "doc",
        F.posexplode(F.transform(F.split("text", "\n"), _trim_line)).alias(
            "line_no", "line"
        ),
    )
    lines = exploded.filter(F.col("line") != "").withColumnRenamed("line", "text")
    for threshold in thresholds:
        keys = F.array(
            *(
                F.xxhash64(*_variant_components(gaps, threshold, _COARSE))
                for gaps in _coarse_gaps(threshold.max_edits)
            )
        )
        lines = threshold.with_line(lines, F.col("text"))
        lines = lines.withColumn(
            threshold.keys, F.when(F.col("units") >= threshold.min_units, keys)
        )
    location = F.struct("doc", "line_no").alias("place")
    line_hash = F.unhex(F.md5("text")).alias("hash")
    return lines.select(
        location, line_hash, *(threshold.keys for threshold in thresholds)
    )


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    duplicate_hashes = distinct_lines.filter("count > 1")
    first_occurrences = duplicate_hashes.select("hash", F.col("place").alias("first"))
    candidates, _ = split_join_candidates(
        lines.select("hash", "place"), duplicate_hashes, ["hash"]
    )
    joined = join_salted(
        candidates, first_occurrences, hot_keys(duplicate_hashes, "hash"), "place"
    )
    return joined.filter("place > first").select("place")


def _find_near_duplicates(
    texts: DataFrame,
    distinct_lines: DataFrame,
    threshold: _EditThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Return the first location of each distinct line that is within ``threshold`` of an earlier line."""
    coarse_variants = distinct_lines.select(
        "place", F.posexplode(threshold.keys).alias("choice", "key")
    )
    key_counts = (
        distinct_lines.select(F.explode(F.array_distinct(threshold.keys)).alias("key"))
        .groupBy("key")
        .count()
    )
    candidates = _fetch_lines(
        texts,
        _filter_by_keys(coarse_variants, key_counts.filter("count > 1"), scratch),
        scratch,
    )
    candidates = scratch.table(
        threshold.with_line(candidates, F.col("line")), "suspects"
    )
    lines = candidates.select("place", "line", "units")

    gap_patterns = F.array(
        *(_pack_gaps(gaps) for gaps in _coarse_gaps(threshold.max_edits))
    )
    shared_coarse = candidates.withColumn("choice", F.explode("choices")).withColumn(
        "gaps", gap_patterns[F.col("choice")]
    )
    shared_fine = _filter_shared_variants(
        scratch.table(
            _refine_variants(shared_coarse, threshold, _FINE), "fine-variants"
        ),
        scratch,
    )
    variants = scratch.table(
        _refine_variants(shared_fine.join(lines, "place"), threshold, _SINGLE),
        "variants",
    )

    buckets = variants.groupBy("key").agg(
        F.min(F.struct("place", "gaps")).alias("first"), F.count("*").alias("count")
    )
    buckets = scratch.table(buckets.filter("count > 1"), "buckets")
    matches = join_salted(
        variants, buckets.drop("count"), hot_keys(buckets, "key"), "place"
    )
    pairs = matches.select("place", "gaps", "first.*").toDF(
        "place", "gaps", "earlier", "its_gaps"
    )
    pairs = scratch.table(
        pairs.filter("place > earlier").dropDuplicates(["place", "earlier"]), "pairs"
    )
    return _verify_candidates(pairs, lines, threshold)


def _filter_shared_variants(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the variants whose ``key`` occurs in more than one line."""
    line_id = F.xxhash64("place")
    key_counts = variants.groupBy("key").agg(
        F.count("*").alias("count"), (F.min(line_id) < F.max(line_id)).alias("shared")
    )
    return _filter_by_keys(
        variants, key_counts.filter("shared").drop("shared"), scratch
    )


def _filter_by_keys(
    variants: DataFrame, key_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the variants whose ``key`` is in ``key_counts``. Most do not match and are pruned before the shuffle."""
    shared_keys = scratch.table(key_counts, "shared-keys")
    candidates, _ = split_join_candidates(variants, shared_keys, ["key"])
    return join_salted(
        candidates,
        shared_keys.select("key"),
        hot_keys(shared_keys, "key"),
        "place",
        "left_semi",
    ).drop("key")


def _fetch_lines(
    texts: DataFrame, coarse_variants: DataFrame, scratch: Scratch
) -> DataFrame:
    """Fetch the ``line`` and gap pattern indices (``choices``) for each location, deduplicating repeated input rows."""
    per_line = coarse_variants.repartition("place.doc").groupBy(
        "place.doc", "place.line_no"
    )
    per_line = per_line.agg(F.collect_list("choice").alias("choices"))
    per_document = per_line.groupBy("doc").agg(
        F.collect_list(F.struct("line_no", "choices")).alias("wanted")
    )
    joined = texts.join(
        _broadcast_lists_if_small(
            scratch.table(per_document, "wanted-lines"), "wanted"
        ),
        "doc",
    )
    exploded = joined.withColumn("lines", F.split("text", "\n")).select(
        "doc", "lines", F.inline("wanted")
    )
    line = _trim_line(F.col("lines")[F.col("line_no")])
    fetched = exploded.select(
        F.struct("doc", "line_no").alias("place"), line.alias("line"), "choices"
    )
    return fetched.dropDuplicates(["place"])


def _broadcast_lists_if_small(per_document: DataFrame, array_col: str) -> DataFrame:
    """Broadcast a materialized table only if the total number of elements in ``array_col`` is small enough."""
    return with_join_hint(
        per_document, per_document.agg(F.sum(F.size(array_col))).first()[0] or 0
    )


# Ordered (start in the variant, insertion flag) pairs. The flag is 1 for a gap between characters and 0 for a deletion.
Gaps = list[tuple[Column, Column]]


def _pack_gaps(gaps: Gaps) -> Column:
    return F.array(*(value.cast("int") for gap in gaps for value in gap))


def _unpack_gaps(gaps_col: str, max_edits: int) -> Gaps:
    return [
        (F.col(gaps_col)[2 * gap], F.col(gaps_col)[2 * gap + 1])
        for gap in range(max_edits)
    ]


def _variant_length(insertion_flags: list[Column]) -> Column:
    return sum(insertion_flags, F.col("units"))


def _gap_width(insertion_flags: list[Column], level: int) -> Column:
    """Return the gap width at ``level``, which evenly divides the previous level's width.

    Widths depend only on the variant's length, so they are the same for all lines that share the variant.
    """
    if level == _SINGLE:
        return F.lit(1)
    segment_length = _variant_length(insertion_flags) / (len(insertion_flags) + 1)
    fine_width = F.ceil(F.sqrt(segment_length))
    return (
        fine_width
        if level == _FINE
        else fine_width * F.ceil(segment_length / fine_width)
    ).cast("int")


def _coarse_gaps(max_edits: int) -> list[Gaps]:
    gap_patterns = []
    for flags in product((0, 1), repeat=max_edits) if max_edits else ():
        insertion_flags = [F.lit(flag) for flag in flags]
        width = _gap_width(insertion_flags, _COARSE)
        for segments in combinations_with_replacement(range(max_edits + 1), max_edits):
            gap_patterns.append(
                [
                    (width * segment, flag)
                    for segment, flag in zip(segments, insertion_flags)
                ]
            )
    return gap_patterns


def _variant_components(
    gaps: Gaps, threshold: _EditThreshold, level: int
) -> list[Column]:
    """Return the columns that identify a variant of ``line``: its length, gap starts and the text around the gaps."""
    starts, insertion_flags = (list(values) for values in zip(*gaps))
    length = _variant_length(insertion_flags)
    width = _gap_width(insertion_flags, level)
    suffix_lengths = [F.greatest(length - start - width, F.lit(0)) for start in starts]
    substrings = [threshold.head(F.col("line"), starts[0])]
    for gap, (start, end) in enumerate(zip(starts, starts[1:])):
        suffix = threshold.tail(
            F.greatest(suffix_lengths[gap] - sum(insertion_flags[gap + 1 :]), F.lit(0))
        )
        substrings.append(
            threshold.head(suffix, F.greatest(end - start - width, F.lit(0)))
        )
    return [length, *starts, *substrings, threshold.tail(suffix_lengths[-1])]


def _refine_variants(
    variants: DataFrame, threshold: _EditThreshold, level: int
) -> DataFrame:
    """Return ``place``, ``gaps`` and ``key`` for all variants at ``level`` whose gaps lie inside those of ``variants``."""
    parent_gaps = _unpack_gaps("gaps", threshold.max_edits)
    insertion_flags = [flag for _, flag in parent_gaps]
    refined_gaps = [
        (F.col(f"start_{gap}"), flag) for gap, flag in enumerate(insertion_flags)
    ]
    for gap, (start, _) in enumerate(parent_gaps):
        max_start = (
            F.least(
                start + _gap_width(insertion_flags, level - 1),
                _variant_length(insertion_flags),
            )
            - 1
        )
        starts = F.when(
            start <= max_start,
            F.sequence(start, max_start, _gap_width(insertion_flags, level)),
        )
        variants = variants.withColumn(f"start_{gap}", F.explode(starts))
        if gap:
            variants = variants.filter(
                refined_gaps[gap][0] >= refined_gaps[gap - 1][0] + int(level == _SINGLE)
            )
    key = F.xxhash64(*_variant_components(refined_gaps, threshold, level))
    return variants.select(
        "place", _pack_gaps(refined_gaps).alias("gaps"), key.alias("key")
    )


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    """Return the locations of lines within ``threshold`` of their ``earlier`` line, ruling out key hash collisions."""

    def serialize_variant(gaps_col: str) -> Column:
        return F.concat_ws(
            "\n",
            *_variant_components(
                _unpack_gaps(gaps_col, threshold.max_edits), threshold, _SINGLE
            ),
        )

    hot_locations = hot_keys(pairs.groupBy("earlier").count(), "earlier")
    with_earlier = join_salted(
        pairs, lines.withColumnRenamed("place", "earlier"), hot_locations, "place"
    )
    if threshold.in_words:
        line_pairs = with_earlier.select(
            "place", "gaps", serialize_variant("its_gaps").alias("model")
        ).join(lines, "place")
        return line_pairs.filter(serialize_variant("gaps") == F.col("model")).select(
            "place"
        )
    is_short = F.col("units") <= LEVENSHTEIN_CHARS
    reference = F.when(is_short, F.col("line")).otherwise(serialize_variant("its_gaps"))
    line_pairs = with_earlier.select(
        "place", "gaps", is_short.alias("is_short"), reference.alias("model")
    ).join(lines, "place")
    within_threshold = F.when(
        F.col("is_short"), F.levenshtein("line", "model", threshold.max_edits) >= 0
    )
    return line_pairs.filter(
        within_threshold.otherwise(serialize_variant("gaps") == F.col("model"))
    ).select("place")


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    removed_lines = F.col("removed_lines")
    deduplicated_text = F.when(removed_lines.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    row = (
        F.col("row")
        .withField("text", deduplicated_text)
        .withField("removed_lines", F.coalesce(removed_lines, F.array()))
    )
    return (
        keyed_rows(docs)
        .join(_broadcast_lists_if_small(removals, "removed_lines"), "doc", "left")
        .select(F.inline(F.array(row)))
    )
