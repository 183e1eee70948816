"""Hashed word shingle sets: frequency ordering, prefix-filter signatures and intersection sizes."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import (
    byte_chunks,
    count_sorted,
    find_words,
    lengths_to_offsets,
    splitmix64,
    text_chunks,
)
from panelmill.llm.tables import Scratch, most_frequent
from panelmill.llm.workers import map_batches, release_memory, group_text_batches

RANKED_SHINGLES = 2**20
# Minimum document frequency within one batch for a task to report a shingle as common.
MIN_BATCH_FREQUENCY = 3
COUNTING_BATCH_BYTES = 40 * 2**20

_HASH_BITS = 56
_MAX_BYTES = 2 ** (63 - _HASH_BITS)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingles. A text with too few words has one shingle, or none if it has no words.

    A shingle is encoded as a negative integer: its negated byte length in the high bits and a hash in the low bits.
    Long shingles sort first; they contain rare words, so unrelated texts are least likely to share them by chance.
    """
    factors = splitmix64(np.arange(shingle_words, dtype=np.uint64)) | np.uint64(1)
    for row_slice in byte_chunks(texts):
        words = find_words(texts[row_slice])
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that short texts still fill one shingle.
        pad_positions = np.repeat(words.offsets[1:], shingle_words)
        hashes, lengths = np.insert(words.hashes(), pad_positions, 0), np.insert(
            words.lengths, pad_positions, 0
        )
        shifts = [
            slice(offset, offset + len(hashes) - shingle_words + 1)
            for offset in range(shingle_words)
        ]
        window_hashes = splitmix64(
            sum(hashes[shift] * factor for shift, factor in zip(shifts, factors))
        )
        n_bytes = np.minimum(sum(lengths[shift] for shift in shifts), _MAX_BYTES)
        shingles = -n_bytes << _HASH_BITS | (
            window_hashes >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        starts = words.offsets[:-1] + shingle_words * np.arange(len(n_words))
        counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        for start, count in zip(starts.tolist(), counts.tolist()):
            doc_shingles = np.sort(shingles[start : start + count])
            yield np.concatenate(
                (
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                )
            )


def common_shingles(
    texts_df: DataFrame, shingle_words: int, scratch: Scratch
) -> np.ndarray:
    """Return up to ``RANKED_SHINGLES`` of the most common shingles in ``texts_df``, in ascending order of frequency.

    These only determine shingle order. A prefix join is exact under any order, and fast if common shingles sort last.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in group_text_batches(batches, COUNTING_BATCH_BYTES):
            sets = [
                doc_shingles
                for chunk in chunks
                for doc_shingles in shingle_sets(chunk["text"], shingle_words)
            ]
            chunks.clear()
            shingles = np.concatenate(sets)
            sets.clear()
            shingles.sort()
            shifted = shingles[MIN_BATCH_FREQUENCY - 1 :]
            frequent, excess_counts = count_sorted(
                shifted[shifted == shingles[: len(shifted)]]
            )
            yield pa.record_batch(
                [frequent, excess_counts + MIN_BATCH_FREQUENCY - 1],
                ["shingle", "count"],
            )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    counts_df = scratch.table(
        partial_counts_df.groupBy("shingle").agg(F.sum("count").alias("count")),
        "common-shingles",
    )
    top_shingles = most_frequent(counts_df, RANKED_SHINGLES).toArrow()
    return top_shingles.sort_by([("count", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def compute_signatures(
    texts_df: DataFrame,
    ranked_shingles: np.ndarray,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``size``, 128-bit ``digest`` and ``prefix`` of each ``doc``'s shingle set, plus a ``prefix_digest``
    that hashes the size and prefix together.

    The prefix holds enough of the set's smallest tokens to overlap the prefix of any set that meets ``threshold``.
    A shingle's token is its zero-based rank in ``ranked_shingles``, or the shingle itself if it is unranked.
    """
    ranks = np.argsort(ranked_shingles)
    rank_lookup_bc = texts_df.sparkSession.sparkContext.broadcast(
        (np.append(ranked_shingles[ranks], 0), np.append(ranks, 0))
    )

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        lookup_shingles, lookup_ranks = rank_lookup_bc.value
        positions = np.searchsorted(lookup_shingles, shingles)
        tokens = np.sort(
            np.where(
                lookup_shingles[positions] == shingles,
                lookup_ranks[positions],
                shingles,
            ),
            kind="stable",
        )
        return tokens[: len(tokens) - math.ceil(threshold * len(tokens)) + 1]

    def build_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 2**22):
            sets = list(shingle_sets(chunk["text"], shingle_words))
            sizes, prefixes = list(map(len, sets)), list(map(compute_prefix, sets))
            columns = {
                "doc": chunk["doc"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "prefix_digest": [
                    xxhash.xxh3_128_digest(prefix.tobytes(), size)
                    for prefix, size in zip(prefixes, sizes)
                ],
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, prefixes))),
                    np.concatenate(prefixes),
                ),
            }
            yield pa.RecordBatch.from_pydict(columns)

    signature_schema = (
        "size bigint, digest binary, prefix_digest binary, prefix array<bigint>"
    )
    return map_batches(
        texts_df,
        build_signature_batches,
        f"doc {texts_df.schema['doc'].dataType.simpleString()}, {signature_schema}",
    )


def count_shared_shingles(
    left_text: Column, right_text: Column, shingle_words: int
) -> Column:
    """Count the distinct shingles that two texts share."""

    @F.arrow_udf("long")
    def shared_shingles(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(
            shingle_sets(left_texts, shingle_words),
            shingle_sets(right_texts, shingle_words),
        )
        intersection_sizes = [
            len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs
        ]
        del pairs
        release_memory()
        return pa.array(intersection_sizes, pa.int64())

    return shared_shingles(left_text, right_text)
