"""Vectorised helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelmill.llm.text import WHITE_SPACE

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = build_translation_table(WHITE_SPACE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets. Nulls are not supported."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Yield slices of ``texts`` of up to ``max_bytes`` each, including ``row_bytes`` of overhead per row.

    An oversized text gets its own slice.
    """
    offsets = text_bytes(texts)[1] + row_bytes * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`byte_chunks` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in byte_chunks(batch["text"], max_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run of integers, or 0 for an empty run. Unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    run_starts = np.flatnonzero(is_new)
    return values[run_starts], np.diff(run_starts, append=len(values))


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit ``hashes`` and the inverse indices, faster than ``np.unique``.

    Sorting their high bits, with the original index packed into the low bits, leaves only short runs unsorted.
    """
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & position_mask).view(np.int64)
    nearly_sorted = hashes.take(order)
    refined_order = np.argsort(nearly_sorted, kind="stable")
    distinct, counts = count_sorted(nearly_sorted.take(refined_order))
    del nearly_sorted
    inverse = np.empty(len(hashes), np.int32)
    inverse[order.take(refined_order)] = np.repeat(
        np.arange(len(distinct), dtype=np.int32), counts
    )
    return distinct, inverse


class WordSpans(NamedTuple):
    """Tokenized texts, stored as spans of ``data``. Text i contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes. Words are read in 8-byte blocks."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            blocks[self.starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = blocks[
            np.repeat(self.starts[long_words], n_tail_blocks) + byte_offsets
        ]
        tail_blocks &= BYTE_PREFIX_MASKS[
            np.minimum(np.repeat(lengths[long_words], n_tail_blocks) - byte_offsets, 8)
        ]
        hashes[long_words] += run_sums(
            splitmix64(splitmix64(tail_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_blocks),
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA


def find_words(texts: pa.Array, table: bytes = WHITESPACE_TRANSLATION) -> WordSpans:
    """Tokenize ``texts`` into words after applying a ``table`` from :func:`build_translation_table`."""
    raw, offsets = text_bytes(texts)
    data = np.frombuffer(raw.tobytes().translate(table) + b" " * 8, np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data), bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word ^ continues_word)
    inclusive_ends = np.flatnonzero(in_word[:-1] ^ continues_word[1:])
    return WordSpans(
        data, starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)
    )
