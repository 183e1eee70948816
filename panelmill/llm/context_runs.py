"""Compact encoding of context mixer events for shuffling and storage.

A run is a context plus up to ``RUN_BYTES`` bytes of the word that follows it. It represents one event per byte but
stores only one hash, because the bytes themselves identify the later contexts. Each run is a column of three 64-bit
integers: the hash, the first eight bytes, and the remaining bytes followed by the run length. Runs that share an event
are contiguous when sorted, so prediction only needs each run's branch point: where it first differs from the previous run.

All runs of a context go to the same shard. To avoid skew where many different words can follow (with no previous word,
or after one of the ``hot_words``), a word is split into runs of ``SHORT_RUN_BYTES``, each keyed by its prefix hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmill.llm import context_mixer as mixer
from panelmill.llm.arrays import (
    BYTE_PREFIX_MASKS,
    WordSpans,
    binary_array,
    lengths_to_offsets,
    splitmix64,
    text_bytes,
)

RUN_BYTES = 15
SHORT_RUN_BYTES, SHORT_RUNS_AFTER_HOT_WORD = 2, 2
# Small enough for a chunk's run arrays to fit in the CPU cache.
SPANS_PER_CHUNK = 2**13

# At each byte, a run can start a new context or diverge from the previous run at one of eight bits.
_BRANCH_POINTS_PER_BYTE = 9
# Masks of the text bits in a run's two text integers, indexed by run length.
_TEXT_BIT_MASKS = BYTE_PREFIX_MASKS[
    (np.arange(RUN_BYTES + 1) - [[0], [8]]).clip(0, 8)
].byteswap()


class _Spans(NamedTuple):
    """One predictor's input spans: single bytes or whole words, each with its context."""

    # The sort order that groups equal spans, the group boundaries in that order, and the segment offsets.
    order: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    # One entry per distinct span.
    lengths: np.ndarray
    n_runs: np.ndarray

    def times(self, copies: np.ndarray) -> np.ndarray:
        """Count the occurrences of each distinct span, weighted by the number of ``copies`` of each segment."""
        if (copies == 1).all():
            return np.diff(self.bounds)
        span_weights = np.repeat(
            copies.astype(np.min_scalar_type(copies.max())), np.diff(self.offsets)
        )
        return np.add.reduceat(
            span_weights[self.order], self.bounds[:-1], dtype=np.int64
        )

    def picks(self) -> np.ndarray:
        """Return each text byte's index into the concatenated bytes of the distinct spans."""
        span_ids = np.empty(len(self.order), np.int32)
        span_ids[self.order] = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), np.diff(self.bounds)
        )
        return (
            _range_indices(lengths_to_offsets(self.lengths), span_ids)
            if self.lengths.max() > 1
            else span_ids
        )


class TextRuns:
    """The sorted, distinct ``runs`` of a batch of normalised texts. ``hot_words`` must be the same across a corpus."""

    def __init__(self, texts: pa.Array, hot_words: np.ndarray) -> None:
        data, offsets, self._text_no = mixer.split_segments(texts)
        self._spans, runs = zip(
            *_byte_spans(data, offsets), *_word_spans(data, offsets, hot_words)
        )
        runs = np.hstack([chunk for chunks in runs for chunk in chunks])
        # Spans are already ordered by their bytes, so only the contexts need sorting.
        self.runs, run_indices = _deduplicate_with_order(
            runs, _argsort_upper_bits(get_context_hashes(runs))
        )
        self._places = np.split(
            run_indices,
            np.cumsum([int(spans.n_runs.sum()) for spans in self._spans[:-1]]),
        )

    def counts(self, copies: np.ndarray) -> np.ndarray:
        """Count the occurrences of each run, weighted by the number of ``copies`` of each text."""
        counts = np.zeros(self.runs.shape[1], np.int64)
        for spans, run_indices in zip(self._spans, self._places):
            np.add.at(
                counts,
                run_indices,
                np.repeat(spans.times(copies[self._text_no]), spans.n_runs),
            )
        return counts

    def event_places(self) -> list[mixer.PredictionIndex]:
        """Return one index per predictor that maps the texts' events to the output of :func:`predict_runs`."""
        events, offsets = _event_indices(self.runs)
        span_events = [
            events.take(_range_indices(offsets, run_indices))
            for run_indices in self._places
        ]
        # The first two predictors have the same spans.
        byte_indices = [spans.picks() for spans in self._spans[1:]]
        return list(
            map(mixer.PredictionIndex, span_events, [byte_indices[0], *byte_indices])
        )


def get_context_hashes(runs: np.ndarray) -> np.ndarray:
    """Return a view of the runs' context hashes. Each occupies the upper 56 bits, with a zero low byte."""
    return runs[0]


def get_run_lengths(runs: np.ndarray) -> np.ndarray:
    return runs[2].astype(np.uint8)


def find_branch_points(runs: np.ndarray) -> np.ndarray:
    """Find where each of the sorted, distinct ``runs`` first differs from the previous run.

    The value is ``_BRANCH_POINTS_PER_BYTE`` per shared event, plus the mixer's branch point for the next event.
    """
    branch_points = np.zeros(runs.shape[1], np.uint8)
    prev_idx = np.flatnonzero(
        get_context_hashes(runs)[1:] == get_context_hashes(runs)[:-1]
    )
    head, tail = (
        _leading_zeros(text.take(prev_idx) ^ text[1:].take(prev_idx))
        for text in runs[1:]
    )
    bits = head + tail * (head == 64)
    branch_points[1:][prev_idx] = np.minimum(
        bits + (bits >> 3) + 1,
        _BRANCH_POINTS_PER_BYTE * get_run_lengths(runs).take(prev_idx),
    )
    return branch_points


def deduplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``runs`` and the inverse indices. The input array is overwritten."""
    text_order = _argsort_upper_bits(runs[1])
    return _deduplicate_with_order(
        runs,
        text_order.take(_argsort_upper_bits(get_context_hashes(runs).take(text_order))),
    )


def predict_runs(
    requests: list[np.ndarray], known: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield predictions for each array of sorted, distinct runs, skipping events shared with the previous run.

    The ``known`` runs and their ``counts`` must include everything counted in the requested contexts.
    """
    runs, run_indices = deduplicate_runs(np.hstack([*requests, known]))
    *requests, known = np.split(
        run_indices, np.cumsum([request.shape[1] for request in requests])
    )
    totals = np.zeros(runs.shape[1], np.int64)
    totals[known] = counts
    return predict_runs_by_index(
        requests, find_branch_points(runs), get_run_lengths(runs), totals
    )


def predict_runs_by_index(
    requests: list[np.ndarray],
    branch_points: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Like :func:`predict_runs`, but each request holds ascending indices into sorted, distinct runs. Counts may be 0."""
    is_requested = np.zeros(len(branch_points), bool)
    is_requested[np.concatenate(requests)] = True
    offsets = lengths_to_offsets(lengths * is_requested)
    byte_to_event, *fields = _predict_bytes(
        branch_points, lengths, counts, is_requested, offsets
    )
    for indices in requests:
        n_shared = np.append(
            0,
            np.minimum.reduceat(branch_points[: indices[-1] + 1], indices[:-1] + 1)
            // _BRANCH_POINTS_PER_BYTE,
        )
        events = byte_to_event.take(_range_indices(offsets, indices, n_shared))
        yield mixer.build_predictions(*(field.take(events) for field in fields))


def _predict_bytes(
    branch_points: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    is_requested: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the event index of each requested byte, laid out by ``offsets``, and the events' odds and confidences.

    At each byte depth, only runs that still share a prefix with a requested run stay active. Once a run is the only one
    in its context, all its remaining bytes have the same prediction.
    """
    requested = np.flatnonzero(is_requested)
    predictions = [
        mixer.predict_from_branches(
            np.zeros(len(requested), np.uint8),
            lengths_to_offsets(counts.take(requested)),
        )
    ]
    byte_to_event = np.repeat(
        np.arange(len(requested), dtype=np.int32), lengths.take(requested)
    )
    active_runs = np.arange(len(branch_points))
    for depth in range(RUN_BYTES):
        branch_offset = _BRANCH_POINTS_PER_BYTE * depth
        is_first = np.append(
            branch_points < branch_offset + _BRANCH_POINTS_PER_BYTE, True
        )
        bounds = np.flatnonzero(is_first)
        requested = np.flatnonzero(is_requested)
        event_ids = np.cumsum(is_first[:-1], dtype=np.intp) - 1
        requested_events = event_ids.take(requested)
        byte_to_event[offsets.take(active_runs.take(requested)) + depth] = (
            requested_events + sum(map(len, predictions))
        )
        event_branch_points = (
            branch_points.take(bounds[:-1]).clip(branch_offset, 255) - branch_offset
        )
        predictions.append(
            mixer.predict_from_branches(
                event_branch_points, lengths_to_offsets(counts).take(bounds)
            )
        )

        is_event_requested = np.zeros(len(bounds), bool)
        is_event_requested[requested_events] = True
        remaining = np.flatnonzero(
            is_event_requested.take(event_ids)
            & (lengths > depth + 1)
            & ~(is_first[:-1] & is_first[1:])
        )
        if not len(remaining):
            break
        columns = active_runs, branch_points, lengths, counts, is_requested
        active_runs, branch_points, lengths, counts, is_requested = (
            column.take(remaining) for column in columns
        )
    return byte_to_event, *(
        np.concatenate([chunk[name] for chunk in predictions])
        for name in mixer.PREDICTION_DTYPE.names
    )


def _event_indices(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct event index of each byte of the sorted, distinct ``runs``, and the runs' byte offsets."""
    lengths = get_run_lengths(runs)
    n_shared = find_branch_points(runs) // _BRANCH_POINTS_PER_BYTE
    offsets = lengths_to_offsets(lengths)
    sharing_runs = np.flatnonzero(n_shared > 0)
    event_ids = np.ones(offsets[-1], np.int32)
    event_ids[0], event_ids[offsets.take(sharing_runs)] = 0, 1 - n_shared.take(
        sharing_runs
    ).view(np.int8)
    event_ids = np.cumsum(event_ids, dtype=np.int32)
    for depth in range(n_shared.max()):
        source_runs = np.maximum.accumulate(
            (sharing_runs - 1) * (n_shared.take(sharing_runs - 1) <= depth)
        )
        event_ids[depth:][offsets.take(sharing_runs)] = event_ids[depth:].take(
            offsets.take(source_runs)
        )
        sharing_runs = sharing_runs.compress(n_shared.take(sharing_runs) > depth + 1)
    return event_ids, offsets


def _range_indices(
    offsets: np.ndarray, selected: np.ndarray, skip: np.ndarray | int = 0
) -> np.ndarray:
    """Concatenate the indices of the ``selected`` ranges of ``offsets``, omitting the first ``skip`` of each.

    Every selected range must be longer than its ``skip``.
    """
    starts = offsets.take(selected) + skip
    stops = offsets[1:].take(selected)
    ends = np.cumsum(stops - starts)
    deltas = np.ones(ends[-1], np.int32)
    deltas[0], deltas[ends[:-1]] = starts[0], starts[1:] - stops[:-1] + 1
    return np.cumsum(deltas, dtype=np.int32)


def _leading_zeros(values: np.ndarray) -> np.ndarray:
    """Count leading zeros using the float exponent. Clearing adjacent set bits keeps the exponent from rounding up."""
    exponents = (values & ~(values >> 1)).astype(np.float32).view(np.int32) >> 23
    return np.minimum(127 + 63 - exponents, 64).astype(np.uint8)


def _argsort_upper_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the upper bits of ``keys``, which leaves little work for an exact sort."""
    position_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = keys & ~position_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= position_mask
    return order.view(np.int64)


def _group_keys(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group integer keys of width ``key_bits``. Return the sort order, the group boundaries and the distinct keys.

    If a key and its position fit in 64 bits together, a single sort gives all three. ``keys`` is overwritten.
    """
    position_bits = len(keys).bit_length()
    if key_bits + position_bits > 64:
        order = np.argsort(keys)
        keys = keys.take(order)
    else:
        keys <<= position_bits
        keys |= np.arange(len(keys), dtype=np.uint32)
        keys.sort()
        order = keys.astype(np.int32) & 2**position_bits - 1
        keys >>= position_bits
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    return order, bounds, keys.take(bounds[:-1])


def _deduplicate_with_order(
    runs: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`deduplicate_runs`, given an exact or approximate sort ``order``. Reorders ``runs`` in place."""
    for row in runs:
        row[:] = row.take(order)
    differs = runs[:, 1:] != runs[:, :-1]
    decreases = runs[:, 1:] < runs[:, :-1]
    is_new = np.append(True, differs[0] | differs[1] | differs[2])
    runs = runs.compress(is_new, axis=1)
    run_ids = np.cumsum(is_new, dtype=np.int32) - 1
    if (decreases[0] | ~differs[0] & (decreases[1] | ~differs[1] & decreases[2])).any():
        keys = (
            runs.T.astype(">u8", order="C")
            .view(f"S{len(runs) * runs.itemsize}")
            .ravel()
        )
        runs, id_mapping = _deduplicate_with_order(
            runs, np.argsort(keys, kind="stable")
        )
        run_ids = id_mapping.take(run_ids)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = run_ids
    return runs, inverse


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _byte_spans(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[_Spans, list[np.ndarray]]]:
    """Yield the byte spans and the runs of the distinct spans, for the two-byte and then the four-byte context."""
    five_grams = (
        _sliding_uint64_view(np.pad(data, (mixer.LOOK_BACK, 7 - mixer.LOOK_BACK)))
        & BYTE_PREFIX_MASKS[5]
    )
    for position in range(mixer.LOOK_BACK):
        pad_indices = offsets[:-1][np.diff(offsets) > position] + position
        five_grams.view(np.uint8).reshape(-1, 8)[
            pad_indices, : mixer.LOOK_BACK - position
        ] = ord(mixer.END_OF_TEXT)
    order, bounds, five_grams = _group_keys(five_grams, 8 * 5)
    ones = np.ones(len(five_grams), np.uint8)
    spans = _Spans(order, bounds, offsets, ones, ones)
    last_four = five_grams & BYTE_PREFIX_MASKS[4]
    for contexts, salt in zip((last_four >> 16, last_four), mixer.PREDICTOR_SALTS):
        yield spans, [
            np.stack((splitmix64(contexts + salt) << 8, five_grams >> 32 << 56, ones))
        ]


def _word_spans(
    data: np.ndarray, offsets: np.ndarray, hot_words: np.ndarray
) -> Iterator[tuple[_Spans, list[np.ndarray]]]:
    """Yield the word spans (with trailing delimiter) and the runs of the distinct spans, for unigrams then bigrams."""
    is_boundary = np.append(True, data == ord(" "))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = binary_array(data, bounds).dictionary_encode()
    segment_offsets = np.searchsorted(bounds, offsets)
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    word_ids, (vocab_bytes, starts) = ranks.take(
        encoded.indices.to_numpy()
    ), text_bytes(encoded.dictionary.take(order))
    vocab_bytes, starts, lengths = (
        np.pad(vocab_bytes, (0, RUN_BYTES + 1)),
        starts[:-1],
        np.diff(starts),
    )
    word_bits, (word_salt, pair_salt) = (
        len(lengths).bit_length(),
        mixer.PREDICTOR_SALTS[2:],
    )

    # A sentinel word with hash 0 precedes each segment.
    word_hashes = np.append(
        WordSpans(vocab_bytes, starts, lengths - 1, segment_offsets).hashes(),
        np.uint64(0),
    )
    prev_ids = np.roll(word_ids, 1)
    prev_ids[segment_offsets[:-1]] = len(lengths)
    order, bounds, pairs = _group_keys(
        (word_ids.astype(np.int64) << word_bits | prev_ids).view(np.uint64),
        2 * word_bits,
    )
    n_runs, runs = _cut(
        vocab_bytes, np.full(len(lengths), word_salt), starts, lengths, lengths
    )
    yield _Spans(
        order,
        lengths_to_offsets(np.bincount(word_ids)),
        segment_offsets,
        lengths,
        n_runs,
    ), runs

    word_ids = pairs.view(np.int64) >> word_bits
    prev_ids = pairs.view(np.int64) & 2**word_bits - 1
    is_hot = pc.is_in(word_hashes, pa.array(hot_words)).to_numpy(zero_copy_only=False)
    max_short_runs = SHORT_RUNS_AFTER_HOT_WORD * is_hot.take(prev_ids)
    lengths = lengths.take(word_ids)
    n_runs, runs = _cut(
        vocab_bytes,
        splitmix64(word_hashes + pair_salt).take(prev_ids),
        starts.take(word_ids),
        lengths,
        max_short_runs,
    )
    yield _Spans(order, bounds, segment_offsets, lengths, n_runs), runs


def _cut(
    data: np.ndarray,
    contexts: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_short_runs: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Split the spans of ``data`` into runs. Return the run count per span and chunks of runs in span order."""
    n_short = np.minimum(max_short_runs, -(-lengths // SHORT_RUN_BYTES))
    n_runs = n_short - (SHORT_RUN_BYTES * n_short - lengths) // RUN_BYTES
    splits = range(SPANS_PER_CHUNK, len(starts), SPANS_PER_CHUNK)
    windows = _sliding_uint64_view(data).view(">u8").astype(np.uint64)
    chunks = zip(
        *(
            np.split(column, splits)
            for column in (contexts, starts, lengths, n_short, n_runs)
        )
    )
    return n_runs, [_encode_runs(windows, *chunk) for chunk in chunks]


def _encode_runs(
    windows: np.ndarray,
    contexts: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    n_short: np.ndarray,
    n_runs: np.ndarray,
) -> np.ndarray:
    span_ids = np.repeat(np.arange(len(starts)), n_runs)
    first_runs = lengths_to_offsets(n_runs)[:-1]
    run_idx = np.arange(len(span_ids)) - first_runs.take(span_ids)
    n_short = n_short.take(span_ids)
    byte_offsets = RUN_BYTES * run_idx - (RUN_BYTES - SHORT_RUN_BYTES) * np.minimum(
        run_idx, n_short
    )
    starts = starts.take(span_ids) + byte_offsets
    lengths = lengths.take(span_ids) - byte_offsets
    lengths = np.minimum(
        lengths, RUN_BYTES - (RUN_BYTES - SHORT_RUN_BYTES) * (run_idx < n_short)
    )
    head = windows.take(starts) & _TEXT_BIT_MASKS[0].take(lengths)
    tail = windows[8:].take(starts) & _TEXT_BIT_MASKS[1].take(lengths) | lengths.view(
        np.uint64
    )
    content_hashes = splitmix64(
        splitmix64(splitmix64(head) + tail) + run_idx.view(np.uint64)
    )
    hashes = np.cumsum(content_hashes) - content_hashes
    hashes += (contexts - hashes.take(first_runs)).take(span_ids)
    return np.stack((hashes << 8, head, tail))
