"""Vectorized online logistic context mixing for the batch of texts in a single task.

Four predictors look up the odds of the next bit by hashed context: the last two bytes, the last four bytes, the current
word prefix, and that prefix with the previous word. A mixer computes a weighted sum of their log odds, with a gate
selecting the weights from the frequencies of the two word contexts. After each block of text, the weights take a
gradient step on the bits just coded. A final calibration map, learned from the observed outcomes of the mixed odds,
refines the probability. See Mahoney, "Adaptive weighing of context models for lossless data compression" (2005).

An event is a byte in a context, encoded as a 64-bit integer: a 56-bit context hash followed by the byte. Each event has
its own count. Events that share a context and a bit prefix are contiguous when sorted, which gives the per-bit counts.
Texts are processed in lockstep, block by block, so each numpy call covers many texts.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmill.llm.arrays import (
    binary_array,
    byte_chunks,
    count_sorted,
    unique_with_inverse,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    text_bytes,
)

END_OF_TEXT = "\n"
BLOCK_BYTES = 256
# To bound memory, longer texts are split into segments that are each coded as a new text.
SEGMENT_BYTES = 2**18
# Small enough for the arrays of one step to fit in the CPU cache.
SEGMENTS_PER_BATCH = 16

N_PREDICTORS = 4
PREDICTOR_SALTS = splitmix64(np.arange(N_PREDICTORS, dtype=np.uint64))
LOOK_BACK = 4
# The log odds of an event's eight bits as signed bytes (first bit in the lowest byte), and its context's confidence.
PREDICTION_DTYPE = np.dtype([("odds", "<u8"), ("confidence", "u1")])
PSEUDO_COUNT = 0.4

CONFIDENCE_LEVELS = 8
N_GATES = CONFIDENCE_LEVELS**2
INITIAL_WEIGHT = 0.3
LEARNING_RATE = 0.15
# A gate used for fewer bytes than this in a block takes a proportionally smaller gradient step.
FULL_STEP_BYTES = 200

# Log odds are quantized to this many steps per unit and clipped to +/- MAX_ODDS.
ODDS_STEPS = 12
MAX_ODDS = 12 * ODDS_STEPS
N_ODDS = 2 * MAX_ODDS + 1
REFINEMENT_PRIOR = 200

_PROBABILITIES = 1 / (1 + np.exp(-np.arange(-MAX_ODDS, MAX_ODDS + 1) / ODDS_STEPS))
_ERRORS = np.tile(1 - _PROBABILITIES, 8).astype(np.float32)
_ODDS_OFFSETS = (MAX_ODDS + N_ODDS * np.arange(8)[:, None]).astype(np.float32)
_BYTE_REPEAT_MULTIPLIER = np.uint64(0x0101010101010101)
# Both the odds of a deterministic bit and the confidence are saturated at this count.
_MAX_CONTEXT_COUNT = 2**14
_CONTEXT_MASK = ~np.uint64(255)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MixerModel(NamedTuple):
    """Parameters for mixing and calibrating predictions."""

    # Initial weights for each text, indexed by predictor and gate.
    weights: np.ndarray
    # Coding cost in bits, indexed by bit position and mixed log odds.
    costs: np.ndarray


class PredictionIndex(NamedTuple):
    """Index into one predictor's predictions: byte i of the texts uses prediction ``events[picks[i]]``."""

    events: np.ndarray
    picks: np.ndarray


class _MixerInputs(NamedTuple):
    """Each predictor's per-byte lookup indices and odds, plus the confidences of the two word predictors."""

    picks: list[np.ndarray]
    odds: list[np.ndarray]
    confidences: list[np.ndarray]


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Prepare texts for coding: trim and collapse whitespace, lowercase ASCII letters and append ``END_OF_TEXT``."""
    collapsed = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.string()))),
        " ",
    )
    return pc.binary_join_element_wise(pc.ascii_lower(collapsed), END_OF_TEXT, "")


def split_segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split normalised texts into segments. Return the bytes, the segment offsets and each segment's text index."""
    data, offsets = text_bytes(texts)
    n_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), n_segments)
    return (
        data,
        np.append(
            offsets[text_idx] + SEGMENT_BYTES * concat_ranges(0, n_segments),
            offsets[-1],
        ),
        text_idx,
    )


def count_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct events and their counts for texts from :func:`normalise_texts`."""
    return count_sorted(np.sort(_compute_events(texts)))


def predict(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Predict each of the sorted, distinct ``events``, which must include every event counted in their contexts."""
    branch_points = np.zeros(len(events), np.uint8)
    branch_points[1:] = 9 - np.frexp(np.minimum(events[1:] ^ events[:-1], 256))[1]
    return predict_from_branches(branch_points, lengths_to_offsets(counts))


def predict_from_branches(
    branch_points: np.ndarray, cum_counts: np.ndarray
) -> np.ndarray:
    """Like :func:`predict`, but from branch points and cumulative counts. A branch point is the first bit (1 to 8) at
    which an event differs from the previous one, or 0 for the first event of a context.

    The odds are constant between branch points, so only the deltas between consecutive events are computed.
    """
    bounds = np.arange(len(cum_counts))
    branch_points = np.append(branch_points, np.uint8(0))
    splits = []
    for bit in range(8, 0, -1):
        matches = np.flatnonzero(branch_points == bit)
        remaining = np.flatnonzero(branch_points != bit)
        splits.append(
            (
                8 * bit - 8,
                bounds.take(matches - 1),
                bounds.take(matches),
                bounds.take(matches + 1),
            )
        )
        bounds = bounds.take(remaining)
        branch_points = branch_points.take(remaining)

    deltas, (deterministic_odds, confidences) = (
        np.zeros(len(cum_counts), np.uint64),
        _build_count_lookups(),
    )
    for shift, start, middle, stop in splits:
        cum_at_middle = cum_counts.take(middle)
        zeros, ones = (
            cum_at_middle - cum_counts.take(start),
            cum_counts.take(stop) - cum_at_middle,
        )
        parent_odds = deterministic_odds.take(zeros + ones, mode="clip")
        low, high = (
            (
                deterministic_odds.take(count, mode="clip") << 8
                ^ _log_odds(count, other_count)
                ^ parent_odds
            )
            << shift
            for count, other_count in ((zeros, ones), (ones, zeros))
        )
        deltas[start] ^= low
        deltas[middle] ^= low ^ high
        deltas[stop] ^= high
    context_counts = np.repeat(np.diff(cum_counts.take(bounds)), np.diff(bounds))
    odds = np.bitwise_xor.accumulate(deltas[:-1]) ^ deterministic_odds.take(
        context_counts, mode="clip"
    )
    return build_predictions(odds, confidences.take(context_counts, mode="clip"))


def build_predictions(odds: np.ndarray, confidences: np.ndarray) -> np.ndarray:
    predictions = np.empty(len(odds), PREDICTION_DTYPE)
    predictions["odds"], predictions["confidence"] = odds, confidences
    return predictions


def _log_odds(counts: np.ndarray, other_counts: np.ndarray | int) -> np.ndarray:
    odds = ((counts + PSEUDO_COUNT) / (other_counts + PSEUDO_COUNT)).astype(np.float32)
    return (
        np.rint((ODDS_STEPS * np.log(odds)).clip(-127, 127))
        .astype(np.int8)
        .view(np.uint8)
    )


@cache
def _build_count_lookups() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from context count to the odds of eight deterministic bits and to the confidence level."""
    counts = np.arange(_MAX_CONTEXT_COUNT + 1)
    return _log_odds(counts, 0) * _BYTE_REPEAT_MULTIPLIER, np.minimum(
        np.log2(1 + counts), CONFIDENCE_LEVELS - 1
    ).astype(np.uint8)


def untuned_model() -> MixerModel:
    """Return a model with uniform weights and no calibration."""
    return MixerModel(
        np.full((N_PREDICTORS, N_GATES), INITIAL_WEIGHT, np.float32),
        refined_costs(np.zeros(8 * N_ODDS)),
    )


def refined_costs(outcomes: np.ndarray) -> np.ndarray:
    """Calibrate costs from a histogram of the odds given to observed bits. A bit's two probabilities still sum to 1."""
    smoothed_counts = outcomes.reshape(8, N_ODDS) + REFINEMENT_PRIOR * _PROBABILITIES
    return (
        -np.log2(smoothed_counts / (smoothed_counts + smoothed_counts[:, ::-1]))
        .astype(np.float32)
        .ravel()
    )


def tune(
    texts: pa.Array,
    predictions: np.ndarray,
    indices: Sequence[PredictionIndex],
    weights: np.ndarray,
    outcomes: np.ndarray,
) -> None:
    """Train shared ``weights`` in place on all ``texts`` and accumulate a histogram of mixed odds in ``outcomes``."""
    (data, offsets, _), inputs = split_segments(texts), _build_mixer_inputs(
        predictions, indices
    )
    lengths = np.diff(offsets)
    for chunk in byte_chunks(
        binary_array(data, offsets), 2 * SEGMENT_BYTES, row_bytes=BLOCK_BYTES
    ):
        batch = chunk.start + np.argsort(-lengths[chunk], kind="stable")
        for is_text, odds_bins in _mix_predictions(
            inputs, offsets[batch], lengths[batch], weights
        ):
            outcomes += np.bincount(
                odds_bins.compress(is_text, axis=1).ravel(), minlength=len(outcomes)
            )


def code_lengths(
    model: MixerModel,
    texts: pa.Array,
    predictions: np.ndarray,
    indices: Sequence[PredictionIndex] | None = None,
) -> np.ndarray:
    """Return each text's code length in bits, given ``predictions`` for the events from :func:`count_events`.

    Predictions in any other order require ``indices`` by predictor and byte. Each text adapts its own copy of the
    weights, so texts are scored independently.
    """
    if indices is None:
        event_indices = unique_with_inverse(_compute_events(texts))[1].reshape(
            N_PREDICTORS, -1
        )
        indices = [
            PredictionIndex(events, np.arange(len(events))) for events in event_indices
        ]
    (_, offsets, text_idx), inputs = split_segments(texts), _build_mixer_inputs(
        predictions, indices
    )
    lengths = np.diff(offsets)
    bits = np.zeros(len(text_idx))
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), SEGMENTS_PER_BATCH):
        batch = longest_first[start : start + SEGMENTS_PER_BATCH]
        for is_text, odds_bins in _mix_predictions(
            inputs, offsets[batch], lengths[batch], np.tile(model.weights, len(batch))
        ):
            block_bits = (
                (model.costs.take(odds_bins, mode="wrap").sum(axis=0) * is_text)
                .reshape(-1, BLOCK_BYTES)
                .sum(axis=1)
            )
            bits[batch[: len(block_bits)]] += block_bits
    return np.bincount(text_idx, bits, len(texts))


def _build_mixer_inputs(
    predictions: np.ndarray, indices: Sequence[PredictionIndex]
) -> _MixerInputs:
    odds = predictions["odds"].copy()
    confidences = predictions["confidence"].copy()
    predictor_odds = [pc.take(odds, index.events).to_numpy() for index in indices]
    word_confidences = [
        pc.take(confidences, index.events).to_numpy() for index in indices[-2:]
    ]
    return _MixerInputs(
        [index.picks for index in indices], predictor_odds, word_confidences
    )


def _mix_predictions(
    mixer_inputs: _MixerInputs,
    starts: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Mix predictions block by block for segments sorted longest first. Each step yields a mask of the text bytes and
    their bits' indices into the cost table, then updates ``weights`` in place.

    ``weights`` holds either the concatenated gates of each segment or a single set shared by all segments.
    """
    gate_offsets = np.repeat(
        N_GATES * np.arange(len(starts)) % weights.shape[1], BLOCK_BYTES
    )
    first_blocks = (starts[:, None] + np.arange(BLOCK_BYTES)).ravel()
    stops = np.repeat(starts + lengths, BLOCK_BYTES)
    for offset in range(0, lengths[0], BLOCK_BYTES):
        size = BLOCK_BYTES * np.count_nonzero(lengths > offset)
        positions = first_blocks[:size] + offset
        block_indices = [
            indices.take(positions, mode="clip").astype(np.intp)
            for indices in mixer_inputs.picks
        ]
        word_conf, pair_conf = map(
            np.ndarray.take, mixer_inputs.confidences, block_indices[-2:]
        )
        gates = gate_offsets[:size] + (word_conf * CONFIDENCE_LEVELS + pair_conf)
        is_text = positions < stops[:size]
        inputs = np.concatenate(
            list(map(np.ndarray.take, mixer_inputs.odds, block_indices))
        ).view(np.int8)
        inputs = (
            inputs.reshape(N_PREDICTORS, size, 8)
            .transpose(0, 2, 1)
            .copy()
            .astype(np.float32)
        )
        mixed = np.einsum("kbp,kp->bp", inputs, weights.take(gates, axis=1))
        np.rint(mixed, out=mixed).clip(-MAX_ODDS, MAX_ODDS, out=mixed)
        mixed += _ODDS_OFFSETS
        odds_bins = mixed.astype(np.intp)
        yield is_text, odds_bins

        gradients = (
            np.einsum(
                "kbp,bp->kp", inputs, _ERRORS.take(odds_bins, out=mixed, mode="wrap")
            )
            * is_text
        )
        rates = (
            LEARNING_RATE / ODDS_STEPS / (np.bincount(gates, is_text) + FULL_STEP_BYTES)
        )
        for predictor_weights, gradient in zip(weights, gradients):
            predictor_weights[: len(rates)] += rates * np.bincount(gates, gradient)


def _compute_contexts(stream: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each predictor's 64-bit context for every byte after the first ``LOOK_BACK`` bytes."""
    last_four = np.ndarray(len(stream) - LOOK_BACK, "<u4", stream, strides=(1,)).astype(
        np.uint64
    )
    starts = np.append(
        0,
        np.flatnonzero((stream[:-1] == ord(" ")) | (stream[:-1] == ord(END_OF_TEXT)))
        + 1,
    )
    lengths = np.diff(starts, append=len(stream))
    byte_hashes = splitmix64((concat_ranges(0, lengths) << 8 | stream).view(np.uint64))
    prefix_sums = np.cumsum(byte_hashes) - byte_hashes
    start_sums = prefix_sums[starts]
    previous_word = splitmix64(np.diff(start_sums, prepend=start_sums[:1]))
    word, word_pair = (
        prefix_sums - np.repeat(base, lengths)
        for base in (start_sums, start_sums - previous_word)
    )
    return last_four >> 16, last_four, word[LOOK_BACK:], word_pair[LOOK_BACK:]


def _compute_events(texts: pa.Array) -> np.ndarray:
    """Return the event for every byte, concatenated in predictor order.

    A multiplicative hash is enough to distribute the contexts evenly: they are at most four bytes or already hashed.
    """
    data, offsets, _ = split_segments(texts)
    pad_positions = np.repeat(offsets[:-1], LOOK_BACK)
    is_text = np.insert(np.ones(len(data), bool), pad_positions, False)[LOOK_BACK:]
    contexts = zip(
        _compute_contexts(np.insert(data, pad_positions, ord(END_OF_TEXT))),
        PREDICTOR_SALTS,
    )
    return np.concatenate(
        [
            (context[is_text] + salt) * _HASH_MULTIPLIER & _CONTEXT_MASK | data
            for context, salt in contexts
        ]
    )
