"""Exact context counts for a corpus, partitioned into a number of shards that scales with the corpus size.

Texts are partitioned into batches called lots. Each lot shuffles its distinct event runs and their counts to the shards
that own their contexts. Each shard sums the counts, indexes the runs of each lot, and is materialized. For scoring, a
lot receives one prediction per event from every shard, in the order sent. As a result, no context is dropped or shares
its counts, no task holds the whole model, and a run is sent to its shard only once per lot.

Predictions are several times larger than both the text and the counts, so they are never materialized. Lots are scored
in sequential waves, and only one wave's shuffle files are on disk at a time.
"""

import io
import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm import context_mixer as mixer
from panelmill.llm.arrays import count_sorted, lengths_to_offsets
from panelmill.llm.context_runs import (
    RUN_BYTES,
    TextRuns,
    deduplicate_runs,
    find_branch_points,
    get_context_hashes,
    get_run_lengths,
    predict_runs_by_index,
)
from panelmill.llm.tables import Scratch
from panelmill.llm.workers import (
    Batches,
    limit_arrow_batch_size,
    map_batches_retaining_memory,
)

LOT_BYTES = 2**22
MAX_WAVES, MIN_WAVE_LOTS = 6, 6
# Maximum number of lots that one task counts or scores sequentially, to amortize task startup cost.
COUNTED_PER_TASK, SCORED_PER_TASK = 8, 2
LEARNED, TUNING, HELD_OUT = range(3)

_LOT_SCHEMA = "lot int, role int, packed binary"
_MESSAGE_SCHEMA = "shard int, lot int, role int, packed binary"
_SHARD_SCHEMA = "shard int, packed binary, asked binary"
_RESPONSE_SCHEMA = "shard int, lot int, packed binary"
# Rows are large and already compressed. Write one row per row group so that a wave reads only its own lots.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}
# Header of each packed array: item count, item size and compressed size.
_HEADER_FORMAT = "<IBI"
# Mask of the text bytes that follow a run's hash, indexed by run length.
_TEXT_BYTE_MASK = np.tri(RUN_BYTES + 1, k=-1, dtype=bool)


class ContextCounts:
    """Sharded context counts of ``texts``, used to predict each text. Requires ``doc_id``, ``text`` and ``role`` columns.

    ``frequent_words`` are word hashes in descending frequency. They reduce shard skew without affecting predictions.
    """

    def __init__(
        self, texts: DataFrame, scratch: Scratch, frequent_words: Sequence[int] = ()
    ) -> None:
        bytes_per_role = dict(
            texts.groupBy("role")
            .agg(F.sum(F.octet_length("text") + mixer.BLOCK_BYTES))
            .collect()
        )
        lots_per_role = [
            math.ceil(bytes_per_role.get(role, 0) / LOT_BYTES)
            for role in (LEARNED, TUNING, HELD_OUT)
        ]
        first_lot, n_role_lots = (
            F.lit(values)[F.col("role")]
            for values in (lengths_to_offsets(lots_per_role).tolist(), lots_per_role)
        )
        lot_id = first_lot + F.pmod(F.xxhash64("doc_id", "text"), n_role_lots)
        self._scratch = scratch
        self._n_lots = max(sum(lots_per_role), 1)
        self._cores = texts.sparkSession.sparkContext.defaultParallelism
        self._tuning_lots = range(
            lots_per_role[LEARNED], lots_per_role[LEARNED] + lots_per_role[TUNING]
        )
        n_waves = min(MAX_WAVES, math.ceil(self._n_lots / MIN_WAVE_LOTS))
        self._per_wave = math.ceil(self._n_lots / n_waves)

        partitioned = limit_arrow_batch_size(texts).withColumn(
            "lot", lot_id.cast("int")
        )
        partitioned = partitioned.repartitionById(self._n_tasks(self._n_lots), "lot")
        distinct = partitioned.groupBy(partitioned.columns).agg(
            F.count("*").alias("copies")
        )
        self._lots = scratch.table(
            distinct.groupBy("lot").applyInArrow(_pack_lot, _LOT_SCHEMA),
            "lots",
            _PACKED_WRITE_OPTIONS,
        )
        # With one shard per lot, any less frequent word precedes fewer runs than an average shard receives.
        self._hot_words = np.array(frequent_words[: self._n_lots], np.int64).view(
            np.uint64
        )
        shards = _map_groups(
            self._sent(),
            "shard",
            self._n_tasks(self._n_lots),
            _aggregate_shard,
            _SHARD_SCHEMA,
        )
        self._shards = scratch.table(shards, "shards", _PACKED_WRITE_OPTIONS)

    def map_lots(
        self,
        func: Callable[
            [pa.RecordBatch, np.ndarray, list[mixer.PredictionIndex]], pa.Table
        ],
        schema: str,
        unseen: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each lot's distinct rows, predictions and prediction indices, and materialize the results.

        Each row has a ``copies`` count and normalised ``text``. If ``unseen`` is set, only the ``TUNING`` texts are
        processed, using counts from the ``LEARNED`` texts alone.
        """
        hot_words = self._hot_words

        def process_lot(messages: list[dict]) -> list[pa.RecordBatch]:
            messages.sort(key=lambda message: message["shard"])
            rows = _unpack_lot(messages.pop(0)["packed"])
            indices = TextRuns(rows["text"], hot_words).event_places()
            predictions = _unpack_predictions(
                [message.pop("packed") for message in messages]
            )
            return func(rows, predictions, indices).to_batches()

        def process_wave(wave: range) -> DataFrame:
            def query_shards(batches: Batches) -> Batches:
                return _flat_map_rows(
                    batches, lambda shard: _build_responses(shard, wave, unseen)
                )

            wave_lots = self._lots.filter(
                F.col("lot").between(wave.start, wave.stop - 1)
            ).drop("role")
            shards = self._shards.coalesce(self._n_tasks(max(len(wave), self._cores)))
            responses = map_batches_retaining_memory(
                shards, query_shards, _RESPONSE_SCHEMA
            ).unionByName(wave_lots.withColumn("shard", F.lit(-1)))
            n_tasks = self._n_tasks(len(wave), SCORED_PER_TASK)
            return self._scratch.table(
                _map_groups(responses, "lot", n_tasks, process_lot, schema), "results"
            )

        lot_ids = self._tuning_lots if unseen else range(self._n_lots)
        starts = range(0, max(len(lot_ids), 1), self._per_wave)
        return reduce(
            DataFrame.unionByName,
            (process_wave(lot_ids[start : start + self._per_wave]) for start in starts),
        )

    def _sent(self) -> DataFrame:
        """Split each lot's runs and counts into per-shard messages. Shards own equal ranges of context hashes."""
        n_shards = self._n_lots
        hot_words = self._hot_words

        def build_messages(lot: dict) -> Iterator[dict]:
            rows = _unpack_lot(lot.pop("packed"))
            text_runs = TextRuns(rows["text"], hot_words)
            columns = (
                [text_runs.runs]
                if lot["role"] == HELD_OUT
                else [text_runs.runs, text_runs.counts(rows["copies"].to_numpy())]
            )
            shard_ids, sizes = count_sorted(
                (get_context_hashes(text_runs.runs) >> 32) * n_shards >> 32
            )
            bounds = lengths_to_offsets(sizes)
            for shard_id, shard_slice in zip(
                shard_ids.tolist(), map(slice, bounds, bounds[1:])
            ):
                yield {
                    "shard": shard_id,
                    **lot,
                    "packed": _pack_runs(
                        *(column[..., shard_slice] for column in columns)
                    ),
                }

        lots = self._lots.coalesce(self._n_tasks(self._n_lots))
        return map_batches_retaining_memory(
            lots,
            lambda batches: _flat_map_rows(batches, build_messages),
            _MESSAGE_SCHEMA,
        )

    def _n_tasks(self, n_lots: int, lots_per_task: int = COUNTED_PER_TASK) -> int:
        """Return the task count, rounded up to a multiple of the core count and capped at the number of lots."""
        return max(
            1,
            min(
                n_lots, self._cores * math.ceil(n_lots / (self._cores * lots_per_task))
            ),
        )


def _map_groups(
    messages: DataFrame,
    key: str,
    n_tasks: int,
    func: Callable[[list[dict]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group ``messages`` by ``key`` (shard or lot) and apply ``func`` to each group."""

    def process_partition(batches: Batches) -> Batches:
        for _, group in groupby(_iter_rows(batches), itemgetter(key)):
            yield from func(list(group))

    return map_batches_retaining_memory(
        messages.repartitionById(n_tasks, key).sortWithinPartitions(key),
        process_partition,
        schema,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _flat_map_rows(batches: Batches, func: Callable[[dict], Iterable[dict]]) -> Batches:
    """Apply ``func`` to each lot or shard row and yield the resulting messages as record batches."""
    for row in _iter_rows(batches):
        yield from _rows_to_batches(func(row))


def _aggregate_shard(messages: list[dict]) -> Batches:
    """Build a shard row: its distinct runs' branch points, ``LEARNED`` and ``TUNING`` counts, and per-lot indices."""
    payloads = [_unpack_runs(message.pop("packed")) for message in messages]
    sizes = np.array([payload[0].shape[1] for payload in payloads])
    counts_by_lot = [payload[1:] for payload in payloads]
    runs = np.hstack([payload[0] for payload in payloads])
    del payloads
    runs, run_indices = deduplicate_runs(runs)
    counts = np.zeros((2, runs.shape[1]), np.int64)
    lot_starts = lengths_to_offsets(sizes)[:-1]
    for message, lot_run_indices, lot_counts in zip(
        messages, np.split(run_indices, lot_starts[1:]), counts_by_lot
    ):
        if message["role"] != HELD_OUT:
            np.add.at(
                counts[message["role"]], lot_run_indices, lot_counts[0].astype(np.int64)
            )
    # Run indices are ascending within each lot, so delta-encode them.
    deltas = np.diff(run_indices, prepend=0)
    lot_ids = np.array([message["lot"] for message in messages])
    deltas[lot_starts] = run_indices[lot_starts]
    packed_requests = _pack_arrays(*map(_downcast, (lot_ids, sizes, deltas)))
    packed = _pack_arrays(
        find_branch_points(runs), get_run_lengths(runs), *map(_downcast, counts)
    )
    return _rows_to_batches(
        [{"shard": messages[0]["shard"], "packed": packed, "asked": packed_requests}]
    )


def _build_responses(shard: dict, wave: range, unseen: bool) -> Iterator[dict]:
    """Yield a prediction message for each lot in ``wave`` that has runs in this shard."""
    lot_ids, sizes, deltas = _unpack_arrays(shard.pop("asked"))
    deltas_by_lot = zip(
        lot_ids.tolist(), np.split(deltas, lengths_to_offsets(sizes)[1:-1])
    )
    if requests := {
        lot_id: np.cumsum(lot_deltas, dtype=np.int64)
        for lot_id, lot_deltas in deltas_by_lot
        if lot_id in wave
    }:
        branch_points, lengths, learned_counts, tuning_counts = _unpack_arrays(
            shard.pop("packed")
        )
        counts = (
            learned_counts
            if unseen
            else learned_counts.astype(np.uint64) + tuning_counts
        )
        predictions_by_lot = predict_runs_by_index(
            list(requests.values()), branch_points, lengths, counts.astype(np.int64)
        )
        for lot_id, predictions in zip(requests, predictions_by_lot):
            yield {
                "shard": shard["shard"],
                "lot": lot_id,
                "packed": _pack_predictions(predictions),
            }


def _rows_to_batches(rows: Iterable[dict]) -> Batches:
    """Yield ``rows`` as a single record batch, or nothing if there are no rows."""
    arrow_types = {int: pa.int32(), bool: pa.bool_(), bytes: pa.binary()}
    if rows := list(rows):
        yield pa.RecordBatch.from_pylist(
            rows,
            pa.schema(
                {name: arrow_types[type(value)] for name, value in rows[0].items()}
            ),
        )


def _pack_lot(rows: pa.Table) -> pa.Table:
    rows = pa.concat_batches(
        rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).to_batches()
    )
    rows = rows.drop_columns("text").append_column(
        "text", mixer.normalise_texts(rows["text"])
    )
    sink = io.BytesIO()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    [lot] = rows.select(["lot", "role"])[:1].to_pylist()
    return pa.Table.from_batches(_rows_to_batches([lot | {"packed": sink.getvalue()}]))


def _unpack_lot(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _pack_runs(runs: np.ndarray, *counts: np.ndarray) -> bytes:
    """Serialize runs and counts, delta-encoding the distinct hashes. A flag bit on each run length marks a new hash."""
    deltas = np.diff(get_context_hashes(runs) >> 8, prepend=np.uint64(0))
    lengths = get_run_lengths(runs)
    padded = np.stack(runs[1:], axis=1, dtype=">u8").view(np.uint8)
    text = padded.compress(_TEXT_BYTE_MASK.take(lengths, axis=0).ravel())
    flagged_lengths = lengths << 1 | (deltas > 0)
    return _pack_arrays(
        deltas.compress(deltas > 0), text, flagged_lengths, *map(_downcast, counts)
    )


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _unpack_runs(packed: bytes) -> tuple[np.ndarray, ...]:
    deltas, text, flagged_lengths, *counts = _unpack_arrays(packed)
    runs = np.empty((3, len(flagged_lengths)), np.uint64)
    padded = np.zeros((len(flagged_lengths), RUN_BYTES + 1), np.uint8)
    get_context_hashes(runs)[:] = (
        np.append(np.uint64(0), np.cumsum(deltas))[
            np.cumsum(flagged_lengths & 1, dtype=np.intp)
        ]
        << 8
    )
    (
        padded.ravel()[
            np.flatnonzero(_TEXT_BYTE_MASK.take(flagged_lengths >> 1, axis=0))
        ],
        padded[:, -1],
    ) = (text, flagged_lengths >> 1)
    runs[1:] = padded.view(">u8").T
    return runs, *counts


def _pack_predictions(predictions: np.ndarray) -> bytes:
    """Serialize predictions. Sequences of odds repeat across bits and events, so they are compressed in that order."""
    return _pack_arrays(
        predictions["confidence"], predictions["odds"].copy().view(np.uint8)
    )


def _unpack_predictions(messages: list[bytes]) -> np.ndarray:
    """Deserialize and concatenate predictions in message order."""
    offsets = lengths_to_offsets(
        [struct.unpack_from(_HEADER_FORMAT, packed)[0] for packed in messages]
    )
    predictions = np.empty(offsets[-1], mixer.PREDICTION_DTYPE)
    for packed, chunk in zip(messages, np.split(predictions, offsets[1:-1])):
        confidences, odds = _unpack_arrays(packed)
        chunk["odds"], chunk["confidence"] = odds.view("<u8"), confidences
    return predictions


def _pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize each array as byte planes (byte stream split), which compresses better than item-by-item order."""
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        planes = pa.compress(
            array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes(),
            "zstd",
            asbytes=True,
        )
        parts += (
            struct.pack(_HEADER_FORMAT, len(array), array.itemsize, len(planes)),
            planes,
        )
    return b"".join(parts)


def _unpack_arrays(packed: bytes) -> Iterator[np.ndarray]:
    """Deserialize the output of :func:`_pack_arrays` into unsigned integer arrays."""
    source = io.BytesIO(packed)
    while header := source.read(struct.calcsize(_HEADER_FORMAT)):
        n_items, item_bytes, size = struct.unpack(_HEADER_FORMAT, header)
        planes = np.frombuffer(
            pa.decompress(
                source.read(size), n_items * item_bytes, "zstd", asbytes=True
            ),
            np.uint8,
        )
        yield np.column_stack(planes.reshape(item_bytes, n_items)).ravel().view(
            f"u{item_bytes}"
        )
