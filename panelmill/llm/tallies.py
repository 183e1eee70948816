"""Aggregate fixed-size counter arrays across a corpus."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm.workers import map_batches

COUNTERS_PER_SLICE = 2**15
TASKS_PER_GROUP = 256

_SLICE_SCHEMA = "start bigint, task_group bigint, dtype string, counters binary"


def aggregate_counters(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the ``size`` counters that ``count_fn`` returns for each partition of ``df``.

    The arrays are sliced and summed on the executors in a two-level tree aggregation, so the driver collects one array
    regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            counters = count_fn(chain([first_batch], batches))
            group = TaskContext.get().partitionId() // TASKS_PER_GROUP
            starts = range(0, size, COUNTERS_PER_SLICE)
            yield from _pack_slices(
                {
                    (start, group): counters[start : start + COUNTERS_PER_SLICE]
                    for start in starts
                }
            )

    partial_df = map_batches(df, count_partition, _SLICE_SCHEMA)
    group_sums_df = map_batches(
        partial_df.repartition("start", "task_group"), _sum_slices, _SLICE_SCHEMA
    )
    totals_df = map_batches(
        group_sums_df.withColumn("task_group", F.lit(0).cast("long")).repartition(
            "start"
        ),
        _sum_slices,
        _SLICE_SCHEMA,
    )
    totals = np.zeros(size, np.int64)
    for start, _, dtype, counters in totals_df.collect():
        totals[start : start + COUNTERS_PER_SLICE] = np.frombuffer(counters, dtype)
    return totals


def _pack_slices(slices: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize each slice using the smallest signed integer dtype that fits, skipping all-zero slices."""
    for (start, group), counters in slices.items():
        if max_abs := int(np.abs(counters).max()):
            downcast = counters.astype(np.min_scalar_type(-max_abs - 1))
            row = {
                "start": start,
                "task_group": group,
                "dtype": downcast.dtype.str,
                "counters": downcast.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for start, group, dtype, counters in zip(*batch.columns):
            key = start.as_py(), group.as_py()
            sums[key] = sums.get(key, 0) + np.frombuffer(
                counters.as_buffer(), dtype.as_py()
            ).astype(np.int64)
    return _pack_slices(sums)
