"""Utilities for running Python tasks with limited executor memory overhead.

Arrow buffers in the JVM and idle Python workers both hold on to their peak memory, so the peaks accumulate across the
steps of a job. The JVM heap adds to this, as it does not shrink until a full garbage collection.
"""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.arrays import text_chunks

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**20
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
# glibc mallopt parameters, and their steady-state values in a process that frees large arrays.
_TRIM_THRESHOLD = -1
_MMAP_THRESHOLD = -3
_MMAP_MAX = -4
_DEFAULT_MALLOC_OPTIONS = {
    _TRIM_THRESHOLD: 2**26,
    _MMAP_THRESHOLD: 2**25,
    _MMAP_MAX: 2**16,
}
_RETAINING_MALLOC_OPTIONS = {_TRIM_THRESHOLD: 2**31 - 1, _MMAP_MAX: 0}

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 1 MiB unless a size is already configured, and return ``df`` unchanged.

    Spark reads the setting at execution time, so it must remain set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, then release the worker's unused memory to the OS."""

    def run_and_release_memory(batches: Batches) -> Batches:
        has_output = False
        for result in func(batches):
            has_output = True
            yield result
        if has_output:
            del result
            release_memory()

    return limit_arrow_batch_size(df).mapInArrow(run_and_release_memory, schema)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_batches_retaining_memory(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but retain memory for reuse by later steps to avoid the cost of page faults.

    Numpy and Arrow share one heap, and the worker retains freed memory until :func:`release_worker_memory` is called.
    """

    def run_and_retain_memory(batches: Batches) -> Batches:
        original_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        _set_malloc_options(_RETAINING_MALLOC_OPTIONS)
        try:
            yield from func(batches)
        finally:
            pa.set_memory_pool(original_pool)

    return limit_arrow_batch_size(df).mapInArrow(run_and_retain_memory, schema)


def release_worker_memory(spark: SparkSession) -> None:
    """Release the memory retained by Python workers, on a best-effort basis.

    Runs two tasks per core. A worker that receives no task releases its memory after its next :func:`map_batches`.
    """

    def reset_malloc_options(batches: Batches) -> Batches:
        _set_malloc_options(_DEFAULT_MALLOC_OPTIONS)
        return batches

    n_tasks = 2 * spark.sparkContext.defaultParallelism
    map_batches(
        spark.range(n_tasks, numPartitions=n_tasks), reset_malloc_options, "id bigint"
    ).collect()


def _set_malloc_options(options: dict[int, int]) -> None:
    if mallopt := getattr(ctypes.pythonapi, "mallopt", None):
        for option, value in options.items():
            mallopt(option, value)


def release_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors and driver to release memory allocated by earlier joins and sorts.

    Runs one task per core, so an executor that is busy with another job may be skipped.
    """
    n_tasks = (
        1
        if spark.sparkContext.master.partition("[")[0] == "local"
        else spark.sparkContext.defaultParallelism
    )
    spark.range(n_tasks, numPartitions=n_tasks).select(
        F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()
    release_application_memory(spark)


def release_application_memory(spark: SparkSession) -> None:
    """Release the driver's unused Python memory, JVM heap and JVM native memory."""
    release_memory()
    spark._jvm.java.lang.System.gc()
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        _run_jvm_command(spark, "systemTrimNativeHeap")


def _run_jvm_command(spark: SparkSession, command: str) -> str:
    """Run a JVM diagnostic command by reflection on ``MBeanServer``, as Py4J cannot access the implementing class."""
    java = spark._jvm.java
    management = spark._jvm.javax.management
    invoke = next(
        method
        for method in management.MBeanServer._java_lang_class.getMethods()
        if method.getName() == "invoke"
    )
    arguments = java.util.ArrayList(
        [management.ObjectName(_JVM_COMMANDS), command, None, None]
    ).toArray()
    return invoke.invoke(
        java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def group_text_batches(
    batches: Batches, target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield small chunks in groups of about ``target_bytes``. The yielded list is cleared and reused between groups."""
    buffer, buffered_bytes = [], 0
    for chunk in text_chunks(batches):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer.clear()
            buffered_bytes = 0
    if buffer:
        yield buffer
