"""Helpers for jobs with multiple Spark actions: scratch storage, checkpointing, caching and concurrent writes."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.errors import PanelmillError
from panelmill.session import CACHE_SETTINGS, session_defaults

MAX_BROADCAST_ROWS = 1_000_000
SIEVE_WORDS = 1_000_000

_checkpoint_setup = threading.Lock()


def _checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    context = spark.sparkContext
    with _checkpoint_setup:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not context.master.startswith("local"):
                    raise PanelmillError(
                        "set spark.checkpoint.dir to a folder that all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="panelmill-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            context.setCheckpointDir(checkpoint_dir)
        return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of :func:`materialize` for iterative self-joins.

    A checkpoint inherits its plan's size estimate. Each join multiplies the estimates, and after a dozen iterations
    computing them takes longer than processing the data. Reading from Parquet resets the statistics.
    """
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_join_hint(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its maximum row count, ``at_most``, is within the broadcast limit.

    Otherwise, hint a sort-merge join so adaptive query execution can split skewed keys across tasks.
    """
    return F.broadcast(rows) if at_most <= MAX_BROADCAST_ROWS else rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame of unknown size, then apply :func:`with_join_hint`."""
    materialized = materialize(rows)
    return with_join_hint(materialized, materialized.count())


def split_join_candidates(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for a join with ``lookup_df`` on ``keys``.

    Only possible matches need to be shuffled for the exact join. The split broadcasts a Bloom filter of at most
    ``SIEVE_WORDS`` words, setting two bits per lookup key. It supports any number of keys, but the false positive
    rate grows with the key count.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(SIEVE_WORDS))
    bit_a, bit_b = (
        F.call_function(
            "shiftleft", F.expr("1L"), F.pmod(F.shiftright(key_hash, n), 64)
        )
        for n in (0, 6)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), may_match, "left_semi"), rows.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def rebalance_if_underpartitioned(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance a scan by ``column`` only if its partition count is below half the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.hint("rebalance", column)
        if rows.rdd.getNumPartitions() * 2 < parallelism
        else rows
    )


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Pass ``rows`` through a no-op generator to block predicate pushdown.

    The optimizer inlines a column's expression into every filter on it, which repeats expensive text parsing.
    """
    return rows.selectExpr("inline(array(struct(*)))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    with session_defaults(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
