"""Intermediate tables in the shared checkpoint folder, and salted joins that mitigate skew from hot keys."""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill import execution
from panelmill.execution import scratch_folder
from panelmill.session import WRITER_SETTINGS, session_defaults

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 250
MAX_SALTS = 10_000

# A step's shuffle files are never read again once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table that survives executor loss and lasts for the rest of the session."""
    return _write(df, scratch_folder(df.sparkSession, label))


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a small result to the driver as an Arrow table and clean up its shuffle files."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Force a new plan, since the setting only applies to plans created while it is active.
        return df.select("*").toArrow()


class Scratch:
    """Like :func:`materialize_table`, but for temporary tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        _delete_folder(self._spark, self._folder)

    def table(
        self, df: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        self._tables += 1
        return _write(df, f"{self._folder}/{self._tables}-{label}", options)


class SlicedTable:
    """Like :func:`materialize_table`, but partitioned by ``slice`` so that each partition can be deleted after use."""

    def __init__(self, df: DataFrame, label: str) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = scratch_folder(self._spark, label)
        with session_defaults(self._spark, _SHUFFLE_CLEANUP_CONF | WRITER_SETTINGS):
            df.write.partitionBy("slice").parquet(self._folder)

    def read(self, slice_id: int) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder)
            .filter(F.col("slice") == slice_id)
            .drop("slice")
        )

    def remove(self, slice_id: int) -> None:
        _delete_folder(self._spark, f"{self._folder}/slice={slice_id:d}")


def _delete_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _write(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_keys(counts_df: DataFrame, key_col: str, count_col: str = "count") -> DataFrame:
    """Return the most frequent keys and the number of ``salts`` each needs, given a table with one row per key.

    At most ``MAX_HOT_KEYS`` keys are returned, so any key cut by that limit holds under 1 / ``MAX_HOT_KEYS`` of all rows.
    """
    top_keys_df = (
        counts_df.filter(F.col(count_col) > ROWS_PER_SALT)
        .orderBy(F.desc(count_col), key_col)
        .limit(MAX_HOT_KEYS)
    )
    return top_keys_df.select(
        key_col,
        F.least(F.ceil(F.col(count_col) / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
            "salts"
        ),
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys_df: DataFrame,
    salt_by: Column | str,
    how: str = "inner",
    at_most: float = math.inf,
) -> DataFrame:
    """Join on the :func:`hot_keys` key, salting hot keys in ``df`` by ``salt_by`` and replicating them in ``lookup_df``.

    A narrow lookup table known to have ``at_most`` rows is broadcast instead, if that is within the broadcast limit.
    """
    join_key = hot_keys_df.columns[0]
    if at_most <= execution.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, how)
    n_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(hot_keys_df), join_key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def most_frequent(counts_df: DataFrame, at_most: int) -> DataFrame:
    """Return up to ``at_most`` rows with the highest ``count``, using a histogram to avoid a sort."""
    bucket = F.floor(F.log2("count") * 4)
    remaining = at_most
    for bucket_id, n_keys in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining < 0:
            return counts_df.filter(bucket > bucket_id)
    return counts_df
