"""Replay of historical data through a streaming job, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.session import SMALL_FILE_SETTINGS, session_defaults

NUM_REPLAY_BATCHES = 3


def replay(
    history_df: DataFrame,
    deliver: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Deliver ``history_df`` in batches covering equal ``received_at`` ranges, and run the job after each batch.

    The job stops once it has caught up and restarts from its checkpoint for the next batch, like a scheduled run.
    """
    received_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    min_seconds, max_seconds = (
        history_df.agg(F.min(received_seconds), F.max(received_seconds))
        .fillna(0)
        .first()
    )
    bucket = F.width_bucket(
        received_seconds, F.lit(min_seconds), F.lit(max_seconds + 1), num_batches
    )
    with session_defaults(history_df.sparkSession, SMALL_FILE_SETTINGS):
        for batch_number in range(1, num_batches + 1):
            deliver(history_df.filter(bucket == batch_number))
            start().awaitTermination()
