"""Stream runner that applies each micro-batch to the warehouse exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelmill.errors import PanelmillError, PublishConflictError
from panelmill.sources import files
from panelmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def start_warehouse_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Warehouse, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a stream that writes each micro-batch to the warehouse with ``apply_batch``.

    The stream triggers every ``interval``, such as ``"5 minutes"``. Without an interval, it processes the available
    data and stops. A batch's writes and its id are published atomically in one release, so a batch that Spark replays
    after a failure has either committed nothing or is skipped. Each batch starts from the latest release and is
    retried if another job publishes concurrently.
    """
    checkpoint = f"{warehouse.root}/checkpoints/{name}"
    if (
        not files.list_names(warehouse.spark, checkpoint)
        and warehouse.latest().last_batch(name) >= 0
    ):
        raise PanelmillError(
            f"{checkpoint} is gone, so new batches would be mistaken for those already published"
        )

    def apply_exactly_once(batch_df: DataFrame, batch_id: int) -> None:
        while batch_id > (snapshot := warehouse.latest()).last_batch(name):
            try:
                with snapshot.one_release():
                    apply_batch(snapshot, batch_df)
                    snapshot.record_batch(name, batch_id)
            except PublishConflictError:
                if warehouse.latest().release == snapshot.release:
                    raise
                logger.warning(
                    "Another job published during batch %d of %s, which is done again",
                    batch_id,
                    name,
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.trigger(**trigger)
        .foreachBatch(apply_exactly_once)
        .start(checkpointLocation=checkpoint)
    )
