"""Load a serving table directly from the stream, without an intermediate gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmill.loads.serving import ServingTarget, incremental_load
from viewmill.operators.gold import DEFAULT_DELAY, count_views
from viewmill.sources.atomic import LoadId
from viewmill.streaming.sinks import (
    CONTINUOUS_BATCH_TRIGGER,
    small_state,
    start_batch_writer,
)
from viewmill.workspace import cached


def start_serving_sync(
    silver: DataFrame,
    target: ServingTarget,
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Append each window to the serving table as it closes.

    Windows close in order and every append is atomic. A batch retried after a failure is
    therefore either fully covered by the table's high-water mark or entirely after it.
    """

    def load_batch(closed_windows: DataFrame, _: LoadId) -> None:
        with cached(closed_windows):
            incremental_load(closed_windows, target)

    counts = count_views(silver, target.metric, delay)
    with small_state(silver.sparkSession):
        return start_batch_writer(counts, load_batch, checkpoint, trigger)
