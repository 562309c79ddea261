"""Estimate how many late views a streaming query would drop, to help tune its watermark delay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from viewmill.functions.aggregates import sum_where
from viewmill.functions.utc import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    micros,
    micros_between,
    period_number,
    shift,
)
from viewmill.operators.ordering import with_preceding_max
from viewmill.operators.shaping import explode_variants
from viewmill.workspace import materialize

CANDIDATE_DELAY_SECONDS = (0, 60, 300, 1_800, 3_600, 21_600, 86_400)


def count_dropped_by_watermark(
    views: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    trigger: timedelta = 10 * SECOND,
) -> DataFrame:
    """For each watermark delay, count views whose minute window closed before their micro-batch.

    Views are pre-aggregated to one row per micro-batch and minute, and all delays are evaluated on
    those rows.
    """
    batch_counts = views.groupBy(
        period_number("kafka_timestamp", trigger).alias("batch"),
        floor_time("event_time", MINUTE).alias("minute"),
    ).agg(count("*").alias("views"), F.max("event_time").alias("newest"))
    with_max_event_time = with_preceding_max(
        materialize(batch_counts),
        "horizon",
        col("newest"),
        keys=[],
        position="batch",
        block_size=max(DAY // trigger, 1),
    )
    lateness_micros = micros_between(shift("minute", MINUTE), "horizon")
    minute_counts = with_max_event_time.groupBy("minute").agg(
        F.sum("views").alias("views"),
        *(
            sum_where(lateness_micros >= micros(delay * SECOND), "views").alias(
                f"lost_{delay}"
            )
            for delay in delay_seconds
        ),
    )
    totals = minute_counts.agg(
        F.sum("views").alias("views"),
        *(
            zeroifnull(F.sum(f"lost_{delay}")).alias(f"lost_{delay}")
            for delay in delay_seconds
        ),
        *(
            count_if(col(f"lost_{delay}") > 0).alias(f"hit_{delay}")
            for delay in delay_seconds
        ),
    )
    delay_metrics = (
        {
            "delay_seconds": lit(delay),
            "lost_count": col(f"lost_{delay}"),
            "affected_minutes": col(f"hit_{delay}"),
            "lost_share": col(f"lost_{delay}") / col("views"),
        }
        for delay in delay_seconds
    )
    return totals.select(explode_variants(*delay_metrics))
