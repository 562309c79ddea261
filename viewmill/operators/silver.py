"""Bronze-to-silver transformations: filtering and deduplicating product view events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from viewmill.functions.utc import DAY, period_number, period_start
from viewmill.model import EVENT, LOG_POSITION
from viewmill.operators.ordering import top_per_group

BUSINESS_COLUMNS = ("event_id", "user_id", "product_id", "category", "event_time")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this pushes down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def silver_events(bronze: DataFrame) -> DataFrame:
    """Return rows with a non-null `product_id`, without deduplicating or validating values."""
    return filter_not_null(bronze, "product_id")


def timed_views(bronze: DataFrame) -> DataFrame:
    """Return silver rows with a non-null `event_time`, which are the rows counted in gold."""
    return filter_not_null(bronze, "product_id", "event_time")


def user_views(bronze: DataFrame) -> DataFrame:
    """Return silver rows with a non-null `event_time` and `user_id`."""
    return filter_not_null(bronze, "user_id", "product_id", "event_time")


def clean_events(bronze: DataFrame) -> DataFrame:
    """Return strict silver: the business columns of complete events with a valid `event_time`."""
    return filter_not_null(bronze, *EVENT.names, "event_time").select(*BUSINESS_COLUMNS)


def has_event_id() -> Column:
    """Return a predicate that is true when `event_id` is neither null nor empty."""
    return col("event_id").isNotNull() & (col("event_id") != "")


def deduplicate_events(silver: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row with the earliest Kafka timestamp.

    Rows without an id are keyed by topic, partition and offset instead, so they are neither
    collapsed into one row nor shuffled to a single task.
    """
    dedup_keys = [
        "event_id",
        *(when(~has_event_id(), col(name)) for name in LOG_POSITION),
    ]
    return top_per_group(
        silver, dedup_keys, ["kafka_timestamp", *LOG_POSITION], 1
    ).drop("place")


def get_latest_arrival_day(df: DataFrame) -> Column:
    """Return the start of the UTC day of the latest `kafka_timestamp`, or null if `df` is empty.

    The day is computed eagerly and returned as a literal, so filters on it push down to the scan.
    """
    epoch_day = df.agg(period_number(F.max("kafka_timestamp"), DAY)).first()[0]
    return period_start(lit(epoch_day), DAY)
