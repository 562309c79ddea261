"""Job input tables, each stored in a data directory as a file or directory `NAME.parquet`.

The output directory of the long-running streams and loads can also be used as a data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill import model
from viewmill.files import StoragePath
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE
from viewmill.operators.silver import silver_events, timed_views, user_views
from viewmill.sources.tables import Table

GOLD_INPUT = {
    EVENTS_PER_MINUTE: "gold_minute_counts",
    CATEGORY_METRICS: "gold_category_counts",
}
SERVED_INPUT = {
    EVENTS_PER_MINUTE: "served_minute_counts",
    CATEGORY_METRICS: "served_category_counts",
}
INPUT_SCHEMAS = {
    "producer_records": model.PRODUCER_RECORD,
    "outgoing_views": model.EVENT,
    "schema_versions": model.SCHEMA_VERSION,
    "view_messages": model.MESSAGE,
    "bronze_views": model.BRONZE,
    **{name: metric.gold_schema for metric, name in GOLD_INPUT.items()},
    **{name: metric.serving_schema for metric, name in SERVED_INPUT.items()},
}
_LAKE_LAYER_BY_INPUT = {
    "view_messages": "log",
    "bronze_views": "bronze",
    **{name: f"gold_{metric.name}" for metric, name in GOLD_INPUT.items()},
    **{name: f"serving/{metric.name}" for metric, name in SERVED_INPUT.items()},
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def input_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Resolve input table `name`, falling back to the corresponding Parquet or Delta layer."""
    path = input_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    layer = StoragePath(spark, f"{data_dir}/{_LAKE_LAYER_BY_INPUT.get(name, name)}")
    if not layer.exists() or StoragePath(spark, path).exists():
        return Table(spark, path, schema)
    if (layer / "_delta_log").exists():
        return Table(spark, layer.uri, schema, "delta")
    return Table(spark, layer.uri, schema, options={"recursiveFileLookup": "true"})


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot of an input table."""
    return input_table(spark, data_dir, name).read()


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return input_table(spark, data_dir, name).read_stream()


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows that have a product ID."""
    return silver_events(read_input(spark, data_dir, "bronze_views"))


def read_timed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows that have a product ID and an event time."""
    return timed_views(read_input(spark, data_dir, "bronze_views"))


def read_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows that have a user ID, a product ID and an event time."""
    return user_views(read_input(spark, data_dir, "bronze_views"))
