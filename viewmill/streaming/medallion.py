"""The four medallion streams: log to bronze, bronze to silver, and silver to both gold tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewmill.functions.utc import utc_date
from viewmill.layouts import load_layout, fetch_registered_layouts
from viewmill.model import BRONZE, CATEGORY_METRICS, EVENTS_PER_MINUTE, METRICS, Metric
from viewmill.operators.gold import DEFAULT_DELAY, count_views
from viewmill.operators.messages import (
    DEAD_LETTER,
    decode_to_bronze,
    route_by_writer_schema,
)
from viewmill.operators.silver import silver_events
from viewmill.sources.atomic import AtomicTable, LoadId
from viewmill.sources.delta import DeltaTable
from viewmill.sources.tables import Table
from viewmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    AppendSink,
    await_first_trigger,
    await_all,
    checkpoint_path,
    small_state,
    start_all,
    start_batch_writer,
)
from viewmill.workspace import cached

BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "10 seconds"
GOLD_TRIGGERS = {
    EVENTS_PER_MINUTE: CONTINUOUS_BATCH_TRIGGER,
    CATEGORY_METRICS: "30 seconds",
}
LAYER_NAMES = ("bronze", "silver", *(f"gold_{metric.name}" for metric in METRICS))

# The part of a gold table where a rebuild stores windows that the stream has not yet closed.
OPEN_WINDOWS = "open"


@dataclass(frozen=True)
class Layer:
    """A table and the checkpoint of the one stream appending to it. Repairs may also modify it."""

    table: AtomicTable | DeltaTable
    checkpoint: str


class Medallion:
    """Bronze, silver and gold tables under one root directory.

    The streams are coupled only through the stored tables, and each has its own checkpoint. They
    can run in one application or in several, and can be stopped and resumed independently.

    Bronze decodes every message with the schema in `schema_file`. If a schema `registry` is given,
    bronze reloads it for every batch, decodes each message with the writer schema referenced in
    its header, and routes failures to the `undecoded` dead-letter table. With `strict`, a message
    that cannot be decoded fails the stream.

    Silver reads at most `files_per_batch` bronze files per batch, and is partitioned by event date
    if `by_date` is set. Gold reads all available data in one batch, so that no backlog rows are
    dropped as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        metrics: Sequence[Metric] = METRICS,
        delay: str = DEFAULT_DELAY,
        schema_file: str | None = None,
        registry: Table | None = None,
        strict: bool = False,
        table_format: str = "parquet",
        files_per_batch: int | None = None,
        by_date: bool = False,
    ) -> None:
        def build_layer(name: str, schema: StructType) -> Layer:
            args = spark, f"{root}/{name}", schema
            table = (
                DeltaTable(*args, "delta")
                if table_format == "delta"
                else AtomicTable(*args)
            )
            return Layer(table, checkpoint_path(root, name))

        self.bronze = build_layer("bronze", BRONZE)
        self.undecoded = build_layer("undecoded", DEAD_LETTER).table
        self.silver = AppendSink.under(spark, root, "silver", BRONZE, table_format)
        self.gold = {
            metric: build_layer(f"gold_{metric.name}", metric.gold_schema)
            for metric in metrics
        }
        self.registry = registry
        self._delay = delay
        self._layout = load_layout(schema_file)
        self._strict = strict
        self._files_per_batch = files_per_batch
        self._by_date = by_date

    def layers(self) -> dict[str, Layer | AppendSink]:
        """Return all layers by name, in the order that `start` launches their streams."""
        gold = {f"gold_{metric.name}": layer for metric, layer in self.gold.items()}
        return {"bronze": self.bronze, "silver": self.silver, **gold}

    def ingest(self, messages: DataFrame, load_id: LoadId | None = None) -> None:
        """Decode one batch of messages into the bronze table."""
        if self.registry is None:
            self.bronze.table.append(
                decode_to_bronze(messages, self._layout, self._strict), load_id
            )
            return
        layouts = fetch_registered_layouts(self.registry.read(), messages)
        with cached(
            route_by_writer_schema(messages, layouts, self._strict)
        ) as routed_df:
            self.undecoded.append(
                routed_df.filter("reason IS NOT NULL")[DEAD_LETTER.names], load_id
            )
            self.bronze.table.append(
                routed_df.filter("reason IS NULL")[BRONZE.names], load_id
            )

    def start_bronze(
        self, messages: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Decode a stream of log messages into the bronze table."""
        trigger = trigger or BRONZE_TRIGGER
        return start_batch_writer(
            messages, self.ingest, self.bronze.checkpoint, trigger
        )

    def start_silver(
        self, bronze: DataFrame | None = None, trigger: str | None = None
    ) -> StreamingQuery:
        """Filter a bronze stream (by default the bronze table) into the silver table."""
        bronze = (
            self.bronze.table.read_stream(self._files_per_batch)
            if bronze is None
            else bronze
        )
        partition_columns = (
            {"event_date": utc_date("event_time")} if self._by_date else {}
        )
        silver = silver_events(bronze).withColumns(partition_columns)
        return self.silver.start(
            silver, trigger or SILVER_TRIGGER, partition_by=list(partition_columns)
        )

    def start_gold(
        self,
        metric: Metric,
        silver: DataFrame | None = None,
        trigger: str | None = None,
    ) -> StreamingQuery:
        """Aggregate a silver stream (by default the silver table) into one gold table."""
        silver = self.silver.table.read_stream() if silver is None else silver
        gold = self.gold[metric]
        counts = count_views(silver, metric, self._delay)
        append = partial(gold.table.append, instead_of=OPEN_WINDOWS)
        trigger = trigger or GOLD_TRIGGERS[metric]
        with small_state(silver.sparkSession):
            return start_batch_writer(counts, append, gold.checkpoint, trigger)

    def start_layer(self, name: str, trigger: str | None = None) -> StreamingQuery:
        """Start a single silver or gold stream, reading from its upstream table."""
        gold = {
            f"gold_{metric.name}": partial(self.start_gold, metric)
            for metric in self.gold
        }
        return {"silver": self.start_silver, **gold}[name](trigger=trigger)

    def start(
        self, messages: DataFrame, trigger: str | None = None
    ) -> list[StreamingQuery]:
        """Start all streams, each with its default trigger unless `trigger` overrides it.

        Each layer starts after its upstream layer's first batch, so it has input immediately.
        """
        return start_all(
            [
                lambda: await_first_trigger(self.start_bronze(messages, trigger)),
                lambda: await_first_trigger(self.start_silver(trigger=trigger)),
                *self._gold_starters(trigger),
            ]
        )

    def run(self, messages: DataFrame) -> None:
        """Run all streams until they are stopped or one of them fails."""
        await_all(*self.start(messages))

    def catch_up(self, messages: DataFrame) -> None:
        """Process the currently available messages through all layers, then stop."""
        await_all(self.start_bronze(messages, AVAILABLE_NOW_TRIGGER))
        self.refine()

    def refine(self, bronze: DataFrame | None = None) -> None:
        """Process the currently available bronze rows through silver and gold, then stop."""
        await_all(self.start_silver(bronze, AVAILABLE_NOW_TRIGGER))
        await_all(*start_all(self._gold_starters(AVAILABLE_NOW_TRIGGER)))

    def _gold_starters(self, trigger: str | None) -> list[Callable[[], StreamingQuery]]:
        return [
            partial(self.start_gold, metric, trigger=trigger) for metric in self.gold
        ]
