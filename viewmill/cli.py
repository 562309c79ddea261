"""CLI for running jobs by name and operating the pipeline from producer to serving tables."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmill.catalogue import discover_jobs
from viewmill.files import StoragePath
from viewmill.layouts import load_layout, load_schema, fetch_registered_layouts
from viewmill.loads import lake_repairs
from viewmill.loads.publishing import BASE_SCHEMA_ID, publish_events
from viewmill.loads.serving import full_refresh, incremental_load, serving_target
from viewmill.model import METRICS, SCHEMA_VERSION
from viewmill.operators import audit, log_health, messages, synthetic
from viewmill.operators.panels import dashboard_panels
from viewmill.operators.shaping import union_by_name
from viewmill.session import build_session
from viewmill.sources.atomic import AtomicTable
from viewmill.sources.jdbc import Database
from viewmill.sources.message_log import DEFAULT_TOPIC, FileLog, KafkaLog, MessageLog
from viewmill.sources.tables import Table
from viewmill.streaming.medallion import LAYER_NAMES, Medallion
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all

_TRUNCATE_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(options: Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run one job on a data folder."""
    job = discover_jobs()[options.job]
    job_kwargs = {"work_dir": options.work_dir} if options.work_dir else {}
    if job_kwargs and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} keeps no tables, so it takes no --work-dir")
    _write_or_show(job(_get_or_create_session(), options.data, **job_kwargs), options)


def _publish(options: Namespace) -> None:
    """Publish events from a table, or synthetic events, to the message log."""
    spark = _get_or_create_session()
    if options.events:
        events_df = spark.read.parquet(options.events)
    else:
        now = datetime.now(UTC)
        events_df = synthetic.generate_fixed_rate_events(
            spark, options.synthetic, now, options.per_second
        )
    dead_letter_table = AtomicTable(
        spark, f"{options.root}/unpublished", events_df.schema
    )
    schema = load_schema(options.schema_file)
    registry = _get_schema_registry(spark, options)
    publish_events(
        events_df,
        _open_message_log(spark, options),
        dead_letter_table,
        schema,
        registry and registry.read(),
    )


def _consume(options: Namespace) -> None:
    """Read the log from the earliest offset and decode each message with its writer schema."""
    spark = _get_or_create_session()
    log_df = _open_message_log(spark, options).read()
    layouts = {BASE_SCHEMA_ID: load_layout()}
    if registry := _get_schema_registry(spark, options):
        layouts = fetch_registered_layouts(registry.read(), log_df)
    _write_or_show(messages.replay_messages(log_df, layouts), options)


def _stream(options: Namespace) -> None:
    """Run the bronze, silver and gold streams, or one of them."""
    spark = _get_or_create_session()
    trigger = AVAILABLE_NOW_TRIGGER if options.once else None
    lake = _build_ingestion_lake(
        options,
        strict=options.strict,
        files_per_batch=options.max_files,
        by_date=options.by_date,
    )
    if options.layer not in (None, "bronze"):
        await_all(lake.start_layer(options.layer, trigger))
        return
    log = _open_message_log(spark, options, options.max_files, options.max_messages)
    stream_df = log.read_stream(options.start, lake.bronze.checkpoint)
    if options.layer:
        await_all(lake.start_bronze(stream_df, trigger))
    elif options.once:
        lake.catch_up(stream_df)
    else:
        lake.run(stream_df)


def _backfill(options: Namespace) -> None:
    """Backfill bronze with skipped messages and messages whose schema was registered late."""
    lake = _build_ingestion_lake(options)
    lake_repairs.backfill_gaps(
        lake, _open_message_log(_get_or_create_session(), options).read()
    )
    if lake.registry:
        lake_repairs.recover_undecoded(lake)


def _rebuild(options: Namespace) -> None:
    """Recompute closed gold windows from silver, including late views dropped by the streams."""
    lake = Medallion(
        _get_or_create_session(), options.root, table_format=options.table_format
    )
    since = options.arrived_since
    since = since and lit(since.replace(tzinfo=since.tzinfo or UTC))
    for metric in METRICS:
        lake_repairs.rebuild_gold(lake, metric, since)


def _dashboard(options: Namespace) -> None:
    """Compute the dashboard panels using only the serving tables."""
    targets = (
        serving_target(
            _get_or_create_session(), options.root, m, _get_database(options)
        )
        for m in METRICS
    )
    _write_or_show(
        dashboard_panels(*(target.table.read() for target in targets)), options
    )


def _load(options: Namespace) -> None:
    """Load gold windows into the serving tables, incrementally or as a full refresh."""
    spark = _get_or_create_session()
    lake = Medallion(spark, options.root, table_format=options.table_format)
    if not all(
        StoragePath(spark, sink.checkpoint).exists() for sink in lake.gold.values()
    ):
        raise SystemExit(f"the gold streams have never run in {options.root}")
    gold_dfs = {
        metric: lake_repairs.read_closed_windows(lake, metric) for metric in METRICS
    }
    load = full_refresh if options.full else incremental_load
    for metric, df in gold_dfs.items():
        load(df, serving_target(spark, options.root, metric, _get_database(options)))


def _inspect(options: Namespace) -> None:
    """Show layer sizes, bronze partition counts and the first gold windows."""
    spark = _get_or_create_session()
    lake = Medallion(spark, options.root, table_format=options.table_format)
    layer_dfs = {name: sink.table.read() for name, sink in lake.layers().items()}
    for metric in METRICS:
        serving_table = serving_target(
            spark, options.root, metric, _get_database(options)
        ).table
        if serving_table.exists():
            layer_dfs[f"served_{metric.name}"] = serving_table.read()
    reports = [
        union_by_name(audit.layer_summary(df, name) for name, df in layer_dfs.items()),
        log_health.partition_counts(layer_dfs["bronze"]),
        *(
            audit.first_windows(sink.table.read(), metric)
            for metric, sink in lake.gold.items()
        ),
    ]
    for report in reports:
        report.show(options.rows, _TRUNCATE_WIDTH)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_ingestion_lake(options: Namespace, **kwargs: object) -> Medallion:
    spark = _get_or_create_session()
    return Medallion(
        spark,
        options.root,
        schema_file=options.schema_file,
        registry=_get_schema_registry(spark, options),
        table_format=options.table_format,
        **kwargs,
    )


def _open_message_log(
    spark: SparkSession,
    options: Namespace,
    max_files: int | None = None,
    max_messages: int | None = None,
) -> MessageLog:
    if options.kafka:
        kafka_options = (
            {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        )
        return KafkaLog(spark, options.kafka, options.topic, kafka_options)
    log_dir = StoragePath(spark, options.root) / "log"
    log_dir.make_folder()
    return FileLog(spark, log_dir.uri, options.topic, files_per_batch=max_files)


def _get_schema_registry(spark: SparkSession, options: Namespace) -> Table | None:
    return Table(spark, options.schemas, SCHEMA_VERSION) if options.schemas else None


def _get_database(options: Namespace) -> Database | None:
    if not options.jdbc_url:
        return None
    properties_json = (
        Path(options.jdbc_properties).read_text("utf-8")
        if options.jdbc_properties
        else "{}"
    )
    return Database(options.jdbc_url, json.loads(properties_json))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, _TRUNCATE_WIDTH)


def _build_parser() -> ArgumentParser:
    shared_options = {
        "--root": {
            "required": True,
            "help": "folder of the layers and their checkpoints",
        },
        "--table-format": {
            "default": "parquet",
            "help": "format of the layers, such as delta",
        },
        "--kafka": {
            "metavar": "SERVERS",
            "help": "use Kafka instead of the files in ROOT/log",
        },
        "--topic": {"default": DEFAULT_TOPIC},
        "--schema-file": {"help": "Avro schema of the events, if not the packaged one"},
        "--schemas": {"help": "Parquet table of the registered writer schemas"},
        "--jdbc-url": {
            "help": "serve from this database instead of the files in ROOT/serving"
        },
        "--jdbc-properties": {
            "help": "JSON file of connection properties, such as the login"
        },
        "--output": {
            "help": "write the result to this new folder instead of showing it"
        },
        "--rows": {"type": int, "default": 20, "help": "rows to show"},
    }
    parser = ArgumentParser(prog="viewmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], flags: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command("list", _list)

    run = add_command("run", _run, "--output --rows")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--work-dir", help="keep the job's tables here, to resume it later"
    )

    publish = add_command(
        "publish", _publish, "--root --kafka --topic --schema-file --schemas"
    )
    source = publish.add_mutually_exclusive_group(required=True)
    source.add_argument("--events", help="Parquet table of the events")
    source.add_argument(
        "--synthetic", type=int, metavar="COUNT", help="make up this many events"
    )
    publish.add_argument(
        "--per-second", type=int, default=1_000, help="rate of synthetic events"
    )

    add_command("consume", _consume, "--root --kafka --topic --schemas --output --rows")

    ingestion_flags = "--root --table-format --kafka --topic --schema-file --schemas"
    stream = add_command("stream", _stream, ingestion_flags)
    stream.add_argument("--start", choices=["earliest", "latest"], default="earliest")
    stream.add_argument(
        "--strict", action="store_true", help="stop at an unreadable message"
    )
    stream.add_argument(
        "--once", action="store_true", help="handle what is there, then stop"
    )
    stream.add_argument(
        "--layer", choices=LAYER_NAMES, help="run only this layer's stream"
    )
    stream.add_argument(
        "--max-files", type=int, help="files in a batch of bronze or silver"
    )
    stream.add_argument(
        "--max-messages", type=int, help="Kafka messages in a batch of bronze"
    )
    stream.add_argument(
        "--by-date", action="store_true", help="give silver a folder per date"
    )

    add_command("backfill", _backfill, ingestion_flags)

    rebuild = add_command("rebuild", _rebuild, "--root --table-format")
    rebuild.add_argument(
        "--arrived-since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="recount only the hours with views that arrived since then; UTC by default",
    )

    load = add_command(
        "load", _load, "--root --table-format --jdbc-url --jdbc-properties"
    )
    load.add_argument(
        "--full", action="store_true", help="replace the whole serving tables"
    )

    add_command(
        "dashboard", _dashboard, "--root --jdbc-url --jdbc-properties --output --rows"
    )
    add_command(
        "inspect", _inspect, "--root --table-format --jdbc-url --jdbc-properties --rows"
    )
    return parser
