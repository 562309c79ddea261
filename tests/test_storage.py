"""Tests for atomic tables, late-data repairs and temporary storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType

from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.datasets import at, create_df, view
from viewmill.files import StoragePath
from viewmill.loads.maintenance import (
    build_repairable_gold,
    repair_late_hours,
    repairable_gold,
)
from viewmill.model import build_schema
from viewmill.plans import layers, plain_sql
from viewmill.session import session_settings
from viewmill.sources.atomic import AtomicTable, LoadId, overwrite_table
from viewmill.workspace import (
    checkpoint,
    materialize_and_clean_up,
    materialize,
    get_shared_folder,
)

SCHEMA = build_schema(shelf=StringType(), items=LongType())


@pytest.fixture
def table(spark, tmp_path):
    return AtomicTable(spark, f"{tmp_path}/table", SCHEMA)


def create_shelves_df(spark, *rows: tuple[str | None, int]):
    return create_df(
        spark, [{"shelf": shelf, "items": items} for shelf, items in rows], SCHEMA
    )


def summed(rows):
    return rows.groupBy("shelf").agg(F.sum("items").alias("items"))


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_append(spark, table):
    assert table.append(create_shelves_df(spark)) == 0

    assert not table.exists()
    assert table.read().schema == SCHEMA and table.read().isEmpty()


def test_table_is_readable_as_plain_parquet_after_writes(spark, table, tmp_path):
    def read_parquet():
        return spark.read.parquet(f"{tmp_path}/table").select(SCHEMA.names)

    table.append(create_shelves_df(spark, ("a", 1)))
    assert collect_rows(read_parquet()) == [("a", 1)]

    table.replace(create_shelves_df(spark, ("b/c", 2)))
    table.append(create_shelves_df(spark, (None, 3)), LoadId("appender"))
    assert_same_rows(read_parquet(), [("b/c", 2), (None, 3)])


@pytest.mark.parametrize("partition_by", [None, "shelf"])
def test_overwrite_replaces_table_and_archives_previous_version(
    spark, tmp_path, partition_by
):
    path = f"{tmp_path}/table"
    rows = [("b/c", 2), (None, 3)]
    overwrite_table(create_shelves_df(spark, ("a", 1)), path, partition_by)

    assert_same_rows(
        overwrite_table(create_shelves_df(spark, *rows), path, partition_by), rows
    )

    assert_same_rows(spark.read.parquet(path).select(SCHEMA.names), rows)
    (retired_dir,) = (tmp_path / "_retired").iterdir()
    assert collect_rows(spark.read.parquet(str(retired_dir)).select(SCHEMA.names)) == [
        ("a", 1)
    ]


def test_table_swap_recovers_from_failure_between_renames(spark, table, monkeypatch):
    table.replace(create_shelves_df(spark, ("old", 1)))
    original_move_to = StoragePath.move_to

    def fail_on_final_rename(source, target):
        if target.name == "table":
            raise OSError("machine gone")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", fail_on_final_rename)
        table.replace(create_shelves_df(spark, ("new", 2)))

    assert collect_rows(table.read()) == [("new", 2)]
    table.append(create_shelves_df(spark, ("more", 3)))
    assert_same_rows(table.read(), [("new", 2), ("more", 3)])


def test_append_and_merge_are_idempotent_per_load_id(spark, table):
    for sequence in (0, 1, 1, 0):
        table.append(create_shelves_df(spark, ("a", 1)), LoadId("appender", sequence))
        table.merge(
            create_shelves_df(spark, ("b", 10), ("b", 10)),
            summed,
            LoadId("merger", sequence),
        )

    assert_same_rows(summed(table.read()), [("a", 2), ("b", 40)])
    assert table.read().filter("shelf = 'b'").count() == 1


def test_appends_are_compacted_without_data_loss(spark, tmp_path):
    table = AtomicTable(spark, f"{tmp_path}/table", SCHEMA, max_parts=2)

    for items in range(5):
        table.append(create_shelves_df(spark, ("a", items)))

    assert_same_rows(table.read(), [("a", items) for items in range(5)])
    assert len(table.read().inputFiles()) == 1


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    folder.publish_text("commit", "first")

    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert (folder.names(), (folder / "commit").read_text()) == (["commit"], "first")


def test_repair_rewrites_only_affected_hours(spark, tmp_path):
    midnight = at("00:00", 30)
    initial_views = [
        view(at("10:05")),
        view(at("11:05")),
        view(at("11:40")),
        view(at("12:05")),
    ]
    late_views = [
        view(at("11:05"), kafka_timestamp=midnight),
        view(at("02:30", 30), category=None),
    ]
    gold = repairable_gold(spark, str(tmp_path))
    build_repairable_gold(create_df(spark, initial_views), gold)
    unaffected_files = {file for file in gold.read().inputFiles() if "T11" not in file}

    for _ in range(2):
        repair_late_hours(
            create_df(spark, initial_views + late_views), gold, lit(midnight)
        )

    assert_same_rows(
        gold.read().select(
            "time_window.start_time", "category", "event_count", "rewritten"
        ),
        [
            (at("10:05"), "rugs", 1, False),
            (at("11:05"), "rugs", 2, True),
            (at("11:40"), "rugs", 1, True),
            (at("12:05"), "rugs", 1, False),
            (at("02:30", 30), None, 1, True),
        ],
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        gold.read().inputFiles()
    )


def test_nightly_repair_matches_full_rebuild_on_initial_and_incremental_runs(
    spark, awkward_dir, tmp_path
):
    expected = query(awkward_dir, plain_sql("category_metrics_rebuild"))

    for expected_flags in ({False}, {False, True}):
        gold_df = layers.gold_repair_late_hours(spark, awkward_dir, str(tmp_path))

        assert_same_rows(gold_df.drop("rewritten"), expected)
        assert {
            flag for (flag,) in collect_rows(gold_df.select("rewritten"))
        } == expected_flags


def test_compaction_writes_one_file_per_date_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    first_rows = collect_rows(
        layers.silver_compact_by_date(spark, sample_dir, str(tmp_path))
    )
    rerun_df = layers.silver_compact_by_date(spark, sample_dir, str(tmp_path))

    assert_same_rows(rerun_df, first_rows)
    partition_dirs = [Path(file).parent.name for file in rerun_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs)) == len(first_rows)
    assert "event_date=2025-03-30" in partition_dirs
    table_dir = tmp_path / "silver_by_date"
    assert {file.parent.name for file in table_dir.rglob("*.parquet")} == set(
        partition_dirs
    )
    assert spark.read.parquet(str(table_dir)).count() == sum(
        count for _, count, *_ in first_rows
    )


def test_rebuild_overwrites_existing_table(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(
        layers.category_metrics_rebuild(spark, awkward_dir, str(tmp_path))
    )

    assert_same_rows(
        layers.category_metrics_rebuild(spark, awkward_dir, str(tmp_path)), first_rows
    )
    assert spark.read.parquet(f"{tmp_path}/gold_category_metrics").count() == len(
        first_rows
    )


def test_materialize_and_checkpoint_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_checkpoint_uses_dir_configured_after_session_start(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            checkpoint(spark.range(3))

    assert list(tmp_path.glob("*/rdd-*"))


def test_intermediate_tables_are_removed_after_result_is_materialized(spark):
    source_df = materialize(spark.range(3))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(source_df))
        return intermediate_dfs[0]

    result_df = materialize_and_clean_up(spark, compute)

    assert result_df.count() == source_df.count() == 3
    assert not any(
        StoragePath(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    original_conf = spark.conf.getAll

    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError

    assert spark.conf.getAll == original_conf
