"""Tests for serving loads into file-backed tables and a Derby database embedded in the test JVM."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import datasets
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    at,
    write_stream_file,
    create_df,
    make_gold_row,
    make_serving_row,
    view,
)
from viewmill.loads.serving import (
    upsert_new_view_counts,
    full_refresh,
    high_water_mark,
    incremental_load,
    serving_target,
)
from viewmill.model import CATEGORY_METRICS
from viewmill.plans import serving
from viewmill.sources.jdbc import Database


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", text_type="VARCHAR(100)"
    )


@pytest.fixture(params=["files", "database"])
def target(request, spark, tmp_path):
    database = (
        request.getfixturevalue("database") if request.param == "database" else None
    )
    return serving_target(spark, str(tmp_path), CATEGORY_METRICS, database)


def gold(spark, *rows: tuple[str, str | None, int]):
    gold_rows = [
        make_gold_row(at(start_time), count, category=category)
        for start_time, category, count in rows
    ]
    return create_df(spark, gold_rows, CATEGORY_METRICS.gold_schema)


def content(table) -> list[tuple]:
    return [(f"{start:%H:%M}", *rest) for start, _, *rest in collect_rows(table.read())]


def test_initial_load_creates_table_and_loads_all_rows(spark, target):
    rows = [("12:00", "rugs", 1), ("12:00", "Rugs", 2), ("12:01", "rugs", 3)]

    assert incremental_load(gold(spark, *rows), target) == 3

    assert_same_rows(content(target.table), rows)
    assert high_water_mark(target) == at("12:02").timestamp() * 10**6


def test_incremental_load_appends_only_windows_after_high_water_mark(spark, target):
    incremental_load(gold(spark, ("12:01", "rugs", 1)), target)
    late_rows = [("12:00", "rugs", 9), ("12:01", "rugs", 9), ("12:01", "yarn", 9)]
    gold_df = gold(spark, *late_rows, ("12:02", "rugs", 2))

    assert [incremental_load(gold_df, target) for _ in range(2)] == [1, 0]

    assert_same_rows(
        content(target.table), [("12:01", "rugs", 1), ("12:02", "rugs", 2)]
    )


@pytest.mark.parametrize("load", [full_refresh, incremental_load])
def test_primary_key_violations_are_quarantined_once(spark, target, load):
    conflicting_rows = [
        ("12:01", "rugs", 1),
        ("12:01", "rugs", 1),
        ("12:01", "rugs", 2),
    ]
    gold_df = gold(
        spark,
        ("12:00", "rugs", 5),
        ("12:00", "rugs", 5),
        ("12:01", None, 4),
        *conflicting_rows,
    )

    for _ in range(2):
        load(gold_df, target)

    assert content(target.table) == [("12:00", "rugs", 5)]
    rejected_rows = [
        ("12:01", None, 4, "null_key"),
        *((*row, "conflict") for row in conflicting_rows),
    ]
    assert_same_rows(content(target.rejected), rejected_rows)


def test_full_refresh_overwrites_existing_rows(spark, target):
    incremental_load(gold(spark, ("12:00", "rugs", 1), ("13:00", "rugs", 1)), target)

    assert full_refresh(gold(spark, ("12:00", "rugs", 7)), target) == 1

    assert content(target.table) == [("12:00", "rugs", 7)]


def test_upsert_counts_each_log_offset_once(spark, target):
    incremental_load(gold(spark, ("12:00", "rugs", 5), ("12:01", "rugs", 5)), target)
    second_batch, first_batch = (
        [view(at("12:00:30")), view(at("11:00")), view(category=None), view(None)]
        for _ in range(2)
    )

    for late_views in (first_batch, first_batch, first_batch + second_batch):
        upsert_new_view_counts(create_df(spark, late_views), target)

    expected = [("11:00", "rugs", 2), ("12:00", "rugs", 7), ("12:01", "rugs", 5)]
    assert_same_rows(content(target.table), expected)


def test_upsert_recovers_from_failure_before_merge(spark, target, monkeypatch):
    def fail_merge(*_):
        raise OSError("disk gone")

    late_views = [view(at("12:00:30"))] * 2
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(target.table, "merge", fail_merge)
        upsert_new_view_counts(create_df(spark, late_views), target)

    upsert_new_view_counts(
        create_df(spark, [*late_views, view(at("12:00:40"))]), target
    )

    assert content(target.table) == [("12:00", "rugs", 3)]


def test_upsert_job_is_idempotent_across_path_formats_and_detects_new_files(
    spark, tmp_path
):
    def run_and_get_total(data_dir: str) -> int:
        serving_df = serving.serving_late_count_upsert(
            spark, data_dir, f"{tmp_path}/work"
        )
        return serving_df.agg(F.sum("event_count")).first()[0]

    data_path = tmp_path / "data"
    write_stream_file(
        data_path / "served_category_counts.parquet",
        [],
        CATEGORY_METRICS.serving_schema,
    )
    write_stream_file(data_path / "bronze_views.parquet", [view(), view()])
    assert [
        run_and_get_total(path)
        for path in (str(data_path), f"{data_path}/", data_path.as_uri())
    ] == [2, 2, 2]

    write_stream_file(data_path / "bronze_views.parquet", [view()])
    assert [run_and_get_total(str(data_path)) for _ in range(2)] == [3, 3]


def test_jdbc_read_is_partitioned_across_connections(spark, database, tmp_path):
    target = serving_target(spark, str(tmp_path), CATEGORY_METRICS, database)
    rows = [(f"12:{minute:02}", "rugs", minute) for minute in range(40)]
    full_refresh(gold(spark, *rows), target)

    num_partitions = target.table.read().select(spark_partition_id()).distinct().count()

    assert num_partitions == database.max_connections
    assert_same_rows(content(target.table), rows)


@pytest.mark.parametrize("change", ["append", "replace"])
def test_write_is_atomic_on_task_failure(spark, target, change):
    incremental_load(gold(spark, ("12:00", "rugs", 1)), target)
    rows = [
        make_serving_row(at(f"13:{minute:02}"), minute, category="rugs")
        for minute in range(40)
    ]
    failing_df = (
        create_df(spark, rows, CATEGORY_METRICS.serving_schema)
        .repartition(4)
        .withColumn(
            "event_count",
            expr("if(event_count = 39, raise_error('lost'), event_count)"),
        )
    )

    with pytest.raises(Exception, match="lost"):
        getattr(target.table, change)(failing_df)

    assert content(target.table) == [("12:00", "rugs", 1)]


def test_database_rolls_back_refresh_on_primary_key_violation(
    spark, database, tmp_path
):
    target = serving_target(spark, str(tmp_path), CATEGORY_METRICS, database)
    incremental_load(gold(spark, ("12:00", "rugs", 1)), target)
    duplicate_key_rows = [
        make_serving_row(at("13:00"), count, category="rugs") for count in (1, 2)
    ]

    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.table.replace(
            create_df(spark, duplicate_key_rows, CATEGORY_METRICS.serving_schema)
        )

    assert content(target.table) == [("12:00", "rugs", 1)]


def test_missing_gold_table_fails_refresh_before_any_write(spark, tmp_path):
    data_dir = datasets.write(tmp_path / "data")
    Path(data_dir, "gold_category_counts.parquet").unlink()

    with pytest.raises(AnalysisException, match="gold_category_counts"):
        serving.serving_full_refresh(spark, data_dir, f"{tmp_path}/work")
    assert not (tmp_path / "work").exists()


@pytest.mark.parametrize(
    "job", [serving.serving_incremental_load, serving.serving_late_count_upsert]
)
def test_load_job_rerun_creates_no_new_files(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    files = set(tmp_path.rglob("*"))

    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_run_rows)
    assert set(tmp_path.rglob("*")) == files
