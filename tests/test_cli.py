"""End-to-end CLI tests, from publishing events to inspecting tables."""

from __future__ import annotations

import re

import pytest

from viewmill.catalogue import discover_jobs
from viewmill.cli import main
from viewmill.streaming.medallion import LAYER_NAMES


def test_list_describes_every_job(capsys):
    main(["list"])

    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_run_writes_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "partition_counts",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )

    assert spark.read.parquet(f"{tmp_path}/result").count() == 12


def test_run_rejects_work_dir_for_job_without_persisted_tables(sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(
            [
                "run",
                "partition_counts",
                "--data",
                sample_dir,
                "--work-dir",
                str(tmp_path),
            ]
        )


def test_synthetic_events_flow_from_producer_to_serving_tables(spark, tmp_path, capsys):
    root_args = ["--root", str(tmp_path)]

    main(["publish", *root_args, "--synthetic", "600", "--per-second", "1"])
    main(["consume", *root_args, "--output", f"{tmp_path}/consumed"])
    main(["stream", *root_args, "--once"])
    main(["load", *root_args])
    main(["inspect", *root_args])

    summary = re.findall(
        r"^\| *([a-z_]+)\| *\d+\| *(\d+)\|", capsys.readouterr().out, re.MULTILINE
    )
    totals = {layer: int(event_count) for layer, event_count in summary}
    assert spark.read.parquet(f"{tmp_path}/consumed").count() == 600
    assert (totals.pop("bronze"), totals.pop("silver")) == (600, 600)
    (closed_window_total,) = set(totals.values())
    assert len(totals) == 4 and 480 <= closed_window_total <= 540


def test_layers_run_individually_and_repairs_preserve_correct_counts(spark, tmp_path):
    root_args = ["--root", str(tmp_path)]
    main(["publish", *root_args, "--synthetic", "300", "--per-second", "1"])
    with pytest.raises(SystemExit, match="never run"):
        main(["load", *root_args, "--full"])

    for started_count, layer in enumerate(LAYER_NAMES, start=1):
        main(["stream", *root_args, "--once", "--layer", layer])
        assert len(list((tmp_path / "checkpoints").iterdir())) == started_count
    streamed_total = (
        spark.read.parquet(f"{tmp_path}/gold_events_per_minute")
        .groupBy()
        .sum()
        .first()[0]
    )
    for command in (
        ["backfill"],
        ["rebuild", "--arrived-since", "2020-01-01"],
        ["load", "--full"],
    ):
        main([*command, *root_args])
    main(["dashboard", *root_args, "--output", f"{tmp_path}/panels"])

    total_row = (
        spark.read.parquet(f"{tmp_path}/panels").filter("panel = 'total'").first()
    )
    assert total_row.event_count == streamed_total >= 180
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 300
