"""Helpers for inspecting streaming query state and forcing micro-batch replay."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql.streaming import StreamingQuery


def delete_commits_after(checkpoint_dir: str, batch: int) -> None:
    """Roll back a test checkpoint to simulate a crash just before committing `batch + 1`."""
    for log_name, last_retained_batch in (("commits", batch), ("offsets", batch + 1)):
        for log_file in Path(checkpoint_dir, log_name).iterdir():
            if int(log_file.name.strip(".").removesuffix(".crc")) > last_retained_batch:
                log_file.unlink()


def count_state_rows(query: StreamingQuery) -> int:
    """Return the total state row count across all stateful operators after the last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
