"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs never write to the data directory. Those that persist tables or checkpoints also take
`work_dir`: pass the same directory again to resume or repeat a run. If it is omitted, each run
gets a new directory under `spark.checkpoint.dir`.

`sql/` contains DuckDB reference queries for many jobs, which the tests use to verify results.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(job_name: str) -> str:
    """Load the DuckDB reference query that returns the same rows as the named job."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")
