"""Helpers for building small synthetic DataFrames in the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def in_order(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    return result.toArrow().sort_by(result.columns[0]).to_pylist()


def spans_to_tuples(spans: Iterable[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
