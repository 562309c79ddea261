"""Validation of producer JSON records against the event schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, lit, size, sort_array, when

from viewmill.functions import json_text
from viewmill.model import EVENT
from viewmill.operators.shaping import pushdown_barrier


def check_fields(
    records: DataFrame, required: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Add `status` and the sorted `missing_fields` and `extra_fields` of each `record_json`.

    The status is `malformed` unless the record is a single JSON object, in which case it is `ok`
    or `wrong_fields`. Only field names are checked, so a null field counts as present.
    """
    actual = col("_names")
    expected = lit(list(required))
    missing = col("missing_fields")
    extra = col("extra_fields")
    status = (
        when(missing.isNull(), "malformed")
        .when(size(missing) + size(extra) > 0, "wrong_fields")
        .otherwise("ok")
    )
    return (
        records.select(
            "*",
            pushdown_barrier(_names=json_text.extract_object_keys(col("record_json"))),
        )
        .select(
            *records.columns,
            sort_array(array_except(expected, actual)).alias("missing_fields"),
            sort_array(array_except(actual, expected)).alias("extra_fields"),
        )
        .withColumn("status", status)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed event fields, with a `reason` and the raw JSON for invalid ones.

    Reasons are `malformed`, `wrong_fields` and `wrong_types`. `wrong_types` covers nulls, quoted
    or fractional ids, and numbers that overflow 64 bits.
    """
    has_valid_fields = col("status") == "ok"
    tagged_fields = when(
        has_valid_fields, json_text.parse_tagged_fields(col("record_json"), EVENT)
    )
    typed_fields = {
        field.name: json_text.extract_typed_field(col("_members"), field)
        for field in EVENT
    }
    has_type_error = reduce(or_, (col(name).isNull() for name in EVENT.names))
    reason = when(~has_valid_fields, col("status")).when(has_type_error, "wrong_types")
    rejected_json = when(reason.isNotNull(), col("record_json"))
    return (
        check_fields(records)
        .select("*", pushdown_barrier(_members=tagged_fields))
        .select("*", pushdown_barrier(**typed_fields))
        .select(
            "record_id",
            *EVENT.names,
            reason.alias("reason"),
            rejected_json.alias("record_json"),
        )
    )
