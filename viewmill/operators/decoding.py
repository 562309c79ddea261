"""Decode flat Avro records with column expressions, in batch or streaming queries.

Each layout is compiled to a list of decode steps. A step consumes one varint from the row's unread
bytes, `_rest`, plus the payload that follows if the field is a string. `_rest` becomes null on the
first decode error and stays null. Every row stores the steps for its own layout, so all layouts are
decoded in a single pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StringType, StructType

from viewmill.functions import varint
from viewmill.layouts import Layout
from viewmill.operators.shaping import pushdown_barrier

# The first steps are unrolled in the query plan and run as generated code. The remainder run in a
# loop, which is about five times slower but keeps the plan small regardless of schema width.
UNROLLED_STEPS = 16

_NONE = -1


class _StepKind(IntEnum):
    NUMBER = 0
    TEXT = 1
    BRANCH = 2


class _DecodeStep(NamedTuple):
    """A read into field `target`, skipped if `branch` is set and the preceding union differs."""

    kind: _StepKind
    branch: int = _NONE
    target: int = _NONE


def decode_records(
    df: DataFrame,
    body: Column,
    schema_id: Column,
    layouts: Mapping[int, Layout],
    reader_schema: StructType,
) -> DataFrame:
    """Decode each Avro `body` into the `reader_schema` columns using its `schema_id`'s layout.

    Also adds a `readable` column. It is false, and all fields are null, if the body is null, the id
    has no layout, or a field is truncated, oversized or invalid UTF-8. Trailing bytes are ignored.
    A field is null if it is missing from the writer schema or was written as an incompatible type.
    """
    ids_by_steps = defaultdict(list)
    for writer_id, layout in layouts.items():
        ids_by_steps[tuple(_iter_decode_steps(layout, reader_schema))].append(writer_id)
    step_cases = (
        when(schema_id.isin(ids), _steps_to_literal(steps))
        for steps, ids in ids_by_steps.items()
    )
    state = df.withColumns(
        {
            "_steps": coalesce(*step_cases, _steps_to_literal(())),
            "_rest": when(schema_id.isin(list(layouts)), body),
            "_branch": lit(_NONE).cast("long"),
            **{field.name: lit(None).cast(field.dataType) for field in reader_schema},
        }
    )

    max_steps = max(map(len, ids_by_steps), default=0)
    columns = state.columns
    for index in range(min(max_steps, UNROLLED_STEPS)):
        updates = _state_update_exprs(
            reader_schema,
            {steps[index] for steps in ids_by_steps if index < len(steps)},
        )
        state = _apply_step(
            state, index, updates, [name for name in columns if name not in updates]
        )
    if remaining := {step for steps in ids_by_steps for step in steps[UNROLLED_STEPS:]}:
        state = _apply_remaining_steps(state, reader_schema, remaining)

    fields = [
        f"if(_rest IS NULL, NULL, {name}) AS {name}" for name in reader_schema.names
    ]
    return state.selectExpr(*df.columns, "_rest IS NOT NULL AS readable", *fields)


def _iter_decode_steps(
    layout: Layout, reader_schema: StructType
) -> Iterator[_DecodeStep]:
    targets = {
        (field.name, field.dataType == StringType()): index
        for index, field in enumerate(reader_schema)
    }
    for field in layout:
        kind = _StepKind.TEXT if field.is_text else _StepKind.NUMBER
        target = targets.get((field.name, field.is_text), _NONE)
        if field.null_branch is None:
            yield _DecodeStep(kind, target=target)
        else:
            yield _DecodeStep(_StepKind.BRANCH)
            yield _DecodeStep(kind, 1 - field.null_branch, target)


def _steps_to_literal(steps: tuple[_DecodeStep, ...]) -> Column:
    structs = ", ".join("struct({:d}, {}, {})".format(*step) for step in steps)
    return F.expr(f"array({structs})").cast(
        "array<struct<kind: int, branch: int, target: int>>"
    )


def _apply_step(
    state: DataFrame,
    index: int,
    updates: Mapping[str, str],
    passthrough_cols: list[str],
) -> DataFrame:
    """Apply one step. Its aliases share a projection, as Spark analyzes the whole plan per call."""
    aliases = {"_step": f"get(_steps, {index})", **_varint_exprs("_rest")}
    state = state.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in aliases.items())
    )
    return state.selectExpr(
        *passthrough_cols, f"inline(array({_named_struct(updates)}))"
    )


def _apply_remaining_steps(
    state: DataFrame, reader_schema: StructType, candidate_steps: set[_DecodeStep]
) -> DataFrame:
    updates = _state_update_exprs(reader_schema, candidate_steps, prefix="_state.")
    next_state = _named_struct(updates)
    for name, expr in reversed(_varint_exprs("_state._rest").items()):
        # SQL has no let binding, so emulate one with transform() over a single-element array.
        next_state = f"transform(array_repeat({expr}, 1), {name} -> {next_state})[0]"
    steps = f"slice(_steps, {UNROLLED_STEPS + 1}, size(_steps))"
    initial_state = _named_struct({name: name for name in updates})
    final_state = F.expr(
        f"aggregate({steps}, {initial_state}, (_state, _step) -> {next_state})"
    )
    passthrough_cols = [name for name in state.columns if name not in updates]
    return state.select(*passthrough_cols, pushdown_barrier(_after=final_state)).select(
        *passthrough_cols, "_after.*"
    )


def _varint_exprs(data: str) -> dict[str, str]:
    """Build SQL expressions that decode the leading varint of `data` to `_number` and `_width`."""
    return {
        "_width": varint.encoded_length(data),
        "_word": varint.word(data, "_width"),
        "_number": varint.value(data, "_width", "_word"),
    }


def _state_update_exprs(
    reader_schema: StructType,
    candidate_steps: Collection[_DecodeStep],
    prefix: str = "",
) -> dict[str, str]:
    """Build a SQL update expression for each column a `_step` in `candidate_steps` can change."""
    unread_bytes = f"{prefix}_rest"
    length = f"if(_number >= 0 AND _number <= length({unread_bytes}) - _width, int(_number), NULL)"
    text = f"string(substr({unread_bytes}, _width + 1, {length}))"
    bytes_consumed = f"""CASE _step.kind
        WHEN {_StepKind.TEXT} THEN if(is_valid_utf8({text}), _width + {length}, NULL)
        WHEN {_StepKind.NUMBER} THEN if(_number IS NULL, NULL, _width)
        WHEN {_StepKind.BRANCH} THEN if(_number IN (0, 1), _width, NULL) END"""
    step_applies = f"(_step.branch = {_NONE} OR _step.branch = {prefix}_branch)"

    updates = {"_rest": (step_applies, f"substr({unread_bytes}, 1 + {bytes_consumed})")}
    for step in sorted(candidate_steps):
        if step.kind == _StepKind.BRANCH:
            updates["_branch"] = (f"_step.kind = {_StepKind.BRANCH}", "_number")
        elif step.target != _NONE:
            name, value = reader_schema.names[step.target], (
                text if step.kind == _StepKind.TEXT else "_number"
            )
            updates[name] = (f"{step_applies} AND _step.target = {step.target}", value)
    return {
        name: f"if({condition}, {expr}, {prefix}{name})"
        for name, (condition, expr) in updates.items()
    }


def _named_struct(fields: Mapping[str, str]) -> str:
    args = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return f"named_struct({args})"
