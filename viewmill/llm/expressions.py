"""Let-bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    An intermediate column is not enough: the optimizer may inline it into a filter or a lambda,
    where it is recomputed for every reference or even every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
