"""Array expression helpers, including lookup tables embedded in the query plan."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def array_literal(value: list, data_type: str) -> Column:
    """Build a `data_type` literal from a nested list in one call, regardless of its length."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return get(transform(array(value), func), 0)


def search_sorted_right(
    sorted_values: Column, value: Column, max_length: int
) -> Column:
    """Count the elements <= `value` by binary search in a sorted array of up to `max_length`."""

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return when(get(sorted_values, candidate) <= value, candidate).otherwise(index)

    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(array_literal(steps, "array<int>"), lit(-1), advance) + 1
