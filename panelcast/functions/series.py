"""Column expressions over an array holding the monthly values of one time series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    element_at,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from panelcast.functions.amounts import MONEY_TYPE, MICROS_PER_UNIT, zero_amount


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def integers(start: int, stop: int) -> Column:
    """Return ``range(start, stop)`` as an array. For an empty range, Spark's ``sequence`` would count down."""
    if stop <= start:
        return array().cast("array<int>")
    return sequence(lit(start), lit(stop - 1))


def slice_months(history: Column, index_range: range) -> Column:
    """Slice ``history`` to the zero-based indexes in ``index_range``."""
    return F.slice(history, index_range.start + 1, len(index_range))


def exact_sum(amounts: Column) -> Column:
    """Return the exact decimal sum of an array of amounts."""
    return aggregate(
        amounts, zero_amount(), lambda acc, amount: (acc + amount).cast(MONEY_TYPE)
    )


def prefix_sums(amounts: Column) -> Column:
    """Return exact prefix sums starting at 0, so the result is one element longer than ``amounts``."""
    initial = array(zero_amount()).cast(f"array<{MONEY_TYPE}>")
    return aggregate(
        amounts,
        initial,
        lambda acc, amount: array_append(
            acc, (element_at(acc, -1) + amount).cast(MONEY_TYPE)
        ),
    )


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def to_double_array(amounts: Column) -> Column:
    """Cast an array of amounts to ``array<double>``."""
    return amounts.cast("array<double>")


def to_micros(amount: Column) -> Column:
    """Convert an amount to a whole number of micro-units, so that double arithmetic on it stays exact."""
    return (amount * MICROS_PER_UNIT).cast("double")


def scaled_variance(values: Column) -> Column:
    """Return the population variance times the squared count; exactly 0 if all values are equal."""

    def from_deltas(deltas: Column) -> Column:
        return size(deltas) * total(
            transform(deltas, lambda delta: delta * delta)
        ) - F.pow(total(deltas), 2)

    return greatest(
        bind_once(transform(values, lambda x: x - values[0]), from_deltas), lit(0.0)
    )


def sorted_positive_amounts(history: Column) -> Column:
    """Return the positive amounts in ascending order."""
    return sort_array(F.filter(history, lambda amount: amount > 0))


def twice_median(sorted_amounts: Column) -> Column:
    """Return twice the median of a sorted array. Unlike the median itself, this is always an exact amount."""
    count = size(sorted_amounts)
    return get(sorted_amounts, shiftright(count - 1, 1)) + get(
        sorted_amounts, shiftright(count, 1)
    )


def nonzero_indexes(history: Column) -> Column:
    """Return the indexes of the months with nonzero revenue."""
    return array_compact(
        transform(history, lambda amount, index: when(amount != 0, index))
    )
