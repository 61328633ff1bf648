"""Exact sliding-window aggregates per key, at a cost independent of the rows per window.

Spark recomputes a sliding frame for every row and sends all rows of a key to one task. Neither
scales to an account with millions of payments a day. A `Timeline` expresses each sliding
aggregate as running aggregates, which `payrisk.scale.running` can distribute across tasks:

    timeline = Timeline(payments, measure_skew(payments, USER_TIME))
    timeline.select("transaction_id", timeline.sum("amount", trailing(DAY)).alias("spent_24h"))
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from payrisk.functions.clock import floor_div, to_micros
from payrisk.scale.running import (
    POSITION_COLUMN,
    TIEBREAKER_COLUMN,
    GroupMinimum,
    AggregateSpec,
    WindowFrame,
    RunningAggregate,
    RunBoundaries,
    with_running_aggregates,
)
from payrisk.scale.skew import SkewProfile


class RangeFrame(NamedTuple):
    """A frame of rows at least `near` and less than `far` positions before the current row."""

    near: int
    far: int | None


UP_TO_CURRENT = RangeFrame(0, None)
BEFORE_CURRENT = RangeFrame(1, None)


def trailing(
    length: timedelta, *, with_start: bool = False, with_end: bool = True
) -> RangeFrame:
    """Return the frame (t - length, t] in microseconds. Either bound may be open or closed."""
    return RangeFrame(
        0 if with_end else 1, to_micros(length) + (1 if with_start else 0)
    )


class Timeline:
    """A builder that collects window aggregates and computes them together in `select`.

    The returned columns are only valid in this timeline's `select`. All aggregates ignore null
    values.
    """

    def __init__(self, rows: DataFrame, skew: SkewProfile):
        self._rows = rows
        self._skew = skew
        self._parts = AggregateSpec()
        self._shared: dict[tuple, str] = {}
        self.position = col(POSITION_COLUMN)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select input columns and this timeline's aggregates, returning one row per input row."""
        return with_running_aggregates(self._rows, self._skew, self._parts).select(
            *columns
        )

    def with_columns(self, **columns: Column) -> DataFrame:
        """Append the given columns to the input columns, replacing any with the same name."""
        passthrough_columns = [
            name for name in self._rows.columns if name not in columns
        ]
        return self.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in columns.items()),
        )

    def sum(self, value: Column | str, frame: RangeFrame) -> Column:
        """Return the sum over `frame` (0 if empty) as the difference of two running sums."""
        total = self._running_sum(value, frame.near)
        return (
            total if frame.far is None else total - self._running_sum(value, frame.far)
        )

    def min(self, value: Column | str, frame: RangeFrame) -> Column:
        """Return the minimum value in `frame`."""
        return self._extreme("min", value, frame)

    def max(self, value: Column | str, frame: RangeFrame) -> Column:
        """Return the maximum value in `frame`."""
        return self._extreme("max", value, frame)

    def count_distinct(self, column: str, frame: RangeFrame) -> Column:
        """Return the exact distinct count of `column` in a bounded frame.

        Occurrences of a value less than one frame length apart form a run, and a frame overlaps at
        most one run per value. The count is therefore runs started minus runs that left the frame.
        """
        name = f"_runs_{len(self._parts.runs)}"
        self._parts.runs[name] = RunBoundaries(column, frame.far - frame.near)
        runs_started = self._running_sum(f"{name}_opens", frame.near, of_marks=True)
        return runs_started - self._running_sum(
            f"{name}_closes", frame.far, of_marks=True
        )

    def earliest(self, value: Column | str) -> Column:
        """Return the first non-null value up to the current position, by position and tiebreaker."""
        return self._running("min", _to_sortable_struct(value))["value"]

    def latest(self, value: Column | str, frame: RangeFrame) -> Column:
        """Return the last non-null value in `frame`, by position and tiebreaker."""
        latest_entry = self._running("max", _to_sortable_struct(value), lag=frame.near)
        if frame.far is None:
            return latest_entry["value"]
        return when(
            self.position - latest_entry[POSITION_COLUMN] < frame.far,
            latest_entry["value"],
        )

    def previous(self, value: Column | str) -> Column:
        """Return the last non-null value before the current row, by position and tiebreaker."""
        return self._running("max", _to_sortable_struct(value), WindowFrame.PRECEDING)[
            "value"
        ]

    def sum_preceding(self, value: Column | str) -> Column:
        """Return the sum over all preceding rows, ordered by position and tiebreaker."""
        return coalesce(self._running("sum", value, WindowFrame.PRECEDING), lit(0))

    def min_later(self, value: Column | str) -> Column:
        """Return the minimum value over all later positions."""
        return self._running("min", value, WindowFrame.PENDING)

    def total(self, value: Column | str) -> Column:
        """Return the sum over all rows with the same key."""
        return self._running("sum", value, WindowFrame.ALL)

    def min_within(self, column: str, value: Column) -> Column:
        """Return the minimum value over all rows with the same key and `column` value."""
        name = f"_minimum_{len(self._parts.minima)}"
        self._parts.minima[name] = GroupMinimum(column, value)
        return col(name)

    def _running(
        self,
        agg_func: str,
        value: Column | str,
        window_frame: WindowFrame = WindowFrame.PASSED,
        lag: int = 0,
        of_marks: bool = False,
    ) -> Column:
        name = f"_running_{len(self._parts.running)}"
        if isinstance(value, str):
            name = self._shared.setdefault((agg_func, value, window_frame, lag), name)
        self._parts.running[name] = RunningAggregate(
            agg_func, _to_column(value), window_frame, lag, of_marks
        )
        return col(name)

    def _running_sum(
        self, value: Column | str, lag: int, of_marks: bool = False
    ) -> Column:
        return coalesce(self._running("sum", value, lag=lag, of_marks=of_marks), lit(0))

    def _extreme(self, agg_func: str, value: Column | str, frame: RangeFrame) -> Column:
        """Compute a sliding min or max with the van Herk (1992) / Gil-Werman (1993) algorithm.

        With blocks as long as the frame, a frame is a prefix of one block plus a suffix of the
        previous block. The prefix is scanned forward and the suffix backward. Values are ordered
        by block first, so each scan resets at block boundaries.
        """
        if frame.far is None:
            return self._running(agg_func, value, lag=frame.near)
        value, block_size = _to_column(value), frame.far - frame.near
        value_block = floor_div(self.position + frame.near, block_size)
        current_block = floor_div(self.position, block_size)

        def scan_block(
            window_frame: WindowFrame, lag: int, sign: int, block: Column
        ) -> Column:
            sort_key = struct((value_block * sign).alias("block"), value.alias("value"))
            extremum = self._running(
                agg_func, when(value.isNotNull(), sort_key), window_frame, lag
            )
            return when(extremum["block"] == block * sign, extremum["value"])

        sign, combine = (1, greatest) if agg_func == "max" else (-1, least)
        prefix = scan_block(WindowFrame.PASSED, frame.near, sign, current_block)
        suffix = scan_block(WindowFrame.PENDING, frame.far, -sign, current_block - 1)
        return combine(prefix, suffix)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_sortable_struct(value: Column | str) -> Column:
    value = _to_column(value)
    return when(
        value.isNotNull(),
        struct(POSITION_COLUMN, TIEBREAKER_COLUMN, value.alias("value")),
    )
