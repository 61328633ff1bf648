"""The sequential steps of the velocity limit, which `rate_limit` runs inside Spark tasks."""

import sys
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RateLimit:
    """Admits at most `limit` payments per sliding window of `span`. Times are in column `at`."""

    limit: int
    span: int

    def admit(
        self, earliest: Sequence[int], latest: Sequence[int], recent: deque
    ) -> Iterator[int]:
        """Yield the indices of admitted payments, skipping blocked runs by binary search.

        Payment i is assigned the first admissible time between `earliest[i]` and `latest[i]`.
        `recent` holds the times of the last `limit` admitted payments and is updated in place.
        """
        index = 0
        while index < len(latest):
            next_free_at = (
                recent[0] + self.span if len(recent) == self.limit else earliest[index]
            )
            index = bisect_left(latest, next_free_at, index)
            if index < len(latest):
                recent.append(max(next_free_at, earliest[index]))
                yield index
                index += 1

    def allowed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter to admitted payments. Batches must be sorted by `user_id`, `part`, time and id.

        Adds `oldest_counted`: the time of the oldest of the last `limit` admitted payments.
        """
        current_key = None
        recent = deque(maxlen=self.limit)
        for batch in batches:
            user_ids, part_ids, times = (
                batch[name].to_pylist() for name in ("user_id", "part", "at")
            )
            indices, oldest_times, offset = [], [], 0
            for key, group in groupby(zip(user_ids, part_ids)):
                if key != current_key:
                    current_key = key
                    recent.clear()
                group_times = times[offset : offset + len(list(group))]
                for index in self.admit(group_times, group_times, recent):
                    indices.append(offset + index)
                    oldest_times.append(recent[0])
                offset += len(group_times)
            admitted = batch.take(pa.array(indices, pa.int64()))
            yield admitted.append_column(
                "oldest_counted", pa.array(oldest_times, pa.int64())
            )

    def open_cells(self, cells: pa.Table) -> pa.Table:
        """Prune one burst's cells (time buckets) to those that may contain an admitted payment.

        Each cell has a `first` and `last` time and a count of `rows`. The k-th admission time has
        a lower bound, where interior rows occur as soon as they can be admitted, and an upper bound,
        where they are ignored. Cells outside all of these ranges contain only blocked payments.
        """
        cells = cells.sort_by("cell")
        first, last, row_counts = (
            cells[name].to_numpy() for name in ("first", "last", "rows")
        )
        slots = np.minimum(row_counts, self.limit + 2)
        end_offsets = np.cumsum(slots)
        earliest = np.repeat(first, slots)
        latest = np.repeat(last, slots)
        latest[end_offsets - slots], earliest[end_offsets - 1] = first, last
        exact_times = earliest[earliest == latest]

        def compute_admission_times(
            min_times: np.ndarray, max_times: np.ndarray
        ) -> list[int]:
            recent = deque(maxlen=self.limit)
            return [recent[-1] for _ in self.admit(min_times, max_times, recent)]

        ranges_started = np.searchsorted(
            compute_admission_times(earliest, latest), last, side="right"
        )
        ranges_ended = np.searchsorted(
            compute_admission_times(exact_times, exact_times), first, side="left"
        )
        return cells.filter(ranges_started > ranges_ended).select(["user_id", "cell"])

    def fresh_starts(self, partition: pa.Table) -> pa.Table:
        """Simulate one partition from an empty limiter state at each time in its first span.

        The simulations are vectorised. Each yields the admitted `count` and the `last` admission
        times, in a ring buffer that stores the k-th admission at index k modulo the limit.
        """
        times = np.sort(partition["at"].to_numpy())
        expiry_indices = np.searchsorted(times, times + self.span)
        start_times, indices = np.unique(
            times[: expiry_indices[0] + 1], return_index=True
        )
        ring_buffers = np.zeros((len(start_times), self.limit), int)
        counts = np.zeros(len(start_times), int)
        active, step = np.arange(len(start_times)), 0
        while len(active):
            ring_buffers[active, step % self.limit] = indices
            counts[active] = step = step + 1
            next_free = (
                expiry_indices[ring_buffers[active, step % self.limit]]
                if step >= self.limit
                else 0
            )
            indices = np.maximum(indices + 1, next_free)
            active = active[indices < len(times)]
            indices = indices[indices < len(times)]
        keys = {
            name: partition[name][: len(start_times)] for name in ("user_id", "part")
        }
        return pa.table(
            {
                **keys,
                "at": start_times,
                "count": counts,
                "last": times[ring_buffers].tolist(),
            }
        )

    def carried_in(self, simulations: pa.Table) -> pa.Table:
        """Compute the admission times carried into each partition from one user's `fresh_starts`.

        The j-th admission in a partition must wait for the j-th quota slot to free up. Each such
        constraint alone is equivalent to an empty-state simulation offset by j payments, and the
        actual admission time is the maximum across those simulations.
        """
        simulations = simulations.sort_by([("part", "ascending"), ("at", "ascending")])
        part_ids, offsets = np.unique(simulations["part"], return_index=True)
        start_times = simulations["at"].to_numpy()
        counts = simulations["count"].to_numpy()
        expired_time = start_times[0] - self.span
        recent = [expired_time] * self.limit
        initial_states = []
        for start, end in zip(offsets, [*offsets[1:], len(start_times)]):
            initial_states.append(recent)
            rows = start + np.searchsorted(
                start_times[start:end], np.add(recent, self.span)
            )
            totals = [
                slot + (counts[row] if row < end else 0)
                for slot, row in enumerate(rows)
            ]
            admitted = dict.fromkeys(
                range(max(min(totals) - self.limit, 0), min(totals)), expired_time
            )
            for slot, row in enumerate(rows):
                # Times evicted from a ring buffer are more than a span old, and no longer count.
                for index in range(max(slot, totals[slot] - self.limit), min(totals)):
                    time = simulations["last"][row][(index - slot) % self.limit].as_py()
                    admitted[index] = max(admitted[index], time)
            recent = [*recent, *admitted.values()][-self.limit :]
        return pa.table(
            {
                "user_id": simulations["user_id"].take(offsets),
                "part": part_ids,
                "at": initial_states,
            }
        )
