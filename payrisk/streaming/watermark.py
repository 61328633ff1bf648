"""An arrival-time watermark that waits for lagging partitions and ignores idle ones.

Spark's built-in watermark tracks the maximum timestamp seen, so it would close hourly windows
before a lagging partition has caught up.
"""

import json
import time
from collections.abc import Callable, Collection, Mapping
from datetime import timedelta

from payrisk.sources.folders import AtomicDirectory

INITIAL_WATERMARK = -(2**62)

# Callback that returns the partitions with unread input.
Backlog = Callable[[], Collection[int]]


class PartitionWatermark:
    """Track the arrival time, in microseconds, that all active partitions have reached.

    A partition becomes idle after being absent from batches for `idle_after`, unless it is in the
    `backlog`. Without a backlog callback, unseen partitions may still appear, so the watermark
    does not advance during the first `idle_after` of a new checkpoint.
    """

    def __init__(
        self,
        state_dir: AtomicDirectory,
        idle_after: timedelta,
        backlog: Backlog | None = None,
    ):
        self._folder = state_dir
        self._patience = idle_after.total_seconds()
        self._backlog = backlog

    def latest(self) -> dict:
        """Return the latest state: its `load` ID and the watermark `before` and `after` that load."""
        state_files = self._folder.names()
        if state_files:
            return json.loads(self._folder.read_text(state_files[-1]))
        return {
            "number": 0,
            "load": None,
            "after": INITIAL_WATERMARK,
            "began": time.time(),
            "clocks": [],
        }

    def advance(self, load: str, arrivals: Mapping[int, int]) -> tuple[int, int]:
        """Apply a batch's latest arrival time per partition and return the old and new watermarks.

        State is persisted before returning, so retries are idempotent regardless of wall-clock time.
        """
        previous, now = self.latest(), time.time()
        if previous["load"] == load:
            return previous["before"], previous["after"]
        lagging = set(self._backlog() if self._backlog else ())
        watermarks = dict.fromkeys([*lagging, *arrivals], INITIAL_WATERMARK)
        inactive_since = {}
        for partition, arrival, since in previous["clocks"]:
            if partition not in watermarks:
                inactive_since[partition] = since or now
            watermarks[partition] = arrival
        watermarks |= {
            p: max(watermarks[p], arrival) for p, arrival in arrivals.items()
        }
        idle = {
            p for p, since in inactive_since.items() if now - since >= self._patience
        }
        min_watermark = min(
            (watermarks[p] for p in watermarks.keys() - idle), default=INITIAL_WATERMARK
        )
        can_advance = self._backlog or now - previous["began"] >= self._patience
        state = previous | {
            "number": previous["number"] + 1,
            "load": load,
            "before": previous["after"],
            "after": (
                max(previous["after"], min_watermark)
                if can_advance
                else previous["after"]
            ),
            "clocks": [
                (p, arrival, inactive_since.get(p)) for p, arrival in watermarks.items()
            ],
        }
        self._folder.create_text(f"{state['number']:010}", json.dumps(state))
        self._folder.discard_own(f"{previous['number']:010}")
        return state["before"], state["after"]
