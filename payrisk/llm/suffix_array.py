"""A generalized suffix array over integer sequences, built by distributed prefix doubling.

Each sequence occupies consecutive `position`s, followed by an unused position that terminates its
suffixes. A suffix's `rank` is the number of smaller suffixes, so equal suffixes share a rank.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit

from payrisk.llm.frames import checkpoint_and_cleanup
from payrisk.scale.running import (
    AggregateSpec,
    RunningAggregate,
    with_running_aggregates,
)
from payrisk.scale.skew import KeyOrdering, measure_skew

_CONTINUATION_AXIS = KeyOrdering(("rank",), "next")
_MERGED_ARROW_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("rank", "position", "lcp", "matched")}
)
_MERGED_SCHEMA = ", ".join(f"{name} long" for name in _MERGED_ARROW_SCHEMA.names)
_GROWTH_FACTOR = 1024


@dataclass(frozen=True)
class SuffixArray:
    """`ranks` holds each suffix's final rank, and `levels[k]` the rank of its first 2^k symbols.

    Each level excludes sequences shorter than its prefix length.
    """

    ranks: DataFrame
    levels: list[DataFrame]
    size: int

    @classmethod
    def build(cls, symbols: DataFrame) -> "SuffixArray":
        """Build a suffix array from rows with `position`, `sequence`, `length`, `left` and `rank`.

        `length` is the sequence length, `left` the suffix length, and `rank` the number of smaller
        symbols. Each pass breaks ties using the rank of what follows the sorted prefix, doubling
        the prefix length. A sequence is finished once the prefix length exceeds its own.
        """
        levels = []
        finished = []
        prefix_len = 1
        size = None
        sequence_window = Window.partitionBy("sequence").orderBy("position")
        while True:
            next_rank = lead("rank", prefix_len, -1).over(sequence_window)
            level = checkpoint_and_cleanup(symbols.withColumn("next", next_rank))
            finished.append(level.filter(col("length") < prefix_len))
            levels.append(level.filter(col("length") >= prefix_len))
            active_count = levels[-1].count()
            size = active_count if size is None else size
            if not active_count:
                return cls(reduce(DataFrame.union, finished), levels[:-1], size)
            rank_offset_spec = AggregateSpec(
                {"smaller": RunningAggregate("sum", lit(1), lag=1)}
            )
            skew = measure_skew(levels[-1], _CONTINUATION_AXIS, active_count)
            symbols = with_running_aggregates(
                levels[-1], skew, rank_offset_spec
            ).selectExpr(
                "position",
                "sequence",
                "length",
                "left",
                "rank + coalesce(smaller, 0) AS rank",
            )
            prefix_len *= 2

    def common_prefixes(self) -> DataFrame:
        """Return the `rank`, first `position` and `lcp` of each distinct suffix.

        `lcp` is the length of the longest common prefix with the preceding suffix in rank order.
        It is computed bit by bit, from the highest level down.
        """
        distinct = self.ranks.groupBy("rank").agg(
            F.min("position").alias("position"), count("*").alias("copies")
        )
        previous = distinct.selectExpr("rank + copies AS rank", "position AS before")
        pairs = distinct.join(previous, "rank", "left").selectExpr(
            "rank", "position", "before", "0L AS lcp"
        )
        for bit, level in reversed(list(enumerate(self.levels))):
            for side in ("position", "before"):
                ranks = level.selectExpr("position AS at", f"rank AS after_{side}")
                pairs = pairs.withColumn("at", col(side) + col("lcp")).join(
                    ranks, "at", "left"
                )
            pairs = pairs.selectExpr(
                "rank",
                "position",
                "before",
                f"lcp + if(after_position = after_before, {1 << bit}, 0) AS lcp",
            )
        return pairs.drop("before")

    def longest_earlier_matches(self, block: int = 1 << 16) -> DataFrame:
        """Return the length (`matched`) of each `position`'s longest match at an earlier position.

        Suffixes with a common prefix form an LCP interval, in which all but the earliest are later
        occurrences of that prefix. Intervals are merged within each block of the array, and the few
        unresolved entries at block boundaries carry over to progressively larger blocks.
        """
        entries = checkpoint_and_cleanup(self.common_prefixes())
        earliest = entries.select("position")
        matches = [
            self.ranks.join(earliest, "position", "left_anti").select(
                "position", "left"
            )
        ]
        while True:
            merged = checkpoint_and_cleanup(
                entries.withColumn("block", expr(f"rank div {block}"))
                .groupBy("block")
                .applyInArrow(_folder(is_whole=block >= self.size), _MERGED_SCHEMA)
            )
            matches.append(merged.filter("matched > 0").select("position", "matched"))
            if block >= self.size:
                return reduce(DataFrame.union, matches).toDF("position", "matched")
            entries = merged.filter("matched IS NULL").drop("matched")
            block = block * _GROWTH_FACTOR


def merge_lcp_intervals(
    entries: Iterable[tuple[int, int, int]], is_whole: bool
) -> list[tuple]:
    """Merge adjacent (rank, position, LCP) entries, deepest intervals first.

    Two adjacent entries merge once their LCP is at least that of either with its other neighbor.
    The later position is emitted with that LCP as `matched`, and the earlier represents both.
    Entries that depend on data outside the block are returned with `matched` set to None.
    """
    resolved, stack = [], []

    def close_intervals(depth: int) -> None:
        while len(stack) > 1 and stack[-1][2] >= max(depth, stack[-2][2]):
            _, position, match_len = stack.pop()
            rank, prev_position, lcp = stack.pop()
            resolved.append((None, max(position, prev_position), None, match_len))
            stack.append((rank, min(position, prev_position), lcp))

    for entry in entries:
        close_intervals(entry[2])
        stack.append(entry)
    if is_whole:
        close_intervals(0)
    return resolved + [(*entry, None) for entry in stack]


def _folder(is_whole: bool) -> Callable[[pa.Table], pa.Table]:
    def merge_block(block: pa.Table) -> pa.Table:
        columns = block.sort_by("rank").select(["rank", "position", "lcp"]).to_pydict()
        merged = merge_lcp_intervals(zip(*columns.values()), is_whole)
        return pa.table(list(zip(*merged)), schema=_MERGED_ARROW_SCHEMA)

    return merge_block
