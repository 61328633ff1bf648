"""Mix sources to target weights that also hold over any contiguous range of the output.

Each source's documents are shuffled and concatenated. That stream, repeated if the source is
oversampled, is split into fixed-size token blocks. Slot `i` of the mixture is assigned to the
source whose cumulative weight interval contains the golden-ratio point `i / phi mod 1`, and a
source's k-th slot gets its k-th block. The points form a low-discrepancy sequence: any range of
slots is within a few blocks of the targets, whereas random sampling would have O(sqrt(n)) error.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    floor,
    greatest,
    inline,
    lit,
    xxhash64,
)

from payrisk.functions.arrays import array_literal, search_sorted_right
from payrisk.llm.frames import wrap_rows, hash_bucket, unwrap_rows, with_offsets
from payrisk.scale.joins import join_null_safe

MAX_SOURCES = 100_000
_SLOTS_PER_CELL = 1 << 16

Source = str | None


def source_sizes(documents: DataFrame, size: Column) -> dict[Source, int]:
    """Return the token count per `source`, with sources ordered by code point and null last.

    Weights are set per source, so more than `MAX_SOURCES` sources is treated as a mistake and
    raises `ValueError`.
    """
    totals = documents.groupBy("source").agg(F.sum(_non_negative_token_count(size)))
    rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(rows)


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate `budget` tokens by weight, capping each source at `max_epochs` epochs.

    A capped source's shortfall is redistributed to the others by weight. A source without a
    weight gets no tokens. If all sources are capped, the targets sum to less than the budget.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_tokens = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_tokens * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_tokens -= target
        remaining_weight -= active_weights[source]
    return targets


def golden_ratio_stride(n_slots: int) -> int:
    """Return the stride near `n_slots / phi`, coprime to `n_slots`, with the most even coverage.

    This rational approximation of the golden ratio gives every source its exact slot count.
    A stride's discrepancy is bounded by the sum of its continued fraction terms.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, ideal - 64), ideal + 65)
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


@dataclass(frozen=True)
class DataMixture:
    """A mixture of documents with `doc_id` and `source` columns and token counts given by `size`.

    `sizes` comes from `source_sizes`. Each source contributes its target rounded to a whole token;
    only its last block may be partial. Null is treated as its own source. Documents with a null or
    zero size are never sampled, and duplicate rows are separate documents. The result is
    deterministic for a given input and seed, regardless of partitioning. Output columns overwrite
    input columns of the same name.
    """

    documents: DataFrame
    size: Column
    sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    block_tokens: int = 2048
    seed: int = 0

    def schedule(self) -> DataFrame:
        """Map each zero-based `slot` to a `stream` (the source's index in `sizes`) and `block`."""
        block_counts = [-(-quota // self.block_tokens) for quota in self._quotas()]
        n_slots = sum(block_counts)
        strided_id = col("id").cast("decimal(19,0)") * golden_ratio_stride(n_slots)
        point = (strided_id % max(n_slots, 1)).cast("long")
        edges = array_literal(list(accumulate(block_counts)), "array<bigint>")
        points = self._spark.range(n_slots).select(
            col("id").alias("slot"), point.alias("point")
        )
        assigned = points.select(
            "slot",
            search_sorted_right(edges, points.point, len(block_counts)).alias("stream"),
        )
        bucket = floor(col("slot") / _SLOTS_PER_CELL)
        return with_offsets(assigned, "block", "stream", bucket, ["slot"], lit(1))

    def pieces(self) -> DataFrame:
        """Return one row per document slice in a block, including the document's columns.

        Each slice has `tokens` tokens, starting at `first_token` in the document and at
        `block_offset` in the block at `slot`. `epoch` counts the document's earlier uses.
        """
        columns = ("slot", "block_offset", "epoch", "first_token", "tokens")
        return unwrap_rows(self._pieces(self._streams()), *columns)

    def whole_documents(self, with_places: bool = True) -> DataFrame:
        """Return unsplit documents, one row per use, by default with `slot` and `epoch`.

        A document is assigned to the slot containing its middle token, so each source deviates
        from its target by at most half a document.
        """
        contains_midpoint = (
            "size div 2 BETWEEN first_token AND first_token + tokens - 1"
        )
        sampled = self._pieces(self._streams()).filter(contains_midpoint)
        return (
            unwrap_rows(sampled, "slot", "epoch")
            if with_places
            else unwrap_rows(sampled)
        )

    def usage(self) -> DataFrame:
        """Return every document with `source_size`, `target`, tokens `taken` and `first_slot`."""
        streams = self._streams()
        join_keys = ["stream", "offset", "size"]
        grouped = self._pieces(streams).groupBy(join_keys)
        totals = grouped.agg(
            F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_usage = streams.join(totals, join_keys, "left").fillna(0, "taken")
        return unwrap_rows(doc_usage, "source_size", "target", "taken", "first_slot")

    @property
    def _spark(self) -> SparkSession:
        return self.documents.sparkSession

    def _quotas(self) -> list[int]:
        return [
            size and round(self.targets.get(source, 0))
            for source, size in self.sizes.items()
        ]

    def _streams(self) -> DataFrame:
        """Return each document with its starting token `offset` in its source's shuffled stream."""
        source_rows = [
            {
                "source": source,
                "stream": stream,
                "source_size": self.sizes[source],
                "target": self.targets.get(source, 0),
                "quota": quota,
            }
            for stream, (source, quota) in enumerate(zip(self.sizes, self._quotas()))
        ]
        fields = "source: string, stream: int, source_size: long, target: double, quota: long"
        sources = self._spark.range(1).select(
            inline(array_literal(source_rows, f"array<struct<{fields}>>"))
        )
        wrapped = wrap_rows(
            self.documents,
            source=col("source"),
            size=_non_negative_token_count(self.size),
        )
        hashed = join_null_safe(wrapped, broadcast(sources), ["source"]).withColumn(
            "draw", xxhash64(lit(self.seed), "row.doc_id", "size")
        )
        bucket = hash_bucket("draw", self.documents.count())
        sort_keys = [
            "draw",
            *(["row.text"] if "text" in self.documents.columns else []),
        ]
        return with_offsets(hashed, "offset", "stream", bucket, sort_keys, col("size"))

    def _pieces(self, streams: DataFrame) -> DataFrame:
        block_size = int(self.block_tokens)
        slices = (
            streams.filter("size > 0 AND offset < quota")
            .selectExpr(
                "*",
                "explode(sequence(0, (quota - 1 - offset) div source_size)) AS epoch",
            )
            .withColumn("start", expr("offset + epoch * source_size"))
            .withColumn("stop", expr("least(start + size, quota)"))
            .selectExpr(
                "*",
                f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) block",
            )
            .withColumn("cut", expr(f"greatest(start, block * {block_size})"))
            .selectExpr(
                "*",
                f"cut % {block_size} AS block_offset",
                "cut - start AS first_token",
                f"least(stop, (block + 1) * {block_size}) - cut AS tokens",
            )
        )
        return slices.join(self.schedule(), ["stream", "block"])


def _non_negative_token_count(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))
