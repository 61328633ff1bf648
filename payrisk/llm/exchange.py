"""Shuffle large numbers of small integer records as compressed blocks instead of rows.

An n-gram takes a few bytes, and one Spark row per n-gram would cost several times that. Tasks
therefore pre-aggregate their records, partition them by shard and emit one row per shard. Records
are stored as a matrix of unsigned integers with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from payrisk.llm.arrays import run_starts

BLOCK_SCHEMA = "shard long, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema({"shard": pa.int64(), "block": pa.binary()})
_RECORD_BATCH_SIZE = 1 << 19


def stack_records(*fields: np.ndarray | int) -> np.ndarray:
    """Stack integer fields into a record matrix, broadcasting scalars to constant fields."""
    return np.stack(np.broadcast_arrays(*fields), dtype=np.uint64, casting="unsafe")


def sum_by_key(records: np.ndarray, keys: np.ndarray, num_values: int) -> np.ndarray:
    """Return one record per key, sorted by key, summing the last `num_values` fields."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    aggregated = records.take(order[starts], axis=1)
    for field in range(-num_values, 0):
        aggregated[field] = np.add.reduceat(records[field][order], starts)
    return aggregated


def pack(records: np.ndarray) -> bytes:
    """Delta-encode sorted fields, split all fields into byte planes and compress with zstd."""
    is_sorted = (records[:, 1:] >= records[:, :-1]).all(axis=1)
    fields = [
        np.diff(field, prepend=np.uint64(0)) if use_delta else field
        for field, use_delta in zip(records, is_sorted)
    ]
    widths = [(int(field.max()).bit_length() + 7) // 8 for field in fields]
    planes = [
        x.view(np.uint8).reshape(-1, 8).T[:width] for x, width in zip(fields, widths)
    ]
    header = records.shape[1].to_bytes(4) + bytes(
        [len(records), *widths, *is_sorted.tolist()]
    )
    return header + pa.compress(
        b"".join(map(np.ndarray.tobytes, planes)), "zstd", asbytes=True
    )


def unpack(block: bytes) -> np.ndarray:
    """Decode a block produced by `pack` back into records."""
    num_records = int.from_bytes(block[:4])
    num_fields = block[4]
    widths = block[5 : 5 + num_fields]
    is_sorted = block[5 + num_fields : 5 + 2 * num_fields]
    payload = pa.decompress(
        block[5 + 2 * num_fields :], num_records * sum(widths), "zstd"
    )
    planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, num_records))
    records = np.zeros((num_fields, num_records), np.uint64)
    for field, width, use_delta in zip(records, widths, is_sorted):
        for byte_idx in range(width):
            field.view(np.uint8)[byte_idx::8] = next(planes)
        if use_delta:
            np.cumsum(field, out=field)
    return records


@dataclass(frozen=True)
class Exchange:
    """Partitions records into `shards` groups by their `route` hash.

    `combine` merges records with the same key before and after every shuffle, so hot keys cause no
    skew. With more than `fan_out` shards, the shuffle takes multiple hops to keep the blocks large.
    Blocks are sorted by the 32-bit `sorted_field`, if set, to improve compression.
    """

    shards: int
    route: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 4096
    sorted_field: int | None = None

    def send(
        self, chunks: Iterable[np.ndarray], hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Combine, partition and pack records into `BLOCK_SCHEMA` rows. Runs on executors."""
        for records in map(self.combine, _batch_records(chunks)):
            partition_ids = self.route(records) % self.shards // self._reaches()[hop]
            if self.sorted_field is None:
                order = np.argsort(
                    (partition_ids - partition_ids.min()).astype(np.uint16),
                    kind="stable",
                )
            else:
                order = np.argsort(partition_ids << 32 | records[self.sorted_field])
            records, partition_ids = records.take(order, axis=1), partition_ids[order]
            starts = run_starts(partition_ids)
            blocks = [
                pack(records[:, start:end])
                for start, end in pairwise([*starts, len(order)])
            ]
            yield pa.record_batch(
                [partition_ids[starts].view(np.int64), blocks], _BLOCK_ARROW_SCHEMA
            )

    def send_table(self, chunks: Iterable[np.ndarray], hop: int = 0) -> pa.Table:
        """Return the output of `send` as a single Arrow table."""
        return pa.Table.from_batches(self.send(chunks, hop), _BLOCK_ARROW_SCHEMA)

    def by_shard(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by destination shard, running any intermediate hops first."""
        for hop, shard_span in enumerate(self._reaches()[:-1], 1):
            # Salt by source partition, so retries use the same lanes even if block splits differ.
            salted_df = blocks.withColumn("lane", spark_partition_id() % shard_span)
            blocks = salted_df.groupBy("shard", "lane").applyInArrow(
                self._relay(hop), BLOCK_SCHEMA
            )
        return blocks.groupBy("shard")

    def receive(self, blocks: pa.Table) -> np.ndarray:
        """Unpack and combine the records of one group. Runs on executors."""
        return self.combine(
            np.hstack([unpack(block) for block in blocks["block"].to_pylist()])
        )

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: self.send_table([self.receive(blocks)], hop)

    def _reaches(self) -> list[int]:
        """Return the number of shards that one partition id covers at each hop."""
        shard_spans = [1]
        while shard_spans[0] * self.fan_out < self.shards:
            shard_spans.insert(0, shard_spans[0] * self.fan_out)
        return shard_spans


def _batch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += chunk.shape[1]
        if num_records >= _RECORD_BATCH_SIZE:
            records = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield records
    if num_records:
        yield np.hstack(buffer)
