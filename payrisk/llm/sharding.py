"""Weighted rendezvous hashing of records to shards, using only built-in DataFrame functions.

Each key goes to the shard with the highest score, which depends only on the key and that shard's
id and weight. Adding a shard or increasing its weight therefore only moves records into it, and
removing a shard only reassigns its own records. All other assignments are unchanged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from payrisk.functions.arrays import evaluate_once, array_literal
from payrisk.llm.frames import wrap_rows, hash_bucket, unwrap_rows, with_offsets


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for `num_shards` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key_col: str, weights: Mapping[int, float]) -> Column:
    """Return the shard id for each key, distributing keys in proportion to shard weights.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Give at least one shard, and each a positive weight")
    shards = array_literal(
        [{"id": shard, "weight": weight} for shard, weight in weights.items()],
        "array<struct<id: int, weight: double>>",
    )

    def score(hashed: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(hashed, shard["id"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-shard["weight"] / log(uniform)).alias("bid"), shard["id"].alias("id")
        )

    return evaluate_once(
        xxhash64(col(key_col).cast("string")),
        lambda hashed: array_max(transform(shards, lambda shard: score(hashed, shard)))[
            "id"
        ],
    )


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key_col: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each record's `shard` and its `slot`, a consecutive zero-based index within the shard.

    Slots follow a deterministic pseudorandom order, and no rows are dropped. Rows with the same key
    share a shard but get distinct slots; the tie-breaker columns in `ties` order them and spread
    them across tasks. Existing `shard` and `slot` columns are replaced.
    """
    sharded = wrap_rows(
        df,
        shard=shard_for_key(key_col, weights),
        draw=xxhash64(lit("slot"), key_col, *ties),
        key=col(key_col),
    )
    bucket = hash_bucket("draw", df.count())
    numbered = with_offsets(sharded, "slot", "shard", bucket, ["draw", "key"], lit(1))
    return unwrap_rows(numbered, "shard", "slot")


def find_moved_records(
    df: DataFrame,
    old: Mapping[int, float],
    new: Mapping[int, float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return records reassigned by a shard or weight change, with `from_shard` and `to_shard`."""
    assignments = wrap_rows(
        df, from_shard=shard_for_key(key_col, old), to_shard=shard_for_key(key_col, new)
    )
    return unwrap_rows(
        assignments.filter("from_shard != to_shard"), "from_shard", "to_shard"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file is sorted by slot. Large shards are written by multiple tasks.
    """
    (
        sharded.repartition("shard", floor(col("slot") / rows_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )
