"""Parquet tables written in incremental loads, each with a load ID that makes it idempotent.

Streams derive the load ID from the micro-batch, which makes `foreachBatch` exactly-once. Stored
files are immutable, so the cost of a load depends on its own size rather than the table's.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, StructType

from payrisk.scale.joins import drop_existing_keys
from payrisk.scale.ranking import last_per_key
from payrisk.scale.skew import KeyOrdering, measure_skew
from payrisk.schemas import INT, get_field_types, struct
from payrisk.session import cached
from payrisk.sources.folders import AtomicDirectory

COMPACTION_INTERVAL = 8
BUCKET_COLUMN = "key_bucket"
PARTITION_COLUMN = "part"

_COMPACTED_MARKER = "compacted"
_NUM_BUCKETS = 1 << 18
_MAX_LISTED_BUCKETS = 20_000
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 1 << 20}


def generate_load_id() -> str:
    """Generate a unique load ID."""
    return uuid.uuid4().hex


def append_load(df: DataFrame, path: str, load: str) -> None:
    """Append `df` to a plain Parquet table as partition `load=<load>`, unless it already exists."""
    AtomicDirectory(df.sparkSession, path).create_once(f"load={load}", df.write.parquet)


def read_loads(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the given columns of a table written by `append_load`, even if it has no loads yet."""
    return (
        spark.read.schema(schema)
        .parquet(AtomicDirectory(spark, path).path)
        .drop("load")
    )


def upsert_rows(
    updates_df: DataFrame, path: str, key: str, partition_column: str
) -> None:
    """Upsert `updates_df` into a plain partitioned Parquet table, matching rows on `key`.

    Only affected partitions are rewritten, so a key must not move between partitions. Nothing is
    deleted: previous partition versions are backed up under `<path>.runs/replaced` so a run can be
    rolled back. If a run fails while swapping partitions, the next run completes the swap.
    """
    spark = updates_df.sparkSession
    table_dir = AtomicDirectory(spark, path)
    staging_dir, backup_dir = (
        AtomicDirectory(spark, f"{table_dir.path}.runs/{x}")
        for x in ("staged", "replaced")
    )

    def commit_staged_partitions() -> None:
        for run_id in staging_dir.names():
            run_dir = AtomicDirectory(spark, staging_dir / run_id)
            for name in run_dir.names():
                if name in table_dir:
                    AtomicDirectory(spark, backup_dir / run_id).take_in(
                        table_dir / name, name
                    )
                table_dir.take_in(run_dir / name, name)
            staging_dir.discard_own(run_id)

    def append_partitioned(df: DataFrame, run_path: str) -> None:
        df.hint("rebalance", partition_column).write.parquet(
            run_path, "append", partition_column
        )

    def stage_partitions(run_path: str) -> None:
        # Get keys and partitions from the staged files, so `updates_df` is computed once without caching.
        append_partitioned(updates_df, run_path)
        affected_paths = [
            table_dir / name
            for name in AtomicDirectory(spark, run_path).names()
            if name in table_dir
        ]
        if affected_paths:
            keys_df = spark.read.schema(updates_df.schema).parquet(run_path).select(key)
            existing_df = (
                spark.read.schema(updates_df.schema)
                .option("basePath", table_dir.path)
                .parquet(*affected_paths)
            )
            unchanged_df = existing_df.join(keys_df, key, "left_anti").select(
                *updates_df.columns
            )
            # The count reads only the keys, which avoids a full read when every row is replaced.
            if unchanged_df.count():
                append_partitioned(unchanged_df, run_path)

    commit_staged_partitions()
    staging_dir.create_once(generate_load_id(), stage_partitions)
    commit_staged_partitions()
    if not table_dir.names():
        # Write an empty file so readers can distinguish an empty table from a missing one.
        empty_df = updates_df.drop(partition_column).limit(0)
        table_dir.create_once(
            f"{partition_column}=__HIVE_DEFAULT_PARTITION__", empty_df.write.parquet
        )


class CompactedLog:
    """An append-only log of loads with tiered compaction. Supports only a single writer.

    Each row is rewritten a logarithmic number of times. Compacted rows are sorted by a hash bucket
    of their `key`, so a lookup of a few keys skips unrelated row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        key: str | None = None,
    ):
        if compact_every < 2:
            raise ValueError("Compaction takes at least two loads")
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._schema = schema
        self._compact_every = compact_every
        self._bucket = expr(
            f"int(pmod(xxhash64(`{key}`), {_NUM_BUCKETS}))" if key else "0"
        )

    def __contains__(self, load: str) -> bool:
        return any(_parse_load_id(entry) == load for entry in self._folder.names())

    def is_empty(self) -> bool:
        """Return whether the log has no entries."""
        return not self._folder.names()

    def is_compacted(self) -> bool:
        """Return whether the log has any compacted entries."""
        return any(map(_get_compaction_tier, self._folder.names()))

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` as a load, unless the load ID already exists."""
        self._schema = self._schema or df.schema
        if load not in self:
            self._add(df.withColumn(BUCKET_COLUMN, self._bucket).write, load)

    def clustered(
        self, df: DataFrame, *extra_columns: str, part: Column | None = None
    ) -> DataFrame:
        """Range-partition `df` by `PARTITION_COLUMN` (if any), `BUCKET_COLUMN` and `extra_columns`.

        Adds the partition and bucket columns. A grouping that includes all of the range columns
        needs no further shuffle.
        """
        cluster_columns = self._order(part)
        return df.withColumns(cluster_columns).repartitionByRange(
            *cluster_columns, *extra_columns
        )

    def seed(self, compacted_df: DataFrame, part: Column | None = None) -> None:
        """Initialize an empty log with rows that are already compacted and `clustered`."""
        cluster_columns = self._order(part)
        self._add_folded(
            compacted_df.withColumns(cluster_columns).sortWithinPartitions(
                *cluster_columns
            ),
            cluster_columns,
            1,
        )

    def read(
        self,
        without: str | None = None,
        near: DataFrame | None = None,
        parts: Sequence = (),
    ) -> DataFrame:
        """Read all rows, excluding the load with ID `without`.

        The read may prune keys that are not in `near` and compacted partitions not in `parts`.
        """
        paths = []
        for entry in self._current():
            if parts and _get_compaction_tier(entry):
                paths += filter(
                    self._folder.__contains__,
                    (f"{entry}/{PARTITION_COLUMN}={x}" for x in parts),
                )
            elif _parse_load_id(entry) != without:
                paths.append(entry)
        if near is not None and self.is_compacted():
            buckets = near.select(self._bucket).distinct().take(_MAX_LISTED_BUCKETS + 1)
            if len(buckets) <= _MAX_LISTED_BUCKETS:
                return self._read(
                    paths, f"{BUCKET_COLUMN} IN {(-1, -1, *(x for (x,) in buckets))}"
                )
        return self._read(paths)

    def read_load(self, load: str) -> DataFrame:
        """Read the rows of a single load."""
        return self._read(
            [entry for entry in self._current() if _parse_load_id(entry) == load]
        )

    def compact_if_due(
        self, merge: Callable[[DataFrame], DataFrame], part: Column | None = None
    ) -> None:
        """Compact a tier's loads into one using `merge`, once the tier reaches the threshold.

        `part` partitions the output into subdirectories.
        Superseded loads are retained for in-flight readers until the next compaction, which deletes
        those written by this instance.
        """
        superseded_entries = set(self._folder.names()) - set(self._current())
        while active_entries := self._current():
            tier = _get_compaction_tier(active_entries[-1])
            tier_entries = [
                entry for entry in active_entries if _get_compaction_tier(entry) == tier
            ]
            if len(tier_entries) < self._compact_every:
                return
            cluster_columns = self._order(part)
            with cached(
                merge(self._read(tier_entries)).withColumns(cluster_columns)
            ) as compacted_df:
                self._add_folded(
                    compacted_df.sort(*cluster_columns), cluster_columns, tier + 1
                )
            for entry in superseded_entries:
                self._folder.discard_own(entry)

    def _order(self, part: Column | None) -> dict[str, Column]:
        return {
            **({} if part is None else {PARTITION_COLUMN: part}),
            BUCKET_COLUMN: self._bucket,
        }

    def _add_folded(
        self, df: DataFrame, cluster_columns: dict[str, Column], tier: int
    ) -> None:
        writer = df.write.partitionBy(list(cluster_columns)[:-1]).options(
            **_SMALL_ROW_GROUP_OPTIONS
        )
        # IDs take most of the space, and the default codec can't compress random strings.
        self._add(writer.option("compression", "zstd"), f"{_COMPACTED_MARKER}{tier}")

    def _current(self) -> list[str]:
        active_entries = []
        for entry in self._folder.names():
            active_entries = [
                *(
                    prior
                    for prior in active_entries
                    if _get_compaction_tier(prior) >= _get_compaction_tier(entry)
                ),
                entry,
            ]
        return active_entries

    def _add(self, writer: DataFrameWriter, load: str) -> None:
        last_sequence = max(
            (int(entry.partition("-")[0]) for entry in self._folder.names()), default=0
        )
        self._folder.create_once(f"{last_sequence + 1:010}-{load}", writer.parquet)

    def _read(self, paths: Sequence[str], condition: str = "true") -> DataFrame:
        reader = self._spark.read.option("recursiveFileLookup", "true")
        if self._schema:
            reader = reader.schema(
                struct(**get_field_types(self._schema), **{BUCKET_COLUMN: INT})
            )
        df = reader.parquet(*(self._folder / path for path in paths))
        return df.filter(condition).drop(BUCKET_COLUMN)


def _parse_load_id(entry: str) -> str:
    return entry.partition("-")[2]


def _get_compaction_tier(entry: str) -> int:
    """Return how many times an entry's rows have been compacted."""
    match = re.fullmatch(rf"{_COMPACTED_MARKER}(\d+)", _parse_load_id(entry))
    return int(match[1]) if match else 0


class UpsertTable:
    """A merge-on-read table with one row per key, updated by upserting loads.

    `merge` reduces its input to one row per key. It runs on each load, on compaction and on read.
    """

    def __init__(self, log: CompactedLog, merge: Callable[[DataFrame], DataFrame]):
        self._log = log
        self._merge = merge

    def upsert(self, df: DataFrame, load: str | None = None) -> None:
        """Merge `df` into the table, leaving other keys unchanged."""
        load = load or generate_load_id()
        if load not in self._log:
            self._log.compact_if_due(self._merge)
            self._log.append(self._merge(df), load)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally filtered to `keys_df` using bucket pruning."""
        df = self._log.read(near=keys_df)
        load_dirs = {file.rpartition("/")[0] for file in df.inputFiles()}
        if keys_df is not None:
            df = df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
                *df.columns
            )
        return self._merge(df) if len(load_dirs) > 1 else df


class KeySet:
    """An append-only set of keys whose lookups read only the matching hash buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, **options):
        self._keys = schema.names
        self._log = CompactedLog(spark, path, schema, key=self._keys[0], **options)

    def seed(self, df: DataFrame) -> None:
        """Initialize the set with the keys of a large table. No-op if already initialized."""
        if self._log.is_empty():
            keys_df = df.select(*self._keys)
            is_hot = measure_skew(keys_df, KeyOrdering(tuple(self._keys), "0")).is_hot()
            deskewed_df = keys_df.filter(~is_hot).union(
                keys_df.filter(is_hot).distinct()
            )
            self._log.seed(self._log.clustered(deskewed_df).distinct())

    def add(self, df: DataFrame, load: str) -> None:
        """Add the keys in `df` as a load, unless the load ID already exists."""
        if load not in self._log:
            self._log.compact_if_due(lambda keys_df: keys_df)
            self._log.append(df.select(*self._keys), load)

    def lacks(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Return rows whose keys are not in the set, ignoring `load`. `df` should be cached."""
        return drop_existing_keys(df, self._log.read(load, near=df), self._keys)


def open_latest_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    **options,
) -> UpsertTable:
    """Open a table that keeps the latest row per key by `order_by`, regardless of load order."""
    log = CompactedLog(spark, path, key=keys[0], **options)
    return UpsertTable(log, lambda df: last_per_key(df, keys, order_by))


def open_summed_table(
    spark: SparkSession, path: str, keys: Sequence[str], **options
) -> UpsertTable:
    """Open a table that sums its non-key columns per key across all loads."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = []
        for field in df.schema:
            if field.name not in keys:
                data_type = field.dataType
                sum_type = (
                    DecimalType(38, data_type.scale)
                    if isinstance(data_type, DecimalType)
                    else data_type
                )
                sum_exprs.append(F.sum(field.name).cast(sum_type).alias(field.name))
        return df.groupBy(*keys).agg(*sum_exprs)

    return UpsertTable(CompactedLog(spark, path, **options), sum_by_key)
