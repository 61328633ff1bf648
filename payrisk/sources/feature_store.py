"""Online feature store for serving each user's latest features."""

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import concat, lit

from payrisk.functions.wire import to_payload
from payrisk.schemas import (
    SCORE_FEATURES_SCHEMA,
    SNAPSHOT_TABLE,
    STRING,
    TIMESTAMP,
    get_field_types,
    struct,
)
from payrisk.sources.stores import UpsertTable, open_latest_table

FEATURE_ROW_SCHEMA = struct(
    user_id=STRING,
    transaction_id=STRING,
    event_time=TIMESTAMP,
    **get_field_types(SCORE_FEATURES_SCHEMA),
)


def feature_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open the streaming store that holds the six features of each user's latest payment."""
    order_by = ["event_time", "transaction_id"]
    return open_latest_table(
        spark, path, ["user_id"], order_by, schema=FEATURE_ROW_SCHEMA
    )


def open_snapshot_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open the store of each user's latest snapshot, which is backfilled from offline history."""
    order_by = ["snapshot_time", "snapshot_id"]
    return open_latest_table(
        spark, path, ["user_id"], order_by, schema=SNAPSHOT_TABLE.stored_schema
    )


def export_features(
    features_df: DataFrame,
    connect: Callable,
    key_prefix: str = "features:",
    chunk_size: int = 1000,
) -> None:
    """Write features to a key-value store as JSON under `<key_prefix><user_id>`.

    Expects one row per user. Each task calls `connect()`, which must return a context manager
    whose `mset` accepts a dict, such as a Redis client.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with connect() as client:
            while chunk := dict(islice(rows, chunk_size)):
                client.mset(chunk)

    key = concat(lit(key_prefix), "user_id")
    features_df.select(key, to_payload(features_df.schema)).foreachPartition(
        write_partition
    )


class ServedStore:
    """A feature store that syncs the users affected by each upsert to a key-value store.

    It exports merged rows rather than incoming ones, so a late payment never overwrites a newer one.
    """

    def __init__(self, store: UpsertTable, connect: Callable):
        self._store = store
        self._connect = connect

    def upsert(self, df: DataFrame, load: str | None = None) -> None:
        """Upsert `df` into the store and export the current features of the affected users."""
        self._store.upsert(df, load)
        export_features(self._store.read(df.select("user_id")), self._connect)


def redis_connector(url: str) -> Callable:
    """Return a client factory for the Redis server at `url`. Executors need the `redis` package."""
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "Serving features from Redis needs the package `redis`"
        ) from error
    return lambda: redis.Redis.from_url(url)
