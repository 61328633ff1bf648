"""Maintain the offline feature history and rebuild an online store from it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, unix_micros

from payrisk.jobs.audit import append_checked
from payrisk.operators.offline_features import user_features_snapshot
from payrisk.sources.replay import compute_split_points, range_partition_id
from payrisk.sources.stores import UpsertTable
from payrisk.sources.unique import UniqueTable


def load_snapshots(
    payments: DataFrame,
    snapshot_times: Sequence[datetime],
    snapshot_table: UniqueTable,
    side_output_dir: str,
    load_id: str,
) -> None:
    """Compute feature snapshots at `snapshot_times` and append those not already stored."""
    snapshots = user_features_snapshot(payments, snapshot_times)
    append_checked(snapshots, snapshot_table, f"{side_output_dir}/refused", load_id)


def rebuild_store(
    snapshots: DataFrame, store: UpsertTable, num_batches: int = 3
) -> None:
    """Upsert timestamped snapshots in batches, newest first, to restore active users soonest."""
    timestamped = snapshots.filter(isnotnull("snapshot_time"))
    micros = unix_micros("snapshot_time")
    partition_id = range_partition_id(
        micros, compute_split_points(timestamped, micros, num_batches)
    )
    for batch_index in reversed(range(num_batches)):
        store.upsert(timestamped.filter(partition_id == batch_index))
