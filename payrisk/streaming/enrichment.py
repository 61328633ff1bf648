"""Enrich streaming payments with user history to produce features, rule firings or a feature store.

A payment's measures cover all data up to and including its own batch. If batches arrive in
event-time order, the results match a batch run over the whole table. Duplicates are dropped, late
payments are processed like any other, and earlier output is never updated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQuery

from payrisk.operators.arrival import features_on_arrival
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    ONLINE_FEATURES,
    WEIGHT_COLUMN,
    Lookback,
    Measures,
    history_columns,
    select_payment_columns,
)
from payrisk.operators.lateness import SEEN_COUNT_WINDOWS, compute_counts_as_of_arrival
from payrisk.operators.messages import (
    deduplicate_payments,
    parse_payments,
    split_unusable,
)
from payrisk.operators.rules import Rule, get_required_measures
from payrisk.operators.scoring import RULE_INPUT_COLUMNS, rules_triggered
from payrisk.schemas import STRING, struct
from payrisk.session import cached, run_concurrently
from payrisk.sources.feature_store import FEATURE_ROW_SCHEMA
from payrisk.sources.stores import KeySet, UpsertTable, append_load
from payrisk.streaming.history import MicroBatch, HistorySettings, UserHistory
from payrisk.streaming.sinks import Trigger, start_foreach_batch


def start_enriching(
    payments: DataFrame,
    measures: Measures,
    write: Callable[[DataFrame, str], None],
    checkpoint: str,
    keep: Sequence[str] = (),
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Call `write(enriched, load_id)` with each batch's new payments, measures and `keep` columns."""
    columns = history_columns(measures, keep)
    user_history = UserHistory(
        select_payment_columns(payments, columns),
        columns,
        Lookback.of(measures),
        checkpoint,
        history,
    )
    return user_history.start(
        lambda batch: write(batch.new_payments(measures), batch.load), trigger
    )


def start_features(
    payments: DataFrame,
    output: str,
    checkpoint: str,
    measures: Measures = ONLINE_FEATURES,
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each distinct payment with its `measures` to the Parquet table `output`."""

    def write_batch(enriched: DataFrame, load_id: str) -> None:
        append_load(enriched.select(*IDENTITY_COLUMNS, *measures), output, load_id)

    return start_enriching(
        payments, measures, write_batch, checkpoint, (), history, trigger
    )


def start_feature_store(
    payments: DataFrame,
    store: UpsertTable,
    checkpoint: str,
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert each user's latest values of the six online features into `store`."""

    def upsert_batch(enriched: DataFrame, load_id: str) -> None:
        store.upsert(enriched.select(*FEATURE_ROW_SCHEMA.names), load_id)

    return start_enriching(
        payments, ONLINE_FEATURES, upsert_batch, checkpoint, (), history, trigger
    )


def start_rule_firings(
    payments: DataFrame,
    rules: Sequence[Rule],
    output: str,
    checkpoint: str,
    inputs: Sequence[str] = RULE_INPUT_COLUMNS,
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append one row per payment and fired rule to `output`. Rules may read the `inputs` columns."""

    def write_batch(enriched: DataFrame, load_id: str) -> None:
        rule_name = explode(rules_triggered(rules)).alias("rule_name")
        append_load(enriched.select(*IDENTITY_COLUMNS, rule_name), output, load_id)

    return start_enriching(
        payments,
        get_required_measures(rules),
        write_batch,
        checkpoint,
        inputs,
        history,
        trigger,
    )


def start_counts_on_arrival(
    payments: DataFrame,
    output: str,
    checkpoint: str,
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each payment with its point-in-time trailing counts as of `sent_at`.

    The counts exclude payments in the same batch that were sent later, so for a stream in arrival
    order the results don't depend on micro-batch boundaries.
    """

    def write_batch(batch: MicroBatch) -> None:
        append_load(
            compute_counts_as_of_arrival(batch.unseen, batch.earlier),
            output,
            batch.load,
        )

    columns = [*IDENTITY_COLUMNS, "sent_at"]
    lookback = Lookback(max(SEEN_COUNT_WINDOWS.values()))
    user_history = UserHistory(
        payments.select(*columns), columns, lookback, checkpoint, history
    )
    return user_history.start(write_batch, trigger)


def start_warm_features(
    archive: DataFrame,
    messages: DataFrame,
    output: str,
    side_outputs: str,
    checkpoint: str,
    history: HistorySettings = HistorySettings(),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append the six features of each new payment on a topic, seeding history from an archive.

    The archive is read once per checkpoint, and its payments are not written to `output`. Messages
    with an archived or previously seen transaction id are skipped, and malformed ones are written
    to `unusable` in `side_outputs`. A payment's history includes only the messages before it, so
    the results don't depend on micro-batch boundaries.
    """
    spark = messages.sparkSession
    parsed = parse_payments(messages)
    columns = history_columns(ONLINE_FEATURES)
    lookback = Lookback.of(ONLINE_FEATURES)
    user_history = UserHistory(parsed, columns, lookback, checkpoint, history)
    seen_ids = KeySet(spark, f"{checkpoint}/ids", struct(transaction_id=STRING))
    run_concurrently(
        spark, lambda: user_history.seed(archive), lambda: seen_ids.seed(archive)
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        usable, unusable = split_unusable(batch_df)
        with (
            cached(
                select_payment_columns(
                    deduplicate_payments(usable), [*columns, "message_id"]
                )
            ) as deduplicated,
            cached(
                seen_ids.lacks(deduplicated, load_id).withColumn(WEIGHT_COLUMN, lit(1))
            ) as new_payments,
            user_history.advanced(new_payments, load_id) as batch,
        ):
            enriched = features_on_arrival(new_payments, batch.earlier, "message_id")
            run_concurrently(
                spark,
                lambda: append_load(enriched, output, load_id),
                lambda: append_load(unusable, f"{side_outputs}/unusable", load_id),
                lambda: seen_ids.add(new_payments, load_id),
            )

    return start_foreach_batch(parsed, process_batch, f"{checkpoint}/progress", trigger)
