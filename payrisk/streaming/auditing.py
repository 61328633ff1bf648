"""Streaming jobs that populate the audit trail and trigger log from payments or published scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.records import is_alert, payment_time
from payrisk.operators.audit import (
    flatten_features,
    triggers_from_records,
    within_audit_columns,
)
from payrisk.operators.messages import (
    deduplicate_payments,
    from_messages,
    parse_payments,
    split_unusable,
)
from payrisk.operators.quality import split_valid, validate_audit_rows
from payrisk.operators.scoring import rule_triggers
from payrisk.scale.ranking import first_per_key
from payrisk.schemas import AUDIT_SCHEMA, MESSAGE_SCHEMA, SCORE_SCHEMA, STRING, struct
from payrisk.session import cached, run_concurrently
from payrisk.sources.folders import AtomicDirectory
from payrisk.sources.stores import KeySet, append_load, read_loads
from payrisk.sources.unique import UniqueTable
from payrisk.streaming.history import MicroBatch
from payrisk.streaming.scoring import TRACE_SCHEMA, ScoringSettings
from payrisk.streaming.sinks import Trigger, start_foreach_batch


class _AuditWriter:
    """Writes each payment's first row and its triggers, or permanently rejects the payment."""

    def __init__(
        self,
        audit: UniqueTable,
        triggers: UniqueTable,
        build_triggers: Callable[[DataFrame], DataFrame],
        side_outputs: str,
        checkpoint: str,
    ):
        self._audit = audit
        self._triggers = triggers
        self._triggers_of = build_triggers
        self._refused_rows = f"{side_outputs}/refused"
        self._refused = KeySet(
            audit.spark, f"{checkpoint}/barred", struct(transaction_id=STRING)
        )
        self._pending = AtomicDirectory(audit.spark, f"{checkpoint}/pending")

    def store(self, audit_rows: DataFrame, load_id: str) -> None:
        """Validate and write a batch that has one row per payment.

        Keys are checked once, and the result is staged until all writes finish. A retry therefore
        writes any triggers missed by the failed attempt, while previously audited payments add none.
        """
        write_audit = (
            self._audit.append_new if load_id in self._pending else self._audit.insert
        )

        def write_accepted(accepted: DataFrame) -> None:
            write_audit(accepted.select(*AUDIT_SCHEMA.names))
            self._triggers.append_new(self._triggers_of(accepted))

        with (
            cached(validate_audit_rows(audit_rows)) as validated,
            cached(self._audit.lacks(validated)) as new_rows,
            self._pending.holding(
                self._refused.lacks(new_rows, load_id), load_id
            ) as staged,
        ):
            accepted, rejected = split_valid(staged)
            rejected_output = rejected.select(*AUDIT_SCHEMA.names, "violations")
            run_concurrently(
                audit_rows.sparkSession,
                lambda: write_accepted(accepted),
                lambda: self._refused.add(rejected, load_id),
                lambda: append_load(rejected_output, self._refused_rows, load_id),
            )


def start_auditing(
    messages: DataFrame,
    audit: UniqueTable,
    triggers: UniqueTable,
    side_outputs: str,
    checkpoint: str,
    settings: ScoringSettings | None = None,
) -> StreamingQuery:
    """Write each payment once, with one trigger row per fired rule, across retries and restarts.

    Only a payment's first usable message is considered. If it violates an audit constraint, the
    payment is written to the `refused` table in `side_outputs`, and later messages can't replace
    it. Malformed messages are written to `unusable`.
    """
    settings = settings or ScoringSettings()

    def build_triggers(audit_rows: DataFrame) -> DataFrame:
        return rule_triggers(audit_rows, settings.rules, col("scored_at"))

    def process_batch(batch: MicroBatch) -> None:
        usable, unusable = split_unusable(batch.delivered)
        scored = settings.score(deduplicate_payments(usable), batch).withColumns(
            {
                "model_version": lit(settings.model_version),
                "processing_latency_ms": unix_millis("scored_at")
                - unix_millis("event_time"),
                "transaction_time": col("event_time"),
            }
        )
        run_concurrently(
            messages.sparkSession,
            lambda: writer.store(within_audit_columns(scored), batch.load),
            lambda: append_load(unusable, f"{side_outputs}/unusable", batch.load),
        )

    writer = _AuditWriter(audit, triggers, build_triggers, side_outputs, checkpoint)
    return settings.remember(parse_payments(messages), checkpoint).start(
        process_batch, settings.trigger
    )


def start_audit_loading(
    score_messages: DataFrame,
    trace_path: str,
    audit: UniqueTable,
    triggers: UniqueTable,
    side_outputs: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Write each payment's earliest score from the scoring job's output topic, as published.

    Score records don't include payment attributes, so these are joined from the trace table at
    `trace_path`, which the scoring job writes before publishing each batch. Alerts are skipped.
    See `start_auditing` for `side_outputs`.
    """
    spark = score_messages.sparkSession
    writer = _AuditWriter(
        audit, triggers, triggers_from_records, side_outputs, checkpoint
    )
    join_keys = [
        "transaction_id",
        "user_id",
        "event_time",
        "scored_at",
        "rules_triggered",
    ]

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        is_usable = isnotnull("transaction_id") & isnotnull("scored_at")
        append_load(
            batch_df.filter(~is_usable).select(MESSAGE_SCHEMA.names),
            f"{side_outputs}/unusable",
            load_id,
        )
        scores = batch_df.filter(is_usable & ~is_alert()).withColumnRenamed(
            "message_id", "record_id"
        )
        bounds = scores.select(
            unix_micros(F.min("scored_at")), unix_micros(F.max("scored_at"))
        )
        min_time, max_time = (
            timestamp_micros(lit(bound).cast("long")) for bound in bounds.first()
        )
        traces = read_loads(spark, trace_path, TRACE_SCHEMA).filter(
            col("scored_at").between(min_time, max_time)
        )
        enriched = (
            first_per_key(scores, ["transaction_id"], ["scored_at", "record_id"])
            .withColumn("event_time", payment_time())
            .join(first_per_key(traces, join_keys, ["message_id"]), join_keys, "left")
            .withColumnRenamed("event_time", "transaction_time")
        )
        writer.store(
            within_audit_columns(flatten_features(enriched.drop("payload"))), load_id
        )

    return start_foreach_batch(
        from_messages(score_messages, SCORE_SCHEMA),
        process_batch,
        f"{checkpoint}/progress",
        trigger,
    )
