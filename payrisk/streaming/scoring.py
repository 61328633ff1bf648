"""Main streaming job: consume raw payment messages and publish scores and velocity alerts."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.clock import instant
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    ONLINE_FEATURES,
    Lookback,
    Measures,
    history_columns,
)
from payrisk.operators.messages import (
    is_usable,
    parse_payments,
    split_unusable,
    to_messages,
)
from payrisk.operators.rules import Rule, base_rules, get_required_measures
from payrisk.operators.scoring import (
    DEFAULT_POLICY,
    OUTCOME_COLUMNS,
    RULES_VERSION,
    RiskPolicy,
    high_risk,
    score_transactions,
    to_alert_records,
    to_score_records,
)
from payrisk.schemas import (
    LONG,
    MONEY,
    SCORE_SCHEMA,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    struct,
)
from payrisk.session import cached, run_concurrently
from payrisk.sources.feature_store import FEATURE_ROW_SCHEMA, ServedStore
from payrisk.sources.stores import UpsertTable, append_load
from payrisk.sources.topics import Topic
from payrisk.streaming.alerts import AlertSettings, VelocityAlerts
from payrisk.streaming.history import MicroBatch, HistorySettings, UserHistory
from payrisk.streaming.sinks import Trigger

# Payment details and other fields that an audit row needs in addition to the published score.
TRACE_SCHEMA = struct(
    transaction_id=STRING,
    user_id=STRING,
    amount=MONEY,
    currency=STRING,
    payment_rail=STRING,
    country_code=STRING,
    event_time=TIMESTAMP,
    message_id=LONG,
    rules_triggered=STRING_ARRAY,
    scored_at=TIMESTAMP,
)


@dataclass(frozen=True)
class ScoringSettings:
    """Rules, risk policy and runtime settings for a scoring stream.

    `scored_at` can be a fixed timestamp or a message column, for replaying historical messages. It
    defaults to the batch timestamp, which is stable across retries.
    """

    rules: Sequence[Rule] = field(default_factory=base_rules)
    policy: RiskPolicy = DEFAULT_POLICY
    model_version: str = RULES_VERSION
    scored_at: datetime | Column | None = None
    alerts: AlertSettings = AlertSettings()
    history: HistorySettings = HistorySettings()
    trigger: Trigger = None

    @property
    def measures(self) -> Measures:
        """The six online features plus any history measures required by the rules."""
        return {**ONLINE_FEATURES, **get_required_measures(self.rules)}

    def remember(self, parsed_df: DataFrame, checkpoint: str) -> UserHistory:
        """Build the user history required by the measures from the usable parsed messages."""
        columns = history_columns(self.measures)
        lookback = Lookback.of(self.measures)
        truncated_scored_at = timestamp_millis(unix_millis(instant(self.scored_at)))
        timestamped_df = parsed_df.withColumn("scored_at", truncated_scored_at)
        return UserHistory(
            timestamped_df, columns, lookback, checkpoint, self.history, is_usable()
        )

    def score(self, payments_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Enrich and score the payments in a micro-batch."""
        return score_transactions(
            batch.measure(payments_df, self.measures), self.rules, self.policy
        )


def start_scoring(
    messages: DataFrame,
    output: Topic,
    feature_store: UpsertTable | ServedStore,
    side_outputs: str,
    checkpoint: str,
    settings: ScoringSettings | None = None,
) -> list[StreamingQuery]:
    """Publish a score record for each usable message and each user-hour over the velocity limit.

    Duplicate messages are rescored and count toward alerts, but are deduplicated in the features.
    The `unusable`, `trace`, `high_risk` and `late` tables are written under `side_outputs`. Scores
    and alerts run as separate queries so that scores never wait for an hourly window to close.
    """
    settings = settings or ScoringSettings()
    parsed_df = parse_payments(messages)
    score_query = _start_score_query(
        parsed_df, output, feature_store, side_outputs, f"{checkpoint}/scores", settings
    )
    try:
        alerts = build_alert_publisher(
            messages.sparkSession, output, side_outputs, checkpoint, settings
        )
        return [
            score_query,
            alerts.start(to_arrival_events(parsed_df), "received_at", settings.trigger),
        ]
    except Exception:
        score_query.stop()
        raise


def _start_score_query(
    parsed_df: DataFrame,
    output: Topic,
    feature_store: UpsertTable | ServedStore,
    side_outputs: str,
    checkpoint: str,
    settings: ScoringSettings,
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        load_id = batch.load
        payments_df, unusable_df = split_unusable(batch.delivered)
        columns = dict.fromkeys(
            [*FEATURE_ROW_SCHEMA.names, *OUTCOME_COLUMNS, *TRACE_SCHEMA.names]
        )
        with cached(settings.score(payments_df, batch).select(*columns)) as scored_df:
            # Write the trace first so that consumers can look up the payment for any published score.
            append_load(
                scored_df.select(*TRACE_SCHEMA.names), f"{side_outputs}/trace", load_id
            )
            records_df = to_score_records(
                scored_df, settings.model_version, col("scored_at")
            )
            run_concurrently(
                parsed_df.sparkSession,
                lambda: output.publish(to_messages(records_df, SCORE_SCHEMA), load_id),
                lambda: feature_store.upsert(
                    scored_df.select(*FEATURE_ROW_SCHEMA.names), load_id
                ),
                lambda: append_load(
                    high_risk(scored_df), f"{side_outputs}/high_risk", load_id
                ),
                lambda: append_load(unusable_df, f"{side_outputs}/unusable", load_id),
            )

    return settings.remember(parsed_df, checkpoint).start(
        process_batch, settings.trigger
    )


def to_arrival_events(parsed_df: DataFrame) -> DataFrame:
    """Select the alert inputs. Unusable messages get null IDs but still advance the watermark."""
    identity_columns = (
        when(is_usable(), col(name)).alias(name) for name in IDENTITY_COLUMNS
    )
    return parsed_df.select(
        *identity_columns, "message_id", "topic_partition", "received_at"
    )


def build_alert_publisher(
    spark: SparkSession,
    output: Topic,
    side_outputs: str,
    checkpoint: str,
    settings: ScoringSettings,
) -> VelocityAlerts:
    """Build the alert publisher. After a bounded run, call its `flush` to emit the open windows."""

    def publish(alerts_df: DataFrame, load_id: str) -> None:
        version = settings.model_version
        records_df = to_alert_records(
            alerts_df, policy=settings.policy, model_version=version
        )
        output.publish(to_messages(records_df, SCORE_SCHEMA), load_id)

    late_path = f"{side_outputs}/late"
    state_path = f"{checkpoint}/alerts"
    return VelocityAlerts(
        spark, publish, late_path, state_path, settings.alerts, count_repeats=True
    )
