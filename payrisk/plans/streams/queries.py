"""Replay stored tables through the streaming jobs. Each query returns its job's output."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.clock import EPOCH, HOUR, SECOND, to_micros, period_start, utc
from payrisk.functions.records import is_alert, payment_time
from payrisk.operators import rules, scoring
from payrisk.operators.features import (
    IDENTITY_COLUMNS,
    ONLINE_FEATURES,
    features,
    history_columns,
    select_payment_columns,
)
from payrisk.operators.messages import from_messages, parse_payments
from payrisk.scale.skew import find_hot_keys
from payrisk.schemas import (
    AUDIT_TABLE,
    SCORE_SCHEMA,
    SCORE_FEATURES_SCHEMA,
    RATIO,
    STRING,
    TRIGGER_TABLE,
    get_field_types,
    struct,
)
from payrisk.session import work_folder
from payrisk.sources.feature_store import FEATURE_ROW_SCHEMA, feature_store
from payrisk.sources.replay import Replay, compute_batch_boundaries, run_replay
from payrisk.sources.stores import append_load, read_loads
from payrisk.sources.tables import read_table, read_tables, stream_table
from payrisk.sources.topics import TextTopic
from payrisk.streaming import enrichment, matching, monitoring
from payrisk.streaming.alerts import ALERT_SCHEMA, AlertSettings, VelocityAlerts
from payrisk.streaming.auditing import start_audit_loading, start_auditing
from payrisk.streaming.scoring import (
    ScoringSettings,
    to_arrival_events,
    build_alert_publisher,
    start_scoring,
)
from payrisk.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    start_publishing,
    start_parquet_sink,
)

RESTART_AT = utc("2025-03-23 12:30")
PARTITION_LAG = 12 * HOUR

# Replaying in arrival order means no partition lags, so the backlog is always empty.
_ARRIVAL_ORDER_SETTINGS = AlertSettings(backlog=list)


class _ReplayPaths:
    """Working directories for a single replay."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = work_folder(spark, purpose)
        self.input = f"{self.folder}/input"
        self.output = f"{self.folder}/output"
        self.late = f"{self.folder}/late"
        self.checkpoint = f"{self.folder}/checkpoint"


def _replay_in_event_order(
    spark: SparkSession,
    data_dir: str,
    run: _ReplayPaths,
    columns: Sequence[str],
    **options,
) -> Replay:
    payments = select_payment_columns(read_table(spark, data_dir, "payments"), columns)
    return Replay(payments, run.input, unix_micros("event_time"), **options)


def _run_main_job(spark: SparkSession, data_dir: str, run: _ReplayPaths) -> TextTopic:
    """Score the raw topic, using arrival time as the scoring time, and return the output topic."""
    messages = read_table(spark, data_dir, "payment_messages")
    settings = ScoringSettings(
        scored_at=col("received_at"), alerts=_ARRIVAL_ORDER_SETTINGS
    )
    output_topic = TextTopic(run.output)
    store = feature_store(spark, f"{run.folder}/features")
    run_replay(
        lambda stream: start_scoring(
            stream, output_topic, store, run.folder, run.checkpoint, settings
        ),
        Replay(messages, run.input, unix_micros("received_at"), 2),
    )
    build_alert_publisher(
        spark, output_topic, run.folder, run.checkpoint, settings
    ).flush()
    return output_topic


def score_and_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the raw topic and return the published scores and alerts."""
    output_topic = _run_main_job(spark, data_dir, _ReplayPaths(spark, "scoring"))
    is_score = ~is_alert()
    return from_messages(output_topic.read(spark), SCORE_SCHEMA).select(
        when(is_score, "score").otherwise("alert").alias("kind"),
        "user_id",
        period_start(payment_time()).alias("hour_start"),
        when(is_score, col("transaction_id")).alias("transaction_id"),
        when(is_score, col("rules_triggered")).alias("rules_triggered"),
        when(is_score, col("fraud_score").cast(RATIO)).alias("fraud_score"),
        when(is_alert(), col("features.txn_count_1h").cast("long")).alias("txn_count"),
        "risk_level",
    )


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new payments from the raw topic, bootstrapping user history from the archive."""
    run = _ReplayPaths(spark, "warm-start")
    archive, messages = read_tables(spark, data_dir, "payments", "payment_messages")
    start_query = partial(
        enrichment.start_warm_features,
        archive,
        output=run.output,
        side_outputs=run.folder,
        checkpoint=run.checkpoint,
    )
    run_replay(start_query, Replay(messages, run.input, col("message_id"), 2))
    return read_loads(spark, run.output, FEATURE_ROW_SCHEMA).select(
        *IDENTITY_COLUMNS, *ONLINE_FEATURES
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a payment stream with the six history features."""
    run = _ReplayPaths(spark, "features")
    replay = _replay_in_event_order(
        spark, data_dir, run, history_columns(ONLINE_FEATURES)
    )
    run_replay(
        partial(
            enrichment.start_features, output=run.output, checkpoint=run.checkpoint
        ),
        replay,
    )
    schema = struct(
        transaction_id=STRING, user_id=STRING, **get_field_types(SCORE_FEATURES_SCHEMA)
    )
    return read_loads(spark, run.output, schema)


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the enrichment stream and restart it from its checkpoint, preserving user history."""
    run = _ReplayPaths(spark, "restart")
    measures = features(
        "payment_no", "time_since_last_txn_sec", "txn_count_1h", "device_age_days"
    )
    restart_micros = to_micros(restart_at - EPOCH)
    replay = _replay_in_event_order(
        spark, data_dir, run, history_columns(measures), cuts=[restart_micros]
    )
    start_query = partial(
        enrichment.start_features,
        output=run.output,
        checkpoint=run.checkpoint,
        measures=measures,
    )
    run_replay(start_query, replay, before=restart_micros)
    run_replay(start_query, replay)
    return read_loads(
        spark,
        run.output,
        "transaction_id string, user_id string, payment_no bigint,"
        " time_since_last_txn_sec bigint, txn_count_1h int, device_age_days int",
    )


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest features from the payment stream into the feature store."""
    run = _ReplayPaths(spark, "feature-store")
    replay = _replay_in_event_order(
        spark, data_dir, run, history_columns(ONLINE_FEATURES)
    )
    store = feature_store(spark, run.output)
    run_replay(
        partial(enrichment.start_feature_store, store=store, checkpoint=run.checkpoint),
        replay,
    )
    return store.read()


def stream_history_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the anomaly, geography, probing and takeover rules on a payment stream."""
    run = _ReplayPaths(spark, "history-rules")
    input_columns = ["amount_usd", "country_code", "is_first_device_txn"]
    replay = _replay_in_event_order(
        spark, data_dir, run, [*IDENTITY_COLUMNS, *input_columns]
    )
    start_query = partial(
        enrichment.start_rule_firings,
        rules=rules.pattern_rules(),
        output=run.output,
        checkpoint=run.checkpoint,
        inputs=input_columns,
    )
    run_replay(start_query, replay)
    schema = (
        "transaction_id string, rule_name string, user_id string, event_time timestamp"
    )
    return read_loads(spark, run.output, schema)


def stream_late_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's rolling transaction counts as of its arrival time."""
    run = _ReplayPaths(spark, "arrival-counts")
    payments = read_table(spark, data_dir, "payments").select(
        *IDENTITY_COLUMNS, "sent_at"
    )
    replay = Replay(payments, run.input, unix_micros("sent_at"))
    start_query = partial(
        enrichment.start_counts_on_arrival,
        output=run.output,
        checkpoint=run.checkpoint,
    )
    run_replay(start_query, replay)
    return read_loads(
        spark,
        run.output,
        "transaction_id string, user_id string,"
        " seen_count_1h int, seen_count_24h int, out_of_order boolean",
    )


def _replay_into_table(
    run: _ReplayPaths, transform: Callable[..., DataFrame], *replays: Replay
) -> DataFrame:
    """Replay tables through a stateful transformation and return all emitted rows."""

    def start(*streams: DataFrame) -> StreamingQuery:
        return start_parquet_sink(transform(*streams), run.output, run.checkpoint)

    run_replay(start, *replays, stateful=True)
    schema = transform(*(replay.stream() for replay in replays)).schema
    return read_loads(replays[0].spark, run.output, schema)


def _replay_alerts(
    run: _ReplayPaths,
    replay: Replay,
    start: Callable[[VelocityAlerts, DataFrame], object],
    **options,
) -> DataFrame:
    """Replay a table through an alerting job, flush its open windows and return the alerts."""

    def write_alerts(alerts: DataFrame, load_id: str) -> None:
        append_load(alerts, run.output, load_id)

    job = VelocityAlerts(
        replay.spark, write_alerts, run.late, run.checkpoint, **options
    )
    run_replay(partial(start, job), replay)
    job.flush()
    return read_loads(replay.spark, run.output, ALERT_SCHEMA)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly velocity alerts per user as payments arrive, ignoring late events."""
    run = _ReplayPaths(spark, "alerts")
    payments = read_table(spark, data_dir, "payments").select(
        *IDENTITY_COLUMNS, "sent_at"
    )
    replay = Replay(payments, run.input, unix_micros("sent_at"))
    alerts = _replay_alerts(
        run, replay, VelocityAlerts.start, settings=_ARRIVAL_ORDER_SETTINGS
    )
    return alerts.drop("last_event_time")


def stream_lagging_partitions(
    spark: SparkSession, data_dir: str, lag: timedelta = PARTITION_LAG
) -> DataFrame:
    """Replay a topic with lagging partitions and return its velocity alerts and late messages."""
    run = _ReplayPaths(spark, "lagging")
    messages = read_table(spark, data_dir, "payment_messages")
    read_at = unix_micros("received_at") + col("topic_partition").cast(
        "long"
    ) * to_micros(lag)
    replay = Replay(messages, run.input, read_at, 4)
    alerts = _replay_alerts(
        run,
        replay,
        lambda job, stream: job.start(
            to_arrival_events(parse_payments(stream)), "received_at"
        ),
        settings=AlertSettings(backlog=replay.backlog("topic_partition")),
        count_repeats=True,
    )
    late_df = read_loads(
        spark, run.late, "user_id string, event_time timestamp, message_id bigint"
    )
    hour_start = period_start("event_time").alias("hour_start")
    return late_df.select(
        lit("late").alias("kind"), "user_id", hour_start, "message_id"
    ).unionByName(
        alerts.selectExpr(
            "'alert' AS kind", "user_id", "window_start AS hour_start", "txn_count"
        ),
        allowMissingColumns=True,
    )


def stream_score_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and payment streams to enrich scores with amount, rail and country."""
    run = _ReplayPaths(spark, "matching")
    payments, records = read_tables(spark, data_dir, "payments", "score_records")
    payment_attrs = payments.select("transaction_id", *matching.PAYMENT_ATTRIBUTES)
    scores = records.filter(~is_alert()).select(
        "record_id", "transaction_id", "fraud_score", "scored_at"
    )
    combined_df = scores.unionByName(payment_attrs, allowMissingColumns=True)
    hot_ids = find_hot_keys(combined_df, "transaction_id")
    boundaries = compute_batch_boundaries(
        combined_df, unix_micros(coalesce("scored_at", "event_time")), stateful=True
    )
    return _replay_into_table(
        run,
        partial(matching.match_scores_with_payments, disorder=SECOND, hot_ids=hot_ids),
        Replay(
            scores, f"{run.input}/scores", unix_micros("scored_at"), cuts=boundaries
        ),
        Replay(
            payment_attrs,
            f"{run.input}/payments",
            unix_micros("event_time"),
            cuts=boundaries,
        ),
    )


def high_risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the score stream to HIGH and CRITICAL records for analyst review."""
    run = _ReplayPaths(spark, "high-risk")
    feed = scoring.high_risk(
        stream_table(spark, data_dir, "score_records"), also=["record_id"]
    )
    start_parquet_sink(
        feed, run.output, run.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_loads(spark, run.output, feed.schema)


def publish_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the score stream as unkeyed JSON messages, then read them back from the topic."""
    run = _ReplayPaths(spark, "score-topic")
    topic = TextTopic(run.output)
    records = stream_table(spark, data_dir, "score_records")
    start_publishing(
        records, SCORE_SCHEMA, topic, run.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return from_messages(topic.read(spark), SCORE_SCHEMA).selectExpr(
        "transaction_id",
        "unix_millis(scored_at) AS scored_at_ms",
        "fraud_score",
        "risk_level",
        "rules_triggered",
        "features.txn_count_1h",
        "size(json_object_keys(payload)) AS field_count",
        "payload",
    )


def stream_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly risk metrics per rail and country from the audit stream."""
    run = _ReplayPaths(spark, "dashboard")
    audit_df = read_table(spark, data_dir, "scored_transactions")
    start_query = partial(
        monitoring.start_hourly_dashboard, path=run.output, checkpoint=run.checkpoint
    )
    run_replay(start_query, Replay(audit_df, run.input, col("audit_id")))
    return monitoring.read_hourly_dashboard(spark, run.output)


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming counts of accepted and rejected messages per hour and partition."""
    run = _ReplayPaths(spark, "counters")
    messages = stream_table(spark, data_dir, "payment_messages")
    query = monitoring.start_ingest_counters(
        messages, run.output, run.checkpoint, AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return monitoring.read_ingest_counters(spark, run.output)
