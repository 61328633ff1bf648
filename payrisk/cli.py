"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.clock import utc
from payrisk.jobs import audit, backfill, ingest, snapshots
from payrisk.operators import rules
from payrisk.operators.scoring import RULES_VERSION
from payrisk.operators.velocity import VELOCITY_LIMIT
from payrisk.plans.catalog import get_all_queries
from payrisk.schemas import (
    ARCHIVE_TABLE,
    ARCHIVED_PAYMENT_SCHEMA,
    AUDIT_TABLE,
    SNAPSHOT_TABLE,
    TRIGGER_TABLE,
)
from payrisk.session import build_session
from payrisk.sources.feature_store import ServedStore, feature_store, redis_connector
from payrisk.sources.stores import generate_load_id
from payrisk.sources.topics import PAYMENT_TOPIC, SCORE_TOPIC, Topic, open_topic
from payrisk.sources.unique import UniqueTable, open_table
from payrisk.streaming.alerts import AlertSettings
from payrisk.streaming.auditing import start_audit_loading, start_auditing
from payrisk.streaming.enrichment import start_warm_features
from payrisk.streaming.scoring import (
    ScoringSettings,
    build_alert_publisher,
    start_scoring,
)
from payrisk.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

RULE_SETS = {"base": rules.base_rules, "all": rules.all_rules}

_TOPIC_HELP = "kafka://<servers>[/<topic>], text:<folder> or a Parquet folder"
_TABLE_HELP = "a Parquet folder or jdbc:<url>#<table>"

# `add_argument` keyword arguments for each option. Options without a default are required.
_OPTIONS = {
    "input": {"help": f"the payment topic: {_TOPIC_HELP}"},
    "output-topic": {"help": f"where to publish: {_TOPIC_HELP}"},
    "topic-option": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "output": {"help": "the folder of the table to write"},
    "payments": {"help": "the Parquet payment archive"},
    "scores": {"help": f"a Parquet table of score records, or a topic: {_TOPIC_HELP}"},
    "score-topic": {"help": f"where score-stream publishes: {_TOPIC_HELP}"},
    "trace": {"help": "the table `trace` among the side outputs of score-stream"},
    "archive": {"help": f"the payment archive: {_TABLE_HELP}"},
    "audit": {"help": f"the audit trail: {_TABLE_HELP}"},
    "triggers": {"help": f"the trigger log: {_TABLE_HELP}"},
    "snapshots": {"help": f"the feature history: {_TABLE_HELP}"},
    "feature-store": {"help": "the folder of the online feature store"},
    "redis": {
        "default": None,
        "help": "a redis:// URL at which to serve the features as well",
    },
    "side-outputs": {
        "help": "the folder for rows that are set aside, and other by-products"
    },
    "checkpoint": {"help": "the folder from which the stream resumes"},
    "every": {"default": None, "help": "the time between batches; by default, none"},
    "until-caught-up": {
        "action": "store_true",
        "default": False,
        "help": "stop when input ends",
    },
    "as-on-arrival": {
        "action": "store_true",
        "default": False,
        "help": "date each score at its message's arrival, as a replay of old messages should",
    },
    "repeat-days": {
        "type": int,
        "default": None,
        "help": "look for a payment only this many days around its date; by default, everywhere",
    },
    "rules": {"choices": RULE_SETS, "default": "base"},
    "velocity-limit": {"type": int, "default": VELOCITY_LIMIT},
    "model-version": {"default": RULES_VERSION},
    "scored-at": {"type": utc, "default": None, "help": "an ISO time; by default, now"},
    "times": {"type": utc, "nargs": "+", "help": "the ISO times to take snapshots at"},
    "load": {
        "default": None,
        "help": "a name for this run, under which a repeat writes nothing",
    },
}

_STREAMING_OPTIONS = "topic-option side-outputs checkpoint every until-caught-up"
_SCORING_OPTIONS = f"{_STREAMING_OPTIONS} input as-on-arrival rules model-version"


def _open_topic_from_args(
    args: Namespace, uri: str, default_name: str = PAYMENT_TOPIC
) -> Topic:
    return open_topic(
        uri, default_name, dict(pair.split("=", 1) for pair in args.topic_option)
    )


def _payments(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(ARCHIVED_PAYMENT_SCHEMA)
        .parquet(path)
        .select(*ARCHIVED_PAYMENT_SCHEMA.names)
    )


def _build_trigger(args: Namespace) -> Trigger:
    if args.until_caught_up:
        return AVAILABLE_NOW_TRIGGER
    return {"processingTime": args.every} if args.every else None


def _build_scoring_settings(args: Namespace, **kwargs) -> ScoringSettings:
    return ScoringSettings(
        rules=RULE_SETS[args.rules](),
        model_version=args.model_version,
        scored_at=col("received_at") if args.as_on_arrival else None,
        trigger=_build_trigger(args),
        **kwargs,
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score the payment stream and publish scores and velocity alerts."""
    store = feature_store(spark, args.feature_store)
    output_topic = _open_topic_from_args(args, args.output_topic, SCORE_TOPIC)
    settings = _build_scoring_settings(args, alerts=AlertSettings(args.velocity_limit))
    queries = start_scoring(
        _open_topic_from_args(args, args.input).read_stream(spark),
        output_topic,
        ServedStore(store, redis_connector(args.redis)) if args.redis else store,
        args.side_outputs,
        args.checkpoint,
        settings,
    )
    _await_all(queries)
    if args.until_caught_up:
        build_alert_publisher(
            spark, output_topic, args.side_outputs, args.checkpoint, settings
        ).flush()


def _open_streaming_audit_tables(
    spark: SparkSession, args: Namespace
) -> list[UniqueTable]:
    return [
        open_table(spark, uri, layout, repeat_days=args.repeat_days, indexed=True)
        for uri, layout in ((args.audit, AUDIT_TABLE), (args.triggers, TRIGGER_TABLE))
    ]


def audit_stream(spark: SparkSession, args: Namespace) -> None:
    """Score the payment stream and write to the audit trail and trigger log."""
    query = start_auditing(
        _open_topic_from_args(args, args.input).read_stream(spark),
        *_open_streaming_audit_tables(spark, args),
        args.side_outputs,
        args.checkpoint,
        _build_scoring_settings(args),
    )
    _await_all([query])


def load_audit_stream(spark: SparkSession, args: Namespace) -> None:
    """Store what score-stream publishes in the audit trail and the trigger log."""
    query = start_audit_loading(
        _open_topic_from_args(args, args.score_topic, SCORE_TOPIC).read_stream(spark),
        args.trace,
        *_open_streaming_audit_tables(spark, args),
        args.side_outputs,
        args.checkpoint,
        _build_trigger(args),
    )
    _await_all([query])


def enrich_stream(spark: SparkSession, args: Namespace) -> None:
    """Enrich new payments from the topic with features, using an archive as history."""
    query = start_warm_features(
        _payments(spark, args.payments),
        _open_topic_from_args(args, args.input).read_stream(spark),
        args.output,
        args.side_outputs,
        args.checkpoint,
        trigger=_build_trigger(args),
    )
    _await_all([query])


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore a payment archive and write the score records."""
    payments = _payments(spark, args.payments)
    rule_set = RULE_SETS[args.rules]()
    backfill.backfill_scores(
        payments, args.output, args.model_version, args.scored_at, rule_set
    )


def ingest_topic(spark: SparkSession, args: Namespace) -> None:
    """Parse the payment topic into a typed table."""
    messages = _open_topic_from_args(args, args.input).read(spark)
    ingest.ingest_messages(
        messages, args.output, f"{args.side_outputs}/rejected", args.load
    )


def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Merge new payments from the topic into the archive."""
    messages = _open_topic_from_args(args, args.input).read(spark)
    archive = open_table(
        spark, args.archive, ARCHIVE_TABLE, repeat_days=args.repeat_days
    )
    ingest.merge_into_archive(
        messages, archive, f"{args.side_outputs}/unusable", args.load
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a payment archive as messages keyed by user."""
    topic = _open_topic_from_args(args, args.output_topic)
    ingest.publish_payments(_payments(spark, args.payments), topic, args.load)


def load_audit(spark: SparkSession, args: Namespace) -> None:
    """Append score records to the audit trail and their triggered rules to the trigger log."""
    scores = audit.read_scores(spark, args.scores)
    payments = _payments(spark, args.payments)
    audit_table = open_table(spark, args.audit, AUDIT_TABLE)
    trigger_table = open_table(spark, args.triggers, TRIGGER_TABLE)
    audit.load_scores(
        scores, payments, audit_table, trigger_table, args.side_outputs, args.load
    )


def load_triggers(spark: SparkSession, args: Namespace) -> None:
    """Load the triggered rules from all score records of audited payments into the trigger log."""
    scores = audit.read_scores(spark, args.scores)
    audit_table = open_table(spark, args.audit, AUDIT_TABLE)
    trigger_table = open_table(spark, args.triggers, TRIGGER_TABLE)
    audit.load_trigger_log(
        scores, audit_table.read(), trigger_table, args.side_outputs, args.load
    )


def load_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Append per-user feature snapshots to the feature history."""
    payments = _payments(spark, args.payments)
    table = open_table(spark, args.snapshots, SNAPSHOT_TABLE)
    snapshots.load_snapshots(payments, args.times, table, args.side_outputs, args.load)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_JOBS = {
    score_stream: f"{_SCORING_OPTIONS} output-topic feature-store redis velocity-limit",
    audit_stream: f"{_SCORING_OPTIONS} audit triggers repeat-days",
    load_audit_stream: f"{_STREAMING_OPTIONS} score-topic trace audit triggers repeat-days",
    enrich_stream: f"{_STREAMING_OPTIONS} input payments output",
    rescore: "payments output rules model-version scored-at",
    ingest_topic: "input topic-option output side-outputs load",
    merge_archive: "input topic-option archive repeat-days side-outputs load",
    publish: "payments output-topic topic-option load",
    load_audit: "scores payments audit triggers side-outputs load",
    load_triggers: "scores audit triggers side-outputs load",
    load_snapshots: "payments times snapshots side-outputs load",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subcommand named after each job."""
    parser = ArgumentParser("payrisk", description="Payment risk analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable, **kwargs) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(run=handler, load=None)
        return subparser

    for job, options in _JOBS.items():
        subparser = add_command(job)
        for option in options.split():
            kwargs = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in kwargs, **kwargs
            )

    query_help = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in get_all_queries().items()
    )
    subparser = add_command(
        query, epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    subparser.add_argument("name", choices=get_all_queries(), metavar="name")
    subparser.add_argument("data_dir", help="the folder that holds the tables")
    subparser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    args.load = args.load or generate_load_id()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payrisk").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
