"""Test streaming jobs against batch results, including late data, failures and restarts."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, unix_micros

from payrisk.functions.clock import DAY, HOUR, MINUTE, SECOND, MICROSECOND
from payrisk.operators.arrival import features_on_arrival
from payrisk.operators.features import (
    FEATURES,
    IDENTITY_COLUMNS,
    ONLINE_FEATURES,
    WEIGHT_COLUMN,
    Lookback,
    features,
    history_columns,
    compute_measures_with_history,
    select_payment_columns,
    txn_count,
    with_history,
)
from payrisk.operators.lateness import compute_counts_as_of_arrival
from payrisk.operators.messages import from_messages
from payrisk.operators.rules import all_rules, custom_rule, get_required_measures
from payrisk.schemas import (
    ARCHIVED_PAYMENT_SCHEMA,
    AUDIT_TABLE,
    MESSAGE_SCHEMA,
    SCORE_SCHEMA,
    TRIGGER_TABLE,
)
from payrisk.session import session_sized_for
from payrisk.sources.feature_store import feature_store
from payrisk.sources.folders import AtomicDirectory
from payrisk.sources.replay import Replay, compute_batch_boundaries, run_replay
from payrisk.sources.stores import (
    COMPACTION_INTERVAL,
    CompactedLog,
    append_load,
    generate_load_id,
    read_loads,
)
from payrisk.sources.tables import read_table
from payrisk.sources.topics import TextTopic
from payrisk.streaming import monitoring, watermark
from payrisk.streaming.alerts import ALERT_SCHEMA, AlertSettings, VelocityAlerts
from payrisk.streaming.enrichment import (
    start_enriching,
    start_features,
    start_warm_features,
)
from payrisk.streaming.history import HistorySettings, UserHistory
from payrisk.streaming.matching import match_scores_with_payments
from payrisk.streaming.scoring import ScoringSettings, start_scoring
from payrisk.streaming.sinks import start_parquet_sink
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    START,
    collect_by_id,
    make_df,
    make_message,
    payload,
    make_payment,
)


@pytest.fixture
def spark(spark):
    """Yield a session with few shuffle partitions and stop its active queries on teardown."""
    session = session_sized_for(spark, 0)
    yield session
    for query in session.streams.active:
        query.stop()


class MicroBatchSource:
    """Parquet-backed streaming source that tests write micro-batches to."""

    def __init__(self, spark, path, schema=ARCHIVED_PAYMENT_SCHEMA):
        self.spark = spark
        self.path = AtomicDirectory(spark, path).path
        self.schema = schema
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        self.stream = reader.parquet(self.path)

    def send(self, rows, *queries):
        append_load(
            make_df(self.spark, rows, self.schema).coalesce(1),
            self.path,
            generate_load_id(),
        )
        for query in queries:
            query.processAllAvailable()


def fail_after_first_call(func):
    """Wrap `func` so that its first call runs to completion and then raises."""
    failures = [RuntimeError("executor lost")]

    def wrapper(*args):
        func(*args)
        if failures:
            raise failures.pop()

    return wrapper


@pytest.mark.parametrize(
    "history",
    [HistorySettings(), HistorySettings(timedelta(0), fold_days=3, compact_every=2)],
    ids=["as they came", "compacted"],
)
def test_stream_features_equal_batch_features(spark, odd_dir, folder, history):
    payments_df = read_table(spark, odd_dir, "payments")
    measures = {name: m for name, m in FEATURES.items() if m.lookback <= 7 * DAY}
    output_path = f"{folder}/output"
    checkpoint_path = f"{folder}/checkpoint"
    replay = Replay(
        payments_df, f"{folder}/input", unix_micros("event_time"), batches=5
    )
    run_replay(
        lambda stream: start_features(
            stream, output_path, checkpoint_path, measures, history
        ),
        replay,
    )
    columns = [*IDENTITY_COLUMNS, *measures]
    expected = collect_rows(with_history(payments_df, measures).select(*columns))
    assert_same_rows(
        collect_rows(spark.read.parquet(output_path).select(*columns)), expected
    )


@pytest.mark.parametrize(
    "lateness, share",
    [(4 * DAY, 0.6), (-13 * DAY, 0.8)],
    ids=["hourly", "spans in folded periods"],
)
def test_preaggregated_history_gives_same_measures_as_full_history(
    spark, folder, lateness, share
):
    rng = random.Random(11)

    def make_random_payment(transaction_id, offset):
        return make_payment(
            str(transaction_id),
            offset,
            rng.choice(["5", "-3.33", "600", "9999999999999999.99"]),
            merchant_id=f"m{rng.randrange(300)}",
            device_id=rng.choice([f"d{rng.randrange(900)}"] * 19 + ["phone"]),
            country_code=rng.choice(["TH"] * 18 + ["SG", None]),
            recipient_country=rng.choice([None] * 9 + ["SG"]),
        )

    hours = [
        day * DAY + hour * HOUR
        for day in (0, 2, 9, 20, 25, 31, 32)
        for hour in range(4)
    ]
    history_rows = [
        make_random_payment(n, rng.choice(hours) + rng.randrange(6) * 10 * MINUTE)
        for n in range(4000)
    ]
    offsets = [
        32 * DAY + HOUR,
        32 * DAY + 70 * MINUTE,
        9 * DAY + 3 * HOUR - MICROSECOND,
        50 * DAY,
    ]
    new_rows = [
        make_random_payment(f"new{n}", offset) | {"device_id": "phone"}
        for n, offset in enumerate(offsets)
    ]
    measures = {
        **ONLINE_FEATURES,
        **get_required_measures(all_rules()),
        **features("payment_no"),
        "uneven": txn_count(7 * DAY + 25 * MINUTE),
    }
    columns = history_columns(measures)
    batch_df, full_history_df = (
        select_payment_columns(make_df(spark, rows), columns).withColumn(
            WEIGHT_COLUMN, lit(1)
        )
        for rows in (new_rows, history_rows)
    )
    stream = MicroBatchSource(spark, f"{folder}/input").stream
    settings = HistorySettings(lateness, fold_days=4)
    history = UserHistory(stream, columns, Lookback.of(measures), folder, settings)
    history.seed(make_df(spark, history_rows))
    with history.advanced(batch_df, "new") as batch_history:
        assert batch_history.earlier.count() < share * len(history_rows)
        actual = collect_rows(batch_history.new_payments(measures))
    assert_same_rows(
        actual,
        collect_rows(
            compute_measures_with_history(batch_df, full_history_df, measures)
        ),
    )


def test_expired_history_is_dropped_but_still_counted(spark, tmp_path):
    source = MicroBatchSource(spark, f"{tmp_path}/input")
    output_path = f"{tmp_path}/output"
    measures = features(
        "payment_no", "txn_count_1h", "device_age_days", "time_since_last_txn_sec"
    )
    history = HistorySettings(timedelta(0), fold_days=8, compact_every=2)
    query = start_features(
        source.stream, output_path, f"{tmp_path}/checkpoint", measures, history
    )
    source.send([make_payment(f"old{n:02}", n * HOUR) for n in range(20)], query)
    other_user_rows = [
        make_payment(f"bob{n}", 40 * DAY, user_id="bob") for n in range(30)
    ]
    source.send([make_payment("later", 40 * DAY), *other_user_rows], query)
    source.send([make_payment("last", 40 * DAY + MINUTE)], query)
    last_payment_df = (
        spark.read.parquet(output_path)
        .filter("transaction_id = 'last'")
        .select(*measures)
    )
    assert tuple(last_payment_df.first()) == (22, 2, 40, 60)
    state_df = spark.read.parquet(f"{tmp_path}/checkpoint/history/*/part=total")
    retained_rows = (
        state_df.filter("user_id = 'ann'")
        .select("transaction_id", WEIGHT_COLUMN)
        .collect()
    )
    assert sorted(retained_rows) == [
        ("later", 1),
        ("old00", 0),
        ("old00", 19),
        ("old19", 1),
    ]


@pytest.mark.parametrize("compact_every", [8, 2], ids=["as they came", "compacted"])
def test_features_are_exact_for_payments_older_than_retention_window(
    spark, folder, compact_every, either_path
):
    source = MicroBatchSource(spark, f"{folder}/input")
    output_path = f"{folder}/output"
    measures = features("txn_count_1h", "txn_amount_avg_7d", "payment_no")
    history = HistorySettings(compact_every=compact_every)
    query = start_features(
        source.stream, output_path, f"{folder}/checkpoint", measures, history
    )
    source.send([make_payment(f"day {n}", n * DAY) for n in range(20)], query)
    source.send([make_payment(f"day 60, {n}", 60 * DAY) for n in range(30)], query)
    source.send([make_payment("day 61", 61 * DAY)], query)
    source.send(
        [make_payment("late", 10 * MINUTE), make_payment("day 5", 5 * DAY)], query
    )
    output_df = spark.read.parquet(output_path)
    assert tuple(
        output_df.filter("transaction_id = 'late'").select(*measures).first()
    ) == (2, 20.0, 2)
    assert (
        collect_by_id(output_df, "payment_no")["day 61"] == 51
        and output_df.count() == 52
    )


def test_late_and_future_payments_are_enriched_without_updating_prior_output(
    spark, folder
):
    source = MicroBatchSource(spark, f"{folder}/input")
    output_path = f"{folder}/output"
    query = start_features(
        source.stream, output_path, f"{folder}/checkpoint", features("txn_count_1h")
    )
    source.send(
        [
            make_payment(txn_id, n * MINUTE)
            for txn_id, n in (("a", 0), ("b", 10), ("c", 20))
        ],
        query,
    )
    source.send([make_payment("future", 90 * DAY)], query)
    source.send(
        [make_payment("late", 15 * MINUTE), make_payment("b", 10 * MINUTE)], query
    )
    counts = collect_by_id(spark.read.parquet(output_path), "txn_count_1h")
    assert counts == {"a": 1, "b": 2, "c": 3, "future": 1, "late": 3}


@pytest.mark.parametrize(
    "compact_every", [8, 2], ids=["as they came", "while compacting"]
)
def test_failed_batch_is_retried_without_data_loss_or_duplicates(
    spark, folder, compact_every
):
    source = MicroBatchSource(spark, f"{folder}/input")
    output_path = f"{folder}/output"

    def write_batch(batch_df, load_id):
        append_load(batch_df, output_path, load_id)

    def fail_before_write(batch_df, load_id):
        raise RuntimeError("executor lost")

    start_query = partial(
        start_enriching,
        source.stream,
        features("payment_no"),
        checkpoint=f"{folder}/checkpoint",
        history=HistorySettings(compact_every=compact_every),
    )
    query = start_query(write_batch)
    for _ in range(2):
        source.send([make_payment("a")], query)
    query.stop()
    source.send([make_payment("a"), make_payment("b", HOUR)])
    for failing_writer in (fail_before_write, fail_after_first_call(write_batch)):
        with pytest.raises(StreamingQueryException, match="executor lost"):
            start_query(failing_writer).processAllAvailable()
    query = start_query(write_batch)
    source.send([make_payment("b", HOUR), make_payment("c", 2 * HOUR)], query)
    query.stop()
    loads = AtomicDirectory(spark, output_path).names()
    start_query(write_batch).processAllAvailable()
    assert AtomicDirectory(spark, output_path).names() == loads
    assert collect_by_id(spark.read.parquet(output_path), "payment_no") == {
        "a": 1,
        "b": 2,
        "c": 3,
    }


def test_rejects_checkpoint_with_incompatible_layout(spark, folder):
    stream = MicroBatchSource(spark, f"{folder}/input").stream
    start_query = partial(
        start_features, stream, f"{folder}/output", f"{folder}/checkpoint"
    )
    start_query().stop()
    incompatible_options = [
        {"history": HistorySettings(fold_days=7)},
        {"measures": features("payment_no")},
    ]
    for options in incompatible_options:
        with pytest.raises(ValueError, match="This checkpoint"):
            start_query(**options)


def test_duplicate_deliveries_are_all_scored_but_counted_once(
    spark, folder, small_slices
):
    source = MicroBatchSource(spark, f"{folder}/input", MESSAGE_SCHEMA)
    topic = TextTopic(f"{folder}/output")
    store = feature_store(spark, f"{folder}/store")
    rows = [
        make_payment("a"),
        *[make_payment("b", MINUTE, "40")] * 60,
        make_payment("c", MINUTE, "60"),
    ]
    source.send(
        make_payment_messages(rows),
        *start_scoring(source.stream, topic, store, folder, f"{folder}/state"),
    )
    records = from_messages(topic.read(spark), SCORE_SCHEMA).collect()
    assert Counter((row.transaction_id, *row.features[:4]) for row in records) == {
        ("a", 1, 20, 0, -1): 1,
        ("b", 3, 40, 0, 60): 60,
        ("c", 3, 40, 0, 0): 1,
    }


ARRIVAL_SCHEMA = ARCHIVED_PAYMENT_SCHEMA[:].add("topic_partition", "integer")


class AlertingJobHarness:
    """Runs a velocity alert job with a threshold of one payment per hour and reads its output."""

    def __init__(self, spark, folder, **settings):
        self.spark, self.folder = spark, folder
        self.feed = MicroBatchSource(spark, f"{folder}/input", ARRIVAL_SCHEMA)
        self.settings = AlertSettings(threshold=1, **settings)
        self.start()

    def start(self):
        def write_alerts(alerts_df, load_id):
            append_load(alerts_df, f"{self.folder}/output", load_id)

        late_path = f"{self.folder}/late"
        checkpoint_path = f"{self.folder}/checkpoint"
        self.job = VelocityAlerts(
            self.spark, write_alerts, late_path, checkpoint_path, self.settings
        )
        self.query = self.job.start(self.feed.stream)

    def send(self, *rows):
        self.feed.send([{"topic_partition": 0, **row} for row in rows], self.query)

    def alerts(self):
        rows = collect_rows(
            read_loads(self.spark, f"{self.folder}/output", ALERT_SCHEMA)
        )
        hours = [(row["window_start"] - START) // HOUR for row in rows]
        return sorted(
            (row["user_id"], hour, row["txn_count"]) for row, hour in zip(rows, hours)
        )

    def ignored(self):
        return collect_by_id(self.spark.read.parquet(f"{self.folder}/late"), "reason")


def burst(user_id, offset, partition=0):
    overrides = {"user_id": user_id, "topic_partition": partition}
    return [
        make_payment(f"{user_id} {offset} {n}", offset, **overrides) for n in range(2)
    ]


def test_closing_window_emits_alerts_and_evicts_state(spark, folder):
    harness = AlertingJobHarness(spark, folder, backlog=list)
    deadline = START + HOUR + 5 * SECOND
    harness.send(make_payment("a"), make_payment("future", 400 * DAY, sent_at=START))
    harness.send(make_payment("a"), make_payment("b", MINUTE, sent_at=deadline))
    assert harness.alerts() == []
    harness.query.stop()
    harness.start()
    late_payment = make_payment("too late", 3 * MINUTE, sent_at=deadline + MICROSECOND)
    harness.send(make_payment("c", 2 * MINUTE, sent_at=deadline), late_payment)
    assert harness.alerts() == [("ann", 0, 3)] and harness.ignored() == {
        "too late": "late"
    }
    for _ in range(COMPACTION_INTERVAL - 2):
        harness.send({"sent_at": deadline + SECOND})
    state_df = CompactedLog(spark, f"{folder}/checkpoint/open").read()
    assert (
        set(collect_by_id(state_df, "user_id")) == {"future"}
        and len(harness.alerts()) == 1
    )


def test_lagging_partition_holds_back_watermark(spark, folder, monkeypatch):
    clock = SimpleNamespace(time=lambda: 1000)
    monkeypatch.setattr(watermark, "time", clock)
    harness = AlertingJobHarness(spark, folder)
    harness.send(make_payment("ahead", 62 * MINUTE))
    harness.send(*burst("bob", 40 * MINUTE, partition=1))
    clock.time = lambda: 2000
    harness.send(make_payment("further", 63 * MINUTE, user_id="cy"))
    harness.send(*burst("bob", 50 * MINUTE, partition=1))
    assert harness.alerts() == []
    harness.send(
        make_payment("caught up", 61 * MINUTE, user_id="di", topic_partition=1)
    )
    assert harness.alerts() == [("bob", 0, 4)] and harness.ignored() == {}


@pytest.mark.parametrize("behind", [[], [1]], ids=["idle", "silent but behind"])
def test_watermark_skips_idle_partition_only_without_backlog(
    spark, folder, monkeypatch, behind
):
    clock = SimpleNamespace(time=lambda: 1000)
    monkeypatch.setattr(watermark, "time", clock)
    harness = AlertingJobHarness(spark, folder, backlog=lambda: behind)
    harness.send(*burst("bob", MINUTE, partition=1))
    harness.send({"sent_at": START + 2 * HOUR})
    assert harness.alerts() == []
    clock.time = lambda: 1060
    harness.send({"sent_at": START + 2 * HOUR})
    harness.send(make_payment("woken", 2 * MINUTE, topic_partition=1))
    expected = ([], {}) if behind else ([("bob", 0, 2)], {"woken": "closed"})
    assert (harness.alerts(), harness.ignored()) == expected


def test_bounded_run_flushes_open_windows_and_can_resume(spark, folder):
    harness = AlertingJobHarness(spark, folder, backlog=list)
    harness.send(*burst("ann", MINUTE), make_payment("first", user_id="bob"))
    harness.query.stop()
    for _ in range(2):
        harness.job.flush()
    assert harness.alerts() == [("ann", 0, 2)]
    harness.start()
    harness.send(
        *burst("ann", 2 * MINUTE), *burst("bob", 2 * MINUTE), *burst("ann", 5 * HOUR)
    )
    harness.query.stop()
    harness.job.flush()
    assert harness.alerts() == [("ann", 0, 2), ("ann", 5, 2), ("bob", 0, 3)]


def test_aligned_replays_keep_join_state_bounded(spark, folder):
    payments_df = make_df(spark, [make_payment(str(n), n * HOUR) for n in range(300)])
    scores_df = payments_df.filter("int(transaction_id) >= 200").selectExpr(
        "transaction_id", "event_time AS scored_at"
    )
    boundaries = compute_batch_boundaries(payments_df, unix_micros("event_time"), 10)

    def start_query(*streams):
        matched_df = match_scores_with_payments(*streams, disorder=SECOND)
        return start_parquet_sink(
            matched_df, f"{folder}/output", f"{folder}/checkpoint"
        )

    (query,) = run_replay(
        start_query,
        Replay(
            scores_df, f"{folder}/scores", unix_micros("scored_at"), cuts=boundaries
        ),
        Replay(
            payments_df,
            f"{folder}/payments",
            unix_micros("event_time"),
            cuts=boundaries,
        ),
    )
    assert spark.read.parquet(f"{folder}/output").count() == 100
    state_sizes = [
        state.numRowsTotal
        for batch in query.recentProgress
        for state in batch.stateOperators
    ]
    assert len(state_sizes) >= 20 and max(state_sizes) <= 70


def test_stream_join_buffers_both_sides_and_evicts_expired_state(spark, folder):
    score_schema = SCORE_SCHEMA[:1].add(SCORE_SCHEMA["scored_at"])
    scores = MicroBatchSource(spark, f"{folder}/s", score_schema)
    payments = MicroBatchSource(spark, f"{folder}/p")
    matched_df = match_scores_with_payments(
        scores.stream, payments.stream, disorder=HOUR, hot_ids=["b"]
    )
    query = start_parquet_sink(matched_df, f"{folder}/output", f"{folder}/checkpoint")

    def make_score(transaction_id, offset):
        return {"transaction_id": transaction_id, "scored_at": START + offset}

    scores.send([make_score("a", SECOND), make_score("a", HOUR + MICROSECOND)], query)
    payments.send([make_payment("a"), make_payment("a"), make_payment("b")], query)
    scores.send(
        [
            make_score("b", -15 * MINUTE),
            make_score("b", HOUR),
            make_score("far", 9 * DAY),
        ],
        query,
    )
    payments.send([make_payment("other", 9 * DAY)], query)
    actual = collect_rows(
        spark.read.parquet(f"{folder}/output").select(*score_schema.names)
    )
    assert_same_rows(
        actual,
        [make_score("a", SECOND), make_score("b", -15 * MINUTE), make_score("b", HOUR)],
    )
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


def make_payment_messages(rows, first_id=0):
    return [
        make_message(first_id + n, payload(row), row["sent_at"])
        for n, row in enumerate(rows)
    ]


HIGH_RISK_FIELDS = {"amount": "300", "is_first_device_txn": True, "account_age_days": 1}


def test_scoring_job_writes_all_outputs_exactly_once_after_failure(
    spark, folder, monkeypatch
):
    source = MicroBatchSource(spark, f"{folder}/input", MESSAGE_SCHEMA)
    topic = TextTopic(f"{folder}/output")
    store = feature_store(spark, f"{folder}/store")
    monkeypatch.setattr(store, "upsert", fail_after_first_call(store.upsert))
    settings = ScoringSettings(
        alerts=AlertSettings(threshold=2, idle_after=timedelta(0))
    )
    start_queries = partial(
        start_scoring, source.stream, topic, store, folder, f"{folder}/state", settings
    )
    first_batch = [
        make_payment("a", merchant_id="m"),
        make_payment("b", MINUTE, **HIGH_RISK_FIELDS),
    ]
    second_batch = [make_payment("c", 2 * DAY, recipient_country="SG")]

    score_query, alert_query = start_queries()
    with pytest.raises(StreamingQueryException, match="executor lost"):
        source.send(
            [
                *make_payment_messages([*first_batch, first_batch[1]]),
                make_message(9, "{bad"),
            ],
            alert_query,
            score_query,
        )
    alert_query.stop()
    source.send(make_payment_messages(second_batch, 10), *start_queries())

    records_df = from_messages(topic.read(spark), SCORE_SCHEMA)
    assert sorted(
        (row.transaction_id, row.rules_triggered) for row in records_df.collect()
    ) == [
        ("a", []),
        ("b", ["NEW_DEVICE_HIGH_VALUE", "NEW_ACCOUNT_HIGH_VALUE"]),
        ("b", ["NEW_DEVICE_HIGH_VALUE", "NEW_ACCOUNT_HIGH_VALUE"]),
        ("b", ["VELOCITY"]),
        ("c", ["CROSS_BORDER"]),
    ]
    expected = with_history(
        make_df(spark, first_batch + second_batch), ONLINE_FEATURES
    ).sort("transaction_id")
    expected = expected.select("transaction_id", *ONLINE_FEATURES)
    expected = collect_rows(expected.fillna(-1, ["time_since_last_txn_sec"]))
    features_df = (
        records_df.filter("fraud_score != 0.4")
        .select("transaction_id", "features.*")
        .distinct()
    )
    assert_same_rows(collect_rows(features_df), expected)
    assert_same_rows(
        collect_rows(store.read().drop("user_id", "event_time")), expected[-1:]
    )
    for side_output, expected_count in {
        "trace": 4,
        "high_risk": 2,
        "unusable": 1,
    }.items():
        assert spark.read.parquet(f"{folder}/{side_output}").count() == expected_count


def test_warm_start_reads_archive_only_once(spark, folder):
    source = MicroBatchSource(spark, f"{folder}/input", MESSAGE_SCHEMA)
    output_path = f"{folder}/output"
    batches = [
        [make_payment("old", DAY), make_payment("a", MINUTE)],
        [make_payment("a"), make_payment("b", MINUTE)],
    ]
    for index, archived_id in enumerate(["old", "ignored"]):
        archive_df = make_df(spark, [make_payment(archived_id)] * 2)
        query = start_warm_features(
            archive_df, source.stream, output_path, folder, f"{folder}/checkpoint"
        )
        source.send(
            [
                *make_payment_messages(batches[index], 10 * index),
                make_message(10 * index + 9, ""),
            ],
            query,
        )
        query.stop()
    assert collect_by_id(spark.read.parquet(output_path), "txn_count_1h") == {
        "a": 2,
        "b": 3,
    }
    assert spark.read.parquet(f"{folder}/unusable").count() == 2


def test_features_on_arrival_match_brute_force_in_any_order(spark, either_path):
    rng = random.Random(5)
    rows = [
        make_payment(
            str(index),
            rng.choice([0, 6, 29, 31]) * DAY + rng.randrange(100) * 30 * MINUTE,
            str(rng.randrange(99)),
            user_id=rng.choice("aaab"),
            merchant_id=rng.choice([None, *"lmnopqr"]),
            device_id=rng.choice([None, *"tuvwxyz"]),
            recipient_country=rng.choice([None, "SG"]),
        )
        for index in range(300)
    ]

    def brute_force_features(arrival_index):
        current = rows[arrival_index]
        history = [
            (current["event_time"] - row["event_time"], row)
            for row in rows[: arrival_index + 1]
        ]
        history = [
            x
            for x in history
            if x[0] >= timedelta(0) and x[1]["user_id"] == current["user_id"]
        ]
        rows_1h, rows_24h, rows_7d, rows_30d = (
            [row for age, row in history if age < lookback]
            for lookback in (HOUR, DAY, 7 * DAY, 30 * DAY)
        )
        device_ages = [
            age // DAY
            for age, row in history
            if row["device_id"] == current["device_id"]
        ]
        return (
            len(rows_1h),
            float(sum(row["amount"] for row in rows_7d)) / len(rows_7d),
            len({row["merchant_id"] for row in rows_24h} - {None}),
            min((age // SECOND for age, _ in history[:-1]), default=None),
            current["device_id"] and max(device_ages),
            sum(row["recipient_country"] == "SG" for row in rows_30d) / len(rows_30d),
        )

    columns = history_columns(ONLINE_FEATURES)
    history_df, batch_df = (
        select_payment_columns(make_df(spark, subset), columns).withColumn(
            WEIGHT_COLUMN, lit(1)
        )
        for subset in (rows[:60], rows[60:])
    )
    actual = features_on_arrival(batch_df, history_df, "int(transaction_id)").collect()
    assert {int(row[0]): row[3:] for row in actual} == {
        n: brute_force_features(n) for n in range(60, 300)
    }


def test_counters_report_per_batch_and_accumulate_across_restarts(spark, folder):
    source = MicroBatchSource(spark, f"{folder}/input", MESSAGE_SCHEMA)
    output_path = f"{folder}/output"
    for payloads, expected_counts in (
        (["{}", None], (2, 1, 1, 1)),
        ([payload(make_payment("a"))], (1, 1, 0, 0)),
    ):
        query = monitoring.start_ingest_counters(
            source.stream, output_path, f"{folder}/checkpoint"
        )
        source.send([make_message(0, text) for text in payloads], query)
        query.stop()
        (progress,) = [batch for batch in query.recentProgress if batch.numInputRows]
        assert (
            tuple(progress.observedMetrics[monitoring.BATCH_METRICS_NAME])
            == expected_counts
        )
    assert monitoring.read_ingest_counters(spark, output_path).first()[2:] == (
        3,
        2,
        1,
        1,
    )


def test_counts_on_arrival_match_brute_force_in_any_order(spark):
    rng = random.Random(7)
    rows = [
        make_payment(
            str(index),
            rng.randrange(200) * 15 * MINUTE,
            user_id=rng.choice("aaab"),
            sent_at=START + rng.randrange(90) * HOUR,
        )
        for index in range(300)
    ]

    def brute_force_counts(current):
        arrived_rows = [row for row in rows if row["sent_at"] <= current["sent_at"]]
        user_rows = [
            row for row in arrived_rows if row["user_id"] == current["user_id"]
        ]
        ages = [current["event_time"] - row["event_time"] for row in user_rows]
        counts = [
            sum(timedelta(0) <= age < lookback for age in ages)
            for lookback in (HOUR, DAY)
        ]
        return (
            current["transaction_id"],
            current["user_id"],
            *counts,
            min(ages) < timedelta(0),
        )

    actual = compute_counts_as_of_arrival(
        make_df(spark, rows[:200]), make_df(spark, rows[200:])
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(map(brute_force_counts, rows[:200]))
