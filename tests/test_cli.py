"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import pytest

from payrisk.cli import main
from payrisk.sources.feature_store import feature_store
from tests.rows import collect_by_id, make_messages_df, payload, make_payment


@pytest.fixture
def run(spark, data_root, folder):
    def run_command(template):
        main(template.format(data=f"{data_root}/sf0.001", out=folder).split())

    return run_command


@pytest.fixture
def payments(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/payments.parquet").distinct()


def test_published_archive_feeds_all_topic_jobs(spark, folder, run, payments):
    run("publish --payments {data}/payments.parquet --output-topic text:{out}/topic")
    topic_args = "--input text:{out}/topic --side-outputs {out}/side"
    run(f"ingest-topic {topic_args} --output {{out}}/typed")
    run(f"merge-archive {topic_args} --archive {{out}}/archive")
    stream_args = (
        f"{topic_args} --until-caught-up --rules all --checkpoint {{out}}/checkpoint"
    )
    run(
        f"score-stream {stream_args}1 --output-topic {{out}}/scores --feature-store {{out}}/store"
    )
    run(
        f"audit-stream {stream_args}2 --audit {{out}}/audit --triggers {{out}}/triggers"
    )
    table_args = "--audit {{out}}/audit{0} --triggers {{out}}/log{0} --side-outputs {{out}}/side{0}"
    run(
        f"load-audit {table_args.format(3)} --scores {{out}}/scores --payments {{out}}/archive"
    )
    score_args = "--score-topic {out}/scores --trace {out}/side/trace --until-caught-up"
    run(
        f"load-audit-stream {table_args.format(4)} {score_args} --checkpoint {{out}}/checkpoint4"
    )

    def count_rows(name):
        return spark.read.parquet(f"{folder}/{name}").count()

    assert (
        count_rows("typed")
        == count_rows("archive")
        == payments.count()
        <= count_rows("scores")
    )
    assert count_rows("audit") + count_rows("side/refused") == payments.count()
    assert count_rows("audit") == count_rows("audit3") == count_rows("audit4")
    assert count_rows("triggers") == count_rows("log3") == count_rows("log4")
    user_count = payments.select("user_id").distinct().count()
    assert feature_store(spark, f"{folder}/store").read().count() == user_count


def test_batch_loads(spark, folder, run, payments):
    archive_args = "--payments {data}/payments.parquet"
    run(
        f"rescore {archive_args} --output {{out}}/scores --model-version v7 --scored-at 2025-05-01"
    )
    scores_df = spark.read.parquet(f"{folder}/scores")
    assert scores_df.filter("model_version = 'v7'").count() == payments.count()

    load_args = f"{archive_args} --side-outputs {{out}}/side"
    table_args = "--audit {out}/audit --triggers {out}/triggers"
    run(f"load-audit {load_args} {table_args} --scores {{data}}/score_records.parquet")
    initial_count = spark.read.parquet(f"{folder}/audit").count()
    run(f"load-audit {load_args} {table_args} --scores {{out}}/scores")
    audit_df = spark.read.parquet(f"{folder}/audit")
    assert (
        audit_df.filter("model_version = 'v7'").count()
        == audit_df.count() - initial_count
        > 0
    )
    with pytest.raises(ValueError, match="neither score records nor messages"):
        run(f"load-audit {load_args} {table_args} --scores {{data}}/payments.parquet")
    run(
        f"load-triggers {table_args} --side-outputs {{out}}/side2 --scores {{out}}/scores"
    )
    run(
        f"load-snapshots {load_args} --snapshots {{out}}/snapshots --times 2025-04-01 2025-04-02"
    )
    run("query rule_effectiveness {data} --output {out}/report")
    for name in ("audit", "triggers", "snapshots", "report"):
        assert spark.read.parquet(f"{folder}/{name}").count() > 0


def test_bounded_run_publishes_alerts_from_final_hour(spark, folder, run):
    burst = [payload(make_payment(str(n))) for n in range(11)]
    make_messages_df(spark, burst).write.parquet(f"{folder}/in")
    stream_args = "--input {out}/in --side-outputs {out}/side --until-caught-up --checkpoint {out}/state"
    run(
        f"score-stream {stream_args}1 --output-topic {{out}}/scores --feature-store {{out}}/store"
    )
    assert (
        spark.read.parquet(f"{folder}/scores")
        .filter("payload LIKE '%VELOCITY%'")
        .count()
        == 1
    )
    run(
        f"enrich-stream {stream_args}2 --payments {{data}}/payments.parquet --output {{out}}/features"
    )
    counts = collect_by_id(spark.read.parquet(f"{folder}/features"), "txn_count_1h")
    assert counts == {str(n): n + 1 for n in range(11)}


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query nothing_like_it {data}")
