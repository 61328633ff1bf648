"""Physical plan checks for scalability: scans, shuffles and Python execution."""

import re

import pytest
from payrisk.operators import messages, scoring
from payrisk.operators.features import FEATURES, with_history
from payrisk.plans.catalog import get_all_queries
from payrisk.schemas import AUDIT_TABLE, SNAPSHOT_TABLE
from payrisk.sources.stores import open_latest_table
from payrisk.sources.tables import read_table
from tests.rows import make_df


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_all_features_share_one_shuffle_by_user(spark, odd_dir, plan):
    plan_text = plan(
        with_history(read_table(spark, odd_dir, "payments"), FEATURES, keep=())
    )
    assert plan_text.count("Exchange") == 2
    assert plan_text.count("Exchange hashpartitioning(user_id") == 1
    assert "Python" not in plan_text


def test_features_avoid_sliding_window_frames(spark, odd_dir, plan, either_path):
    plan_text = plan(
        with_history(read_table(spark, odd_dir, "payments"), FEATURES, keep=())
    )
    frame_starts = set(re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan_text))
    assert frame_starts == {"unboundedpreceding$()", "-1", "1"}
    assert "NestedLoop" not in plan_text and "Cartesian" not in plan_text


def test_trailing_counts_prune_scan_to_three_columns(spark, odd_dir, plan):
    plan_text = plan(get_all_queries()["trailing_txn_counts"](spark, odd_dir))
    assert (
        "struct<transaction_id:string,user_id:string,event_time:timestamp>" in plan_text
    )


def test_weighted_rules_require_no_shuffle(spark, odd_dir, plan):
    scored = scoring.score_transactions(read_table(spark, odd_dir, "payments"))
    assert "Exchange" not in plan(scored)


def test_payload_is_parsed_once(spark, odd_dir, plan):
    parsed = messages.parse_payments(read_table(spark, odd_dir, "payment_messages"))
    assert plan(messages.split_unusable(parsed)[0]).count("from_json") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(get_all_queries()["newest_scores_per_user"](spark, odd_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_hot_keys_require_one_extra_archive_scan(spark, odd_dir, plan, small_slices):
    plan_text = plan(
        with_history(read_table(spark, odd_dir, "payments"), FEATURES, keep=())
    )
    assert plan_text.count("FileScan") == 1 and "Scan ExistingRDD" in plan_text


def test_lookup_pushes_down_key_bucket_filter(spark, folder, plan):
    table = open_latest_table(spark, folder, ["id"], ["n"], compact_every=2)
    for version in range(3):
        table.upsert(spark.range(100).selectExpr("id", f"{version} AS n"))
    result_df = table.read(spark.range(7, 9))
    assert re.search(
        r"PushedFilters: \[In\(key_bucket, \[-1,\d+,\d+\]", plan(result_df)
    )
    assert sorted(map(tuple, result_df.collect())) == [(7, 2), (8, 2)]
