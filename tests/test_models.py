"""Evaluate fitted models on held-out payments or against independent reference implementations."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from payrisk.functions.clock import DAY
from payrisk.models import classifier, outliers, segments
from payrisk.operators.rules import base_rules
from payrisk.operators.scoring import score_archive
from payrisk.plans.models import queries
from payrisk.schemas import FRAUD_LABEL_SCHEMA
from payrisk.sources.tables import read_table
from tests.compare import collect_rows
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.rows import collect_by_id, make_df, make_payment


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["sample", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_labeled_fraud_ids(spark, data_dir):
    return {
        row["transaction_id"]
        for row in collect_rows(read_table(spark, data_dir, "fraud_labels"))
    }


def compute_auc(scores, is_fraud):
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_trained_model_ranks_and_predicts_held_out_fraud(spark, sample):
    held_out = queries.train_fraud_model(spark, sample).toPandas()
    assert held_out.transaction_id.is_unique and held_out.model_version.nunique() == 1
    assert compute_auc(held_out.fraud_probability, held_out.is_fraud) > 0.8
    assert 0.5 < held_out.fraud_probability.mean() / held_out.is_fraud.mean() < 2


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    modified_tables = generate_edge_case_tables()
    modified_tables["fraud_labels"] += [
        {
            "transaction_id": row["transaction_id"],
            "incident_id": 0,
            "scenario": "small_large",
        }
        for row in modified_tables["payments"]
        if row["event_time"] >= queries.TRAINING_END
    ]
    baseline_scores, modified_scores = (
        collect_by_id(queries.train_fraud_model(spark, data_dir), "fraud_probability")
        for data_dir in (odd_dir, write_tables(tmp_path, modified_tables))
    )
    assert baseline_scores == modified_scores


def test_stream_model_ranks_held_out_fraud(spark, sample):
    scored = queries.stream_model_scoring(spark, sample).toPandas()
    assert (
        compute_auc(
            scored.fraud_probability,
            scored.transaction_id.isin(read_labeled_fraud_ids(spark, sample)),
        )
        > 0.7
    )


def test_stream_model_scores_edge_case_features_consistently(spark, odd_dir):
    scored = collect_by_id(
        queries.stream_model_scoring(spark, odd_dir), "fraud_probability", "record_id"
    )
    scores_by_features = defaultdict(set)
    for row in collect_rows(read_table(spark, odd_dir, "score_records")):
        if row["rules_triggered"] != ["VELOCITY"]:
            scores_by_features[repr(row["features"])].add(scored.pop(row["record_id"]))
    assert not scored
    assert all(0 <= probability <= 1 for (probability,) in scores_by_features.values())


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0), ([False, False], 0), ([True], 1)]
)
def test_single_class_model_predicts_base_rate(spark, folder, labels, share):
    training_df = spark.createDataFrame(
        [(1, label) for label in labels], "x int, is_fraud boolean"
    )
    classifier.save_model(classifier.fit_classifier(training_df, ["x"]), folder, "flat")
    model = classifier.load_model(folder, "flat")
    scored = classifier.score_with_model(spark.range(1).toDF("x"), model, "flat")
    assert tuple(scored.first()) == (0, share, "flat")


def test_rule_weights_match_l2_logistic_regression(spark, tables):
    rules_by_txn = collect_by_id(
        score_archive(read_table(spark, tables, "payments")), "rules_triggered"
    )
    rule_names = [rule.name for rule in base_rules()]
    fraud_ids = read_labeled_fraud_ids(spark, tables)
    features = np.array(
        [
            [1, *(name in triggered for name in rule_names)]
            for triggered in rules_by_txn.values()
        ],
        float,
    )
    labels = np.array([transaction_id in fraud_ids for transaction_id in rules_by_txn])
    weights = np.zeros(4)
    ridge = np.diag([0, 0.001, 0.001, 0.001])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)

    learned = queries.learn_rule_weights(spark, tables).toPandas()
    assert list(learned.term) == ["INTERCEPT", *rule_names]
    assert list(learned.fired_count) == list(features.sum(axis=0))
    assert list(learned.odds_ratio) == pytest.approx(np.exp(weights), rel=1e-3)


def test_rule_weights_require_both_classes(spark):
    payments = make_df(spark, [make_payment("a")])
    labels = make_df(spark, [], FRAUD_LABEL_SCHEMA)
    learned = classifier.learn_rule_weights(payments, labels, base_rules())
    assert [row[1:] for row in learned.collect()] == [
        (None, 1),
        (None, 0),
        (None, 0),
        (None, 0),
    ]


def test_constant_rules_get_zero_weight(spark):
    payments = make_df(
        spark, [make_payment(txn_id, recipient_country="SG") for txn_id in "abcd"]
    )
    labels = make_df(spark, [{"transaction_id": "a"}], FRAUD_LABEL_SCHEMA)
    learned = classifier.learn_rule_weights(payments, labels, base_rules())
    assert list(learned.toPandas().odds_ratio) == pytest.approx(
        [1 / 3, 1, 1, 1], rel=1e-3
    )


def test_calibration_matches_isotonic_min_max_formula(spark, tables):
    calibrated = (
        queries.calibrate_scores(spark, tables).toPandas().sort_values("fraud_score")
    )
    audit_df = read_table(spark, tables, "scored_transactions")
    assert calibrated.payment_count.sum() == audit_df.count()
    for _, group in calibrated.groupby("model_version", dropna=False):
        cum_fraud, cum_payments = (
            np.r_[0, group[column].cumsum()]
            for column in ("fraud_count", "payment_count")
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            rates = (cum_fraud[1:] - cum_fraud[:-1, None]) / (
                cum_payments[1:] - cum_payments[:-1, None]
            )
        expected = [rates[: i + 1, i:].min(axis=1).max() for i in range(len(group))]
        assert list(group.calibrated_probability) == pytest.approx(expected)


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, tables):
    user_features = segments.compute_segment_features(
        read_table(spark, tables, "payments")
    ).toPandas()
    assigned = pd.merge(
        user_features, queries.user_behaviour_segments(spark, tables).toPandas()
    )
    assert len(assigned) == len(user_features) and set(assigned.segment) <= set(
        range(6)
    )
    points = assigned[list(segments.SEGMENT_FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(assigned.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), centroids.index.get_indexer(assigned.segment)
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.55 * (points**2).sum().sum()


def test_identical_users_share_a_segment(spark):
    payments = make_df(spark, [make_payment(user, user_id=user) for user in "abc"])
    assert (
        len(
            set(
                collect_by_id(
                    segments.user_segments(payments), "segment", "user_id"
                ).values()
            )
        )
        == 1
    )


def test_outlier_scores_detect_fraud_without_labels(spark, sample):
    scored = queries.unsupervised_outlier_scores(spark, sample).toPandas()
    assert scored.transaction_id.is_unique and np.isfinite(scored.outlier_score).all()
    assert (
        compute_auc(
            scored.outlier_score,
            scored.transaction_id.isin(read_labeled_fraud_ids(spark, sample)),
        )
        > 0.8
    )


def test_anomalous_payment_has_highest_outlier_score(spark):
    inliers = [
        make_payment(f"{u}-{d}", d * DAY, user_id=str(u))
        for u in range(30)
        for d in range(4)
    ]
    rows = [*inliers, make_payment("strange", 3 * DAY, "9000", user_id="0")]
    top = (
        outliers.outlier_scores(make_df(spark, rows))
        .sort("outlier_score", ascending=False)
        .first()
    )
    assert top.transaction_id == "strange"
