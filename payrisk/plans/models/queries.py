"""Fraud models, score calibration, user segments and outliers."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payrisk.functions.clock import instant, utc
from payrisk.functions.records import is_alert
from payrisk.models import behaviour, calibration, classifier, outliers, segments
from payrisk.models.classifier import STORED_FEATURE_INPUTS
from payrisk.operators.accounts import with_fraud_label
from payrisk.operators.rules import base_rules
from payrisk.session import cut_lineage, work_folder
from payrisk.sources.tables import read_table, read_tables, stream_table
from payrisk.streaming.sinks import AVAILABLE_NOW_TRIGGER, start_parquet_sink

TRAINING_END = utc("2025-04-01")

# Intercept and per-feature weights of a pretrained logistic regression model.
GIVEN_INTERCEPT = -4
GIVEN_WEIGHTS = {
    "txn_count_1h": 1.2,
    "txn_amount_avg_7d": 0.2,
    "unique_merchants_24h": 0.1,
    "time_since_last_txn_sec": -0.1,
    "device_age_days": -0.3,
    "cross_border_ratio_30d": 0.8,
}

_PREDICTION_COLUMNS = ("fraud_probability", "model_version")


def score_with_given_model(
    spark: SparkSession,
    data_dir: str,
    model: Transformer | None = None,
    version: str = "given-1",
) -> DataFrame:
    """Apply a pretrained model to the features in the audit trail."""
    weights = {
        STORED_FEATURE_INPUTS[name]: weight for name, weight in GIVEN_WEIGHTS.items()
    }
    model = model or classifier.logistic_model(GIVEN_INTERCEPT, weights)
    audit = read_table(spark, data_dir, "scored_transactions")
    return classifier.score_with_model(audit, model, version).select(
        "transaction_id", *_PREDICTION_COLUMNS
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on the archive's first month and score the rest with the saved model."""
    payments, labels = read_tables(spark, data_dir, "payments", "fraud_labels")
    registry_dir = work_folder(spark, "models")
    version = f"behaviour-{TRAINING_END:%Y%m%d}"
    examples = cut_lineage(
        with_fraud_label(behaviour.with_behaviour_features(payments), labels)
    )
    is_train = col("event_time") < instant(TRAINING_END)
    model = classifier.fit_classifier(
        examples.filter(is_train), list(behaviour.BEHAVIOUR_FEATURES.values())
    )
    classifier.save_model(model, registry_dir, version)

    loaded_model = classifier.load_model(registry_dir, version)
    scored = classifier.score_with_model(
        examples.filter(~is_train), loaded_model, version
    )
    return scored.select("transaction_id", "is_fraud", *_PREDICTION_COLUMNS)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on audited features and apply the saved model to the score stream."""
    audit, labels = read_tables(spark, data_dir, "scored_transactions", "fraud_labels")
    work_dir = work_folder(spark, "model-stream")
    version = f"features-{TRAINING_END:%Y%m%d}"
    training_set = with_fraud_label(
        audit.filter(col("transaction_time") < instant(TRAINING_END)), labels
    )
    model = classifier.fit_classifier(
        training_set, list(STORED_FEATURE_INPUTS.values())
    )
    classifier.save_model(model, f"{work_dir}/models", version)

    loaded_model = classifier.load_model(f"{work_dir}/models", version)
    records = stream_table(spark, data_dir, "score_records").filter(~is_alert())
    served_features = records.select("record_id", "transaction_id", "features.*")
    scored = classifier.score_with_model(served_features, loaded_model, version).select(
        "record_id", "transaction_id", *_PREDICTION_COLUMNS
    )
    output_dir = f"{work_dir}/scores"
    start_parquet_sink(
        scored, output_dir, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return spark.read.schema(scored.schema).parquet(output_dir)


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three weighted rules to fraud labels and return an odds ratio for each."""
    payments, labels = read_tables(spark, data_dir, "payments", "fraud_labels")
    return classifier.learn_rule_weights(payments, labels, base_rules(), keep=())


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate stored scores to fraud probabilities for each model version."""
    audit, labels = read_tables(spark, data_dir, "scored_transactions", "fraud_labels")
    return calibration.calibrate_scores(audit, labels)


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by payment frequency, amount and destination."""
    return segments.user_segments(read_table(spark, data_dir, "payments"))


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's unsupervised outlier score and its top contributing factor."""
    return outliers.outlier_scores(read_table(spark, data_dir, "payments"))
