"""Cluster users by behaviour, so that limits can be set per segment."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    ln,
    stddev_pop,
)

from payrisk.functions.numbers import log1p_sql
from payrisk.functions.records import is_cross_border
from payrisk.operators.features import distinct_payments
from payrisk.session import cut_lineage

SEGMENT_FEATURES = (
    "activity",
    "typical_amount",
    "transfer_share",
    "cross_border_share",
)

# A standard deviation this small is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def compute_segment_features(payments: DataFrame) -> DataFrame:
    """Return one row per user, with `payment_count` and the four `SEGMENT_FEATURES`."""
    deduplicated = distinct_payments(
        payments,
        "user_id",
        "amount_usd",
        isnotnull("recipient_id").cast("int").alias("is_transfer"),
        is_cross_border().cast("int").alias("crosses"),
    )
    return deduplicated.groupBy("user_id").agg(
        count("*").alias("payment_count"),
        ln(count("*")).alias("activity"),
        avg(expr(log1p_sql("amount_usd"))).alias("typical_amount"),
        avg("is_transfer").alias("transfer_share"),
        avg("crosses").alias("cross_border_share"),
    )


def user_segments(
    payments: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each user a `segment` by running k-means on the standardised features."""
    user_features = cut_lineage(compute_segment_features(payments))
    user_count, means, stddevs = user_features.agg(
        count("*"),
        array(*map(avg, SEGMENT_FEATURES)),
        array(*map(stddev_pop, SEGMENT_FEATURES)),
    ).first()
    if user_count < 2:
        return user_features.select("user_id", "payment_count", lit(0).alias("segment"))
    standardised = user_features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev > _SPREAD_EPSILON else lit(0.0)
            for name, mean, stddev in zip(SEGMENT_FEATURES, means, stddevs)
        }
    )
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features"),
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=40,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ),
    ]
    clustered = Pipeline(stages=stages).fit(standardised).transform(standardised)
    return clustered.select("user_id", "payment_count", "segment")
