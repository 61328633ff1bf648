"""Stream-stream join of scores and payments."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from payrisk.functions.clock import DAY, HOUR, MINUTE, format_interval

PAYMENT_ATTRIBUTES = (
    "user_id",
    "amount",
    "currency",
    "payment_rail",
    "country_code",
    "event_time",
)


def match_scores_with_payments(
    scores: DataFrame,
    payments: DataFrame,
    early: timedelta = 15 * MINUTE,
    late: timedelta = HOUR,
    disorder: timedelta = 4 * DAY,
    hot_ids: Sequence[str] = (),
    lanes: int = 64,
) -> DataFrame:
    """Join each score to its payment's attributes, regardless of which arrives first.

    A score matches if `scored_at` is between `early` before and `late` after the payment's
    `event_time`. `disorder` is the watermark delay for both streams, and buffered rows are evicted
    from state once no match can arrive. Payments are deduplicated before the join.

    Rows for `hot_ids`, such as a test payment that is resent or rescored all day, are salted
    across `lanes` keys. Both settings must stay the same for the life of a checkpoint.
    """
    watermark_delay = format_interval(disorder)
    num_salts = when(col("transaction_id").isin(list(hot_ids)), lanes).otherwise(1)
    dedup_keys = ["transaction_id", "event_time"]
    payments_df = payments.select("transaction_id", *PAYMENT_ATTRIBUTES).withWatermark(
        "event_time", watermark_delay
    )
    if hot_ids:
        # Duplicates differ only in their input partition, so salt by partition id.
        salted_payments = payments_df.withColumn(
            "paid_lane", pmod(spark_partition_id(), num_salts)
        )
        payments_df = salted_payments.dropDuplicates([*dedup_keys, "paid_lane"])
    payments_df = (
        payments_df.dropDuplicates(dedup_keys)
        .withColumn("paid_lane", explode(sequence(lit(0), num_salts - 1)))
        .withColumnRenamed("transaction_id", "paid_id")
    )
    salt = pmod(F.hash(*scores.columns), num_salts)
    scores_df = scores.withColumn("lane", salt).withWatermark(
        "scored_at", watermark_delay
    )
    join_condition = expr(
        "transaction_id = paid_id AND lane = paid_lane"
        f" AND scored_at >= event_time - INTERVAL {format_interval(early)}"
        f" AND scored_at <= event_time + INTERVAL {format_interval(late)}"
    )
    return scores_df.join(payments_df, join_condition).select(
        *scores.columns, *PAYMENT_ATTRIBUTES
    )
