"""Schema, constraint, key and delivery checks."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import accounts, evaluation
from payrisk.sources.tables import read_table, read_tables


def rail_profile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payment against its rail profile and report deviations."""
    return accounts.rail_profile_check(
        *read_tables(spark, data_dir, "payments", "rail_profiles")
    )


def scoring_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of orphaned scores and of payments with zero, one or multiple scores."""
    payments, records = read_tables(spark, data_dir, "payments", "score_records")
    return evaluation.scoring_completeness(payments, records)
