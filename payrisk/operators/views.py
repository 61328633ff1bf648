"""Register the two dashboard reports as temporary SQL views."""

from datetime import datetime

from pyspark.sql import DataFrame

from payrisk.operators.reports import hourly_fraud_summary
from payrisk.operators.rule_reports import rule_effectiveness


def register_hourly_fraud_summary(
    audit: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Create the view `hourly_fraud_summary`. Without `as_of`, each query sees its own now."""
    return _register_view(hourly_fraud_summary(audit, as_of), "hourly_fraud_summary")


def register_rule_effectiveness(
    triggers: DataFrame, audit: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Register the `rule_effectiveness` view. `as_of` defaults to the time of each query."""
    return _register_view(
        rule_effectiveness(triggers, audit, as_of), "rule_effectiveness"
    )


def _register_view(report: DataFrame, name: str) -> DataFrame:
    report.createOrReplaceTempView(name)
    return report.sparkSession.table(name)
