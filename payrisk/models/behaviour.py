"""Build behavioural model features that compare each payment with its user's history."""

from pyspark.sql import DataFrame

from payrisk.functions.clock import DAY, MINUTE
from payrisk.functions.numbers import log1p_sql, non_negative_sql
from payrisk.functions.records import CROSS_BORDER_SQL
from payrisk.operators import features
from payrisk.operators.scoring import RULE_INPUT_COLUMNS

_HISTORY_MEASURES = {
    **features.features(
        "txn_count_1h", "txn_count_7d", "time_since_last_txn_sec", "device_age_days"
    ),
    "earlier": features.prior_spending(7 * DAY),
    "recent_countries": features.distinct_count(
        "country_code", 30 * MINUTE, with_start=True
    ),
}

_LONG_PAUSE_SECONDS = int((30 * DAY).total_seconds())

# SQL expression per feature. All are finite numbers, and none uses ids, labels or future payments.
BEHAVIOUR_FEATURES = {
    "amount": log1p_sql("amount_usd"),
    "amount_over_usual": log1p_sql(
        "coalesce(try_divide(double(amount_usd) * earlier.count, earlier.total), 1)"
    ),
    "hourly_payments": log1p_sql("txn_count_1h"),
    "hourly_over_usual": log1p_sql(
        "txn_count_1h / (1 + (txn_count_7d - txn_count_1h) / 167)"
    ),
    "pause": log1p_sql(f"coalesce(time_since_last_txn_sec, {_LONG_PAUSE_SECONDS})"),
    "device_age": log1p_sql("device_age_days"),
    "account_age": log1p_sql("account_age_days"),
    "new_device": "double(is_first_device_txn)",
    "recent_countries": non_negative_sql("greatest(recent_countries, 1)"),
    "cross_border": f"double({CROSS_BORDER_SQL})",
}


def with_behaviour_features(payments: DataFrame) -> DataFrame:
    """Return one row per distinct payment, with the input columns for `BEHAVIOUR_FEATURES`."""
    return features.with_history(payments, _HISTORY_MEASURES, keep=RULE_INPUT_COLUMNS)
