"""Dashboard reports over the audit trail: volume, risk, latency, recent entries and drift."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    get,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    ln,
    posexplode_outer,
    sort_array,
    when,
    zip_with,
)

from payrisk.functions.clock import (
    DAY,
    HOUR,
    instant,
    period_start,
    shift_timestamp,
    utc_date,
)
from payrisk.functions.money import ensure_amount_usd, money_sum
from payrisk.functions.records import fired_rules, is_declined, is_high_risk
from payrisk.scale.percentiles import exact_percentiles
from payrisk.scale.ranking import top_per_key
from payrisk.scale.sessions import sessionise_blocks
from payrisk.schemas import AUDIT_TABLE

HOURLY_GROUP_KEYS = ("hour_start", "payment_rail", "country_code")
LATENCY_COLUMN = "processing_latency_ms"


def filter_recent(
    df: DataFrame,
    time_column: str,
    lookback: timedelta,
    as_of: datetime | None = None,
    date_column: str | None = None,
) -> DataFrame:
    """Keep rows strictly after `as_of - lookback`, with no upper bound. `as_of` defaults to now.

    If `df` has the partition column `date_column`, older partitions are pruned.
    """
    cutoff = shift_timestamp(instant(as_of), -lookback)
    if date_column in df.columns:
        df = df.filter(col(date_column) >= utc_date(cutoff))
    return df.filter(col(time_column) > cutoff)


def mean_score() -> Column:
    """Return an aggregate for the mean `fraud_score`, summed exactly and divided as a double."""
    return F.sum("fraud_score").cast("double") / count("*")


def hourly_aggregates() -> dict[str, Column]:
    """Return the aggregates for the hourly metrics, additive across loads and micro-batches."""
    return {
        "total_transactions": count("*"),
        "high_risk_count": count_if(is_high_risk()),
        "declined_count": count_if(is_declined()),
        "score_sum": F.sum("fraud_score"),
        "latency_sum": F.sum(LATENCY_COLUMN),
        "latency_count": count(LATENCY_COLUMN),
    }


def hourly_metrics() -> list[Column | str]:
    """Return the reported counts and means, derived from the `hourly_aggregates` columns."""
    return [
        *HOURLY_GROUP_KEYS,
        "total_transactions",
        "high_risk_count",
        "declined_count",
        expr("double(score_sum) / total_transactions AS avg_fraud_score"),
        expr("try_divide(latency_sum, latency_count) AS avg_latency_ms"),
    ]


def with_hour_start(audit: DataFrame) -> DataFrame:
    """Add `hour_start`, the UTC hour of `transaction_time`, for grouping by `HOURLY_GROUP_KEYS`."""
    return audit.withColumn("hour_start", period_start("transaction_time"))


def build_hourly_summary(audit: DataFrame) -> DataFrame:
    """Aggregate volume, risk, declines, mean score and latency per hour, rail and country."""
    aggregated = exact_percentiles(
        with_hour_start(audit),
        HOURLY_GROUP_KEYS,
        LATENCY_COLUMN,
        {"p99_latency_ms": 0.99},
        hourly_aggregates(),
        split_groups=False,
    )
    return aggregated.select(*hourly_metrics(), "p99_latency_ms")


def hourly_fraud_summary(
    audit: DataFrame, as_of: datetime | None = None, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Build the dashboard's hourly summary over `lookback`, which defaults to seven days."""
    recent = filter_recent(
        audit, AUDIT_TABLE.time_column, lookback, as_of, AUDIT_TABLE.date_column
    )
    return build_hourly_summary(recent).withColumnRenamed("hour_start", "hour")


def build_latency_target_report(audit: DataFrame, target_ms: float = 200) -> DataFrame:
    """Compute exact latency percentiles per day and model version, flagging p99 under target."""
    return exact_percentiles(
        audit.withColumn("txn_date", utc_date("transaction_time")),
        ["txn_date", "model_version"],
        LATENCY_COLUMN,
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        {"total_transactions": count("*"), "measured": count(LATENCY_COLUMN)},
        split_groups=False,
    ).withColumn("meets_target", col("p99_ms") < target_ms)


def build_daily_risk_rollup(audit: DataFrame) -> DataFrame:
    """Roll up volume and declines by day, country and rail; `grain` labels each rollup level."""
    dimensions = ["txn_date", "country_code", "payment_rail"]
    grain = get(lit(["rail", "country", "day", "total"]), bit_count(grouping_id()))
    measures = {
        "total_transactions": count("*"),
        "users": count_distinct("user_id"),
        "total_usd": money_sum("amount_usd"),
        "declined_count": count_if(is_declined()),
        "declined_usd": money_sum(when(is_declined(), col("amount_usd"))),
    }
    return (
        ensure_amount_usd(audit)
        .withColumn("txn_date", utc_date("transaction_time"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("grain", *dimensions, *measures)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], time_column: str, limit: int
) -> DataFrame:
    """Return the latest `limit` rows per group (overall if no `keys`), ranked in `recency_rank`.

    Ties are broken by ascending `transaction_id`.
    """
    return top_per_key(
        df, keys, [desc(time_column), "transaction_id"], limit, "recency_rank"
    )


def get_latest_audit_entries(
    audit: DataFrame, triggers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the latest `limit` entries overall and per risk level, rail, country and rule."""
    dimensions = ["risk_level", "payment_rail", "country_code"]
    # Prefiltering is safe: a row in any list's top N is also in the top N at the finest grain.
    candidates = get_latest_records(
        audit, dimensions, "transaction_time", limit
    ).select(
        "transaction_id",
        col("transaction_time").alias("entry_time"),
        lit("all").alias("all"),
        *dimensions,
    )
    audit_entries = candidates.unpivot(
        ["transaction_id", "entry_time"], None, "list_kind", "list_value"
    )
    trigger_entries = triggers.filter(isnotnull("triggered_at")).selectExpr(
        "transaction_id",
        "triggered_at AS entry_time",
        "'rule_name' AS list_kind",
        "rule_name AS list_value",
    )
    entries = audit_entries.unionByName(trigger_entries)
    latest = get_latest_records(
        entries, ["list_kind", "list_value"], "entry_time", limit
    )
    return latest.select(
        "list_kind", "list_value", "recency_rank", "transaction_id", "entry_time"
    )


def build_review_cases(audit: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Sessionise each user's high-risk payments into cases; inactivity over `gap` ends a case."""
    # One row per payment and rule. Count each payment once, on its first rule or its null-rule row.
    entries = audit.filter(is_high_risk()).select(
        "user_id",
        "transaction_time",
        "fraud_score",
        posexplode_outer(fired_rules()).alias("rule_number", "rule"),
    )
    blocks = sessionise_blocks(
        entries,
        ["user_id"],
        "transaction_time",
        gap,
        expr("count_if(coalesce(rule_number, 0) = 0) AS payments"),
        F.max("fraud_score").alias("top_score"),
        collect_set("rule").alias("rules"),
    )
    return (
        blocks.select("*", posexplode_outer("rules").alias("rule_number", "rule"))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_time").alias("case_start"),
            F.max("last_time").alias("case_end"),
            expr(
                "sum(payments) FILTER (WHERE coalesce(rule_number, 0) = 0) AS payment_count"
            ),
            F.max("top_score").alias("max_fraud_score"),
            sort_array(collect_set("rule")).alias("rules"),
        )
        .drop("session")
    )


def compute_score_drift(
    audit: DataFrame, baseline_end: datetime, bins: int = 10
) -> DataFrame:
    """Compute the daily population stability index (PSI) of scores from `baseline_end` onwards.

    The baseline is every row before `baseline_end`. Add-one smoothing keeps the index defined for
    empty bins and an empty baseline.
    """
    score_bin = least(greatest(floor(col("fraud_score") * bins), lit(0)), lit(bins - 1))
    binned = audit.withColumn("bin", score_bin)
    bin_shares = array(
        *(expr(f"(count_if(bin = {n}) + 1) / (count(*) + {bins})") for n in range(bins))
    )
    is_baseline = col("transaction_time") < instant(baseline_end)
    psi_terms = zip_with(
        "shares", "baseline", lambda day, base: (day - base) * ln(day / base)
    )
    return (
        binned.filter(~is_baseline)
        .groupBy(utc_date("transaction_time").alias("txn_date"))
        .agg(
            count("*").alias("total_transactions"),
            mean_score().alias("avg_fraud_score"),
            bin_shares.alias("shares"),
        )
        .withColumn("baseline", binned.filter(is_baseline).agg(bin_shares).scalar())
        .withColumn(
            "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
        )
        .drop("shares", "baseline")
    )
