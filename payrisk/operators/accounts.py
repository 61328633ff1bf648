"""Lookup joins that enrich payments with a home country, rail profile or fraud label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from payrisk.functions.numbers import holds
from payrisk.operators.features import distinct_payments
from payrisk.scale.skew import SkewProfile, salted_lookup_join


def with_home_country(
    payments: DataFrame, accounts: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Add `home_country` to distinct payments, from a table with at most one row per user."""
    return salted_lookup_join(
        payments, accounts.select("user_id", "home_country"), skew
    )


def home_countries(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each user's account `home_country`, falling back to their first payment country."""
    first_countries = (
        payments.filter(isnotnull("country_code"))
        .groupBy("user_id")
        .agg(
            min_by("country_code", struct("event_time", "transaction_id")).alias(
                "first"
            )
        )
    )
    return first_countries.join(accounts, "user_id", "full").select(
        "user_id", coalesce("home_country", "first").alias("home_country")
    )


def reported_fraud_ids(labels: DataFrame) -> DataFrame:
    """Return the distinct ids of payments reported as fraud."""
    return labels.select("transaction_id").distinct()


def with_fraud_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_fraud`, which is true if the payment was reported at least once."""
    reported = reported_fraud_ids(labels).withColumn("is_fraud", lit(True))
    return df.join(reported, "transaction_id", "left").fillna(False, ["is_fraud"])


def with_rail_profile(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a `profile` struct with the payment rail's expected values, or null if it has none.

    There is one profile per rail, so the table is small enough for Spark to auto-broadcast.
    """
    profile_struct = struct(
        *(name for name in profiles.columns if name != "payment_rail")
    )
    rail_lookup = profiles.select("payment_rail", profile_struct.alias("profile"))
    return payments.join(rail_lookup, "payment_rail", "left")


def rail_profile_check(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check each payment's country, currency, amount, category and location against its rail.

    A flag is null if the rail has no profile or the payment lacks the value. Limits are in the
    profile's currency, so they are checked only for payments in that currency.
    """
    category = col("merchant_category_code")
    has_profile = isnotnull("profile")
    same_currency = expr("currency = profile.currency")
    within_limits = expr("amount BETWEEN profile.min_amount AND profile.max_amount")
    is_typical = holds(array_contains("profile.typical_mccs", category))
    has_coordinates = isnotnull("latitude") & isnotnull("longitude")
    within_area = expr(
        "latitude BETWEEN profile.min_latitude AND profile.max_latitude"
        " AND longitude BETWEEN profile.min_longitude AND profile.max_longitude"
    )
    return distinct_payments(
        with_rail_profile(payments, profiles),
        "payment_rail",
        col("profile.country_code").alias("profile_country"),
        col("profile.currency").alias("profile_currency"),
        expr("country_code != profile.country_code").alias("wrong_country"),
        (~same_currency).alias("wrong_currency"),
        when(same_currency, ~within_limits).alias("outside_limits"),
        when(has_profile & category.isNotNull(), ~is_typical).alias("unusual_category"),
        when(has_profile & has_coordinates, ~within_area).alias("outside_area"),
    )
