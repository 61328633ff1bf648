"""Read the input tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from payrisk import schemas
from payrisk.schemas import LONG, get_field_types, struct

TABLE_SCHEMAS = {
    "payments": schemas.ARCHIVED_PAYMENT_SCHEMA,
    "payment_messages": schemas.MESSAGE_SCHEMA,
    "score_records": struct(record_id=LONG, **get_field_types(schemas.SCORE_SCHEMA)),
    "scored_transactions": schemas.AUDIT_TABLE.stored_schema,
    "rule_triggers": schemas.TRIGGER_TABLE.stored_schema,
    "user_features_snapshot": schemas.SNAPSHOT_TABLE.stored_schema,
    "fraud_labels": schemas.FRAUD_LABEL_SCHEMA,
    "user_accounts": schemas.USER_ACCOUNT_SCHEMA,
    "rail_profiles": schemas.RAIL_PROFILE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 128 << 30,
) -> DataFrame:
    """Stream a table in place, in arbitrary order and up to `max_bytes_per_trigger` per batch."""
    # The file source requires a directory or a glob. Using a glob also supports a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(path_glob)
