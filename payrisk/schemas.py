"""Record and table schemas, with their allowed values and column length limits."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
RATIO = DecimalType(5, 4)
STRING_ARRAY = ArrayType(STRING)

# Allowed values for the enum fields of payment and score records.
CURRENCIES = ("THB", "IDR", "PHP", "SGD", "USD", "KHR", "MYR", "VND")
PAYMENT_RAILS = (
    "PROMPTPAY",
    "QRIS",
    "GCASH",
    "PAYMAYA",
    "PAYNOW",
    "KHQR",
    "DUITNOW",
    "CARD",
    "BANK_TRANSFER",
    "WALLET_TRANSFER",
)
TRANSACTION_TYPES = (
    "PAYMENT",
    "P2P_TRANSFER",
    "MERCHANT_PAYMENT",
    "BILL_PAYMENT",
    "TOP_UP",
    "WITHDRAWAL",
    "REMITTANCE",
    "QR_PAYMENT",
)
DEVICE_TYPES = ("MOBILE_APP", "WEB", "POS", "ATM", "API")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
DECISIONS = ("APPROVE", "REVIEW", "DECLINE", "CHALLENGE")

ALLOWED_VALUES = {
    "currency": CURRENCIES,
    "payment_rail": PAYMENT_RAILS,
    "transaction_type": TRANSACTION_TYPES,
    "device_type": DEVICE_TYPES,
    "risk_level": RISK_LEVELS,
    "decision": DECISIONS,
}

# Maximum length, in characters, of string columns in the audit, trigger and snapshot tables.
MAX_STRING_LENGTHS = {
    "transaction_id": 64,
    "user_id": 64,
    "currency": 3,
    "payment_rail": 32,
    "country_code": 2,
    "risk_level": 16,
    "decision": 16,
    "model_version": 32,
    "rule_name": 64,
    "rule_version": 16,
}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from field name to data type."""
    return {field.name: field.dataType for field in schema}


PAYMENT = struct(
    transaction_id=STRING,
    user_id=STRING,
    amount=MONEY,
    currency=STRING,
    payment_rail=STRING,
    transaction_type=STRING,
    merchant_id=STRING,
    merchant_category_code=STRING,
    device_id=STRING,
    device_type=STRING,
    ip_address=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country_code=STRING,
    recipient_id=STRING,
    recipient_country=STRING,
    is_first_device_txn=BOOLEAN,
    account_age_days=INT,
    txn_time=TIMESTAMP,
    event_time=TIMESTAMP,
)

OPTIONAL_PAYMENT_FIELDS = (
    "merchant_id",
    "merchant_category_code",
    "ip_address",
    "latitude",
    "longitude",
    "recipient_id",
    "recipient_country",
)

# Fields required to score or store a payment.
ESSENTIAL_PAYMENT_FIELDS = ("transaction_id", "user_id", "amount", "event_time")

# Columns that are serialized under a different name in messages and record files.
WIRE_FIELD_NAMES = {"txn_time": "timestamp"}

SCORE_FEATURES_SCHEMA = struct(
    txn_count_1h=INT,
    txn_amount_avg_7d=DOUBLE,
    unique_merchants_24h=INT,
    time_since_last_txn_sec=LONG,
    device_age_days=INT,
    cross_border_ratio_30d=DOUBLE,
)

SCORE_SCHEMA = struct(
    transaction_id=STRING,
    user_id=STRING,
    fraud_score=DOUBLE,
    risk_level=STRING,
    decision=STRING,
    rules_triggered=STRING_ARRAY,
    features=SCORE_FEATURES_SCHEMA,
    processing_latency_ms=LONG,
    model_version=STRING,
    scored_at=TIMESTAMP,
)

MESSAGE_SCHEMA = struct(
    message_id=LONG,
    topic_partition=INT,
    message_key=STRING,
    payload=STRING,
    received_at=TIMESTAMP,
)

ARCHIVED_PAYMENT_SCHEMA = struct(**get_field_types(PAYMENT), sent_at=TIMESTAMP)

AUDIT_SCHEMA = struct(
    transaction_id=STRING,
    user_id=STRING,
    amount=MONEY,
    currency=STRING,
    payment_rail=STRING,
    country_code=STRING,
    fraud_score=RATIO,
    risk_level=STRING,
    decision=STRING,
    rules_triggered=STRING_ARRAY,
    txn_count_1h=INT,
    txn_amount_avg_7d=MONEY,
    unique_merchants_24h=INT,
    time_since_last_txn_sec=LONG,
    device_age_days=INT,
    cross_border_ratio_30d=RATIO,
    model_version=STRING,
    processing_latency_ms=INT,
    transaction_time=TIMESTAMP,
    scored_at=TIMESTAMP,
)

TRIGGER_SCHEMA = struct(
    transaction_id=STRING,
    rule_name=STRING,
    rule_version=STRING,
    trigger_details=STRING,
    triggered_at=TIMESTAMP,
)

SNAPSHOT_MEASURES_SCHEMA = struct(
    txn_count_1h=INT,
    txn_count_24h=INT,
    txn_count_7d=INT,
    txn_amount_avg_7d=MONEY,
    txn_amount_max_30d=MONEY,
    unique_merchants_24h=INT,
    unique_devices_30d=INT,
    cross_border_ratio_30d=RATIO,
)

SNAPSHOT_SCHEMA = struct(
    user_id=STRING, snapshot_time=TIMESTAMP, **get_field_types(SNAPSHOT_MEASURES_SCHEMA)
)

FRAUD_LABEL_SCHEMA = struct(transaction_id=STRING, incident_id=LONG, scenario=STRING)

USER_ACCOUNT_SCHEMA = struct(user_id=STRING, home_country=STRING, opened_at=TIMESTAMP)

RAIL_PROFILE_SCHEMA = struct(
    payment_rail=STRING,
    country_code=STRING,
    currency=STRING,
    min_amount=MONEY,
    max_amount=MONEY,
    typical_mccs=STRING_ARRAY,
    min_latitude=DOUBLE,
    max_latitude=DOUBLE,
    min_longitude=DOUBLE,
    max_longitude=DOUBLE,
)


@dataclass(frozen=True)
class TableLayout:
    """A table definition: schema, unique key, NOT NULL columns, serial ID and date partitioning."""

    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    serial: str
    time_column: str
    date_column: str

    @property
    def stored_schema(self) -> StructType:
        """The table schema with the serial ID column prepended."""
        return struct(**{self.serial: LONG}, **get_field_types(self.schema))


ARCHIVE_TABLE = TableLayout(
    ARCHIVED_PAYMENT_SCHEMA,
    keys=("transaction_id",),
    required=ESSENTIAL_PAYMENT_FIELDS,
    serial="archive_id",
    time_column="event_time",
    date_column="event_date",
)

AUDIT_TABLE = TableLayout(
    AUDIT_SCHEMA,
    keys=("transaction_id",),
    required=(
        "transaction_id",
        "user_id",
        "amount",
        "currency",
        "payment_rail",
        "country_code",
        "fraud_score",
        "risk_level",
        "decision",
        "transaction_time",
    ),
    serial="audit_id",
    time_column="transaction_time",
    date_column="txn_date",
)

TRIGGER_TABLE = TableLayout(
    TRIGGER_SCHEMA,
    keys=("transaction_id", "rule_name"),
    required=("transaction_id", "rule_name"),
    serial="trigger_id",
    time_column="triggered_at",
    date_column="trigger_date",
)

SNAPSHOT_TABLE = TableLayout(
    SNAPSHOT_SCHEMA,
    keys=("user_id", "snapshot_time"),
    required=("user_id",),
    serial="snapshot_id",
    time_column="snapshot_time",
    date_column="snapshot_date",
)
