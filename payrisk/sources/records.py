"""Read and write payment and score records as Avro, JSON or Parquet with explicit schemas."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from payrisk import schemas
from payrisk.functions.clock import MILLISECOND, period_start
from payrisk.functions.wire import (
    KEEP_NULLS,
    from_wire,
    to_wire,
    wire_name,
    wire_schema,
)
from payrisk.operators.quality import validate_payments, validate_scores

FILE_FORMATS = ("avro", "json", "parquet")

# Spark ships the Avro file format, but only an extra package registers its short name.
_DATA_SOURCES = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
}

_AVRO_PRIMITIVES = {
    schemas.STRING: "string",
    schemas.BOOLEAN: "boolean",
    schemas.INT: "int",
    schemas.LONG: "long",
    schemas.DOUBLE: "double",
    schemas.TIMESTAMP: {"type": "long", "logicalType": "timestamp-millis"},
}


@dataclass(frozen=True)
class RecordType:
    """A record definition: name, schema, validator and defaults for optional fields."""

    name: str
    schema: StructType
    validate: Callable[[DataFrame], DataFrame]
    defaults: Mapping[str, object] = field(default_factory=dict)

    def avro_schema(self) -> dict:
        """Return the Avro schema, with enums, decimals and millisecond timestamps."""
        return {"namespace": "payrisk", **self._avro_type(self.name, self.schema)}

    def _avro_type(self, name: str, kind: DataType) -> str | dict:
        type_name = name.title().replace("_", "")
        if name in schemas.ALLOWED_VALUES:
            return {
                "type": "enum",
                "name": type_name,
                "symbols": list(schemas.ALLOWED_VALUES[name]),
            }
        if isinstance(kind, StructType):
            return {
                "type": "record",
                "name": type_name,
                "fields": list(map(self._avro_field, kind)),
            }
        if isinstance(kind, ArrayType):
            return {"type": "array", "items": self._avro_type(name, kind.elementType)}
        if isinstance(kind, DecimalType):
            decimal_attrs = {"precision": kind.precision, "scale": kind.scale}
            return {"type": "bytes", "logicalType": "decimal", **decimal_attrs}
        return _AVRO_PRIMITIVES[kind]

    def _avro_field(self, spark_field: StructField) -> dict:
        avro_type = self._avro_type(spark_field.name, spark_field.dataType)
        avro_field = {"name": wire_name(spark_field.name), "type": avro_type}
        if spark_field.name in self.defaults:
            avro_field["default"] = self.defaults[spark_field.name]
            if avro_field["default"] is None:
                avro_field["type"] = ["null", avro_type]
        return avro_field


PAYMENT_RECORD = RecordType(
    "transaction",
    schemas.PAYMENT,
    partial(validate_payments, require_finite=True),
    {**dict.fromkeys(schemas.OPTIONAL_PAYMENT_FIELDS), "is_first_device_txn": False},
)
SCORE_RECORD = RecordType("fraud_score", schemas.SCORE_SCHEMA, validate_scores)


def write_records(
    records: DataFrame, path: str, kind: RecordType, file_format: str
) -> None:
    """Write already validated records to a new directory, truncating timestamps to milliseconds."""
    _check_format(file_format)
    if file_format == "json":
        records.select(*to_wire(kind.schema)).write.options(**KEEP_NULLS).json(path)
        return
    columns = [
        (
            period_start(f.name, MILLISECOND)
            if f.dataType == schemas.TIMESTAMP
            else col(f.name)
        )
        for f in kind.schema
    ]
    writer = records.select(*columns).toDF(*map(wire_name, kind.schema.names)).write
    if file_format == "avro":
        writer = writer.option("avroSchema", json.dumps(kind.avro_schema()))
    writer.format(_DATA_SOURCES[file_format]).save(path)


def read_records(
    spark: SparkSession, path: str, kind: RecordType, file_format: str
) -> DataFrame:
    """Read record files without schema inference, so even all-null columns keep their types."""
    _check_format(file_format)
    if file_format == "json":
        reader = spark.read.schema(wire_schema(kind.schema)).option("mode", "FAILFAST")
        return reader.json(path).select(*from_wire(kind.schema))
    file_schema = schemas.struct(**{wire_name(f.name): f.dataType for f in kind.schema})
    records = (
        spark.read.schema(file_schema).format(_DATA_SOURCES[file_format]).load(path)
    )
    return records.select(*file_schema.names).toDF(*kind.schema.names)


def _check_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {FILE_FORMATS}"
        )
