"""JSON wire format for records: strict parsing, epoch-millisecond timestamps and explicit nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from payrisk.functions.arrays import evaluate_once
from payrisk.functions.clock import from_epoch_millis
from payrisk.functions.numbers import finite_or_null, holds
from payrisk.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    WIRE_FIELD_NAMES,
    get_field_types,
    struct,
)

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,999})(?:\.\d{1,1000})?"


def wire_name(name: str) -> str:
    """Return the field name used for a column in messages and record files."""
    return WIRE_FIELD_NAMES.get(name, name)


def wire_schema(schema: StructType) -> StructType:
    """Return the schema for reading records in the wire format."""
    types = get_field_types(schema).items()
    return struct(
        **{
            wire_name(name): LONG if dtype == TIMESTAMP else dtype
            for name, dtype in types
        }
    )


def to_wire(schema: StructType) -> list[Column]:
    """Encode the columns of `schema` as wire-format fields."""
    return [_encode(col(f.name), f.dataType).alias(wire_name(f.name)) for f in schema]


def _encode(value: Column, dtype: DataType) -> Column:
    if dtype == TIMESTAMP:
        return unix_millis(value)
    if dtype == DOUBLE:
        return finite_or_null(value)
    if isinstance(dtype, StructType):
        fields = [_encode(value[f.name], f.dataType).alias(f.name) for f in dtype]
        return when(value.isNotNull(), F.struct(*fields))
    return value


def from_wire(schema: StructType, prefix: str = "") -> list[Column]:
    """Decode the `wire_schema` fields under `prefix` into the columns of `schema`."""
    columns = []
    for field in schema:
        value = col(prefix + wire_name(field.name))
        decoded = from_epoch_millis(value) if field.dataType == TIMESTAMP else value
        columns.append(decoded.alias(field.name))
    return columns


def to_payload(schema: StructType) -> Column:
    """Serialize a row as single-line JSON with every field of `schema`, including nulls."""
    return to_json(F.struct(*to_wire(schema)), KEEP_NULLS)


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse `text` as exactly one JSON object, without raising on malformed input.

    Returns a struct of `is_object` (the text is a single valid object), `fits` (every field also
    converts to its declared type) and `fields` (the successfully converted fields).

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element is a sentinel containing the text's hash. The sentinel is
    parsed at that index only if the object has no trailing content.
    """
    sentinel = xxhash64(text).cast(STRING)
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            text = _sanitize_decimal_field(text, field.name)
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    envelope_schema = struct(
        items=ArrayType(struct(**get_field_types(schema), _seal=STRING)), damage=STRING
    )

    def unwrap(parsed: Column) -> Column:
        fields = get(parsed["items"], 0)
        is_object = holds(
            fields.isNotNull() & (get(parsed["items"], 1)["_seal"] == sentinel)
        )
        matches_schema = is_object & parsed["damage"].isNull()
        return F.struct(
            is_object.alias("is_object"),
            matches_schema.alias("fits"),
            fields.alias("fields"),
        )

    return evaluate_once(
        from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _sanitize_decimal_field(text: Column | str, name: str) -> Column:
    """Rewrite the values of a decimal field that Spark's conversion mishandles.

    Spark strips commas from strings, so a string that is not a JSON number is made unparseable.
    Spark also expands huge exponents digit by digit, so they are replaced with 9999, which still
    overflows or rounds to zero.
    """
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    key_pattern = rf'"{name_pattern}"\s*:\s*'
    non_numeric = rf'({key_pattern}")(?!{_NUMBER_PATTERN}(?:[eE][+-]?\d+)?")'
    huge_exponent = rf'({key_pattern}"?{_NUMBER_PATTERN}[eE][+-]?)0*+\d{{5,}}'
    return regexp_replace(
        regexp_replace(text, non_numeric, "$1x"), huge_exponent, r"$1\9999"
    )
