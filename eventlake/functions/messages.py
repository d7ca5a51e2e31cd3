"""Message encoding: bytes to text, JSON to an event struct, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from eventlake.schemas import EVENT_SCHEMA

# Messages that may have something else than a text in a text field; few do, and they take longer to parse.
_UNQUOTED = r'"(?:' + "|".join(f.name for f in EVENT_SCHEMA if f.dataType == StringType()) + r')"\s*+:\s*+[^"\sn]|\\u00[2-7]'
# For these, text fields are variants, which know whether a value was a text, a number or something else.
_WITH_VARIANTS = ArrayType(StructType([StructField(f.name, VariantType() if f.dataType == StringType() else f.dataType) for f in EVENT_SCHEMA]))
# The next number with a fraction, an exponent or more than 18 digits, after whole strings and short integers.
_LONG_NUMBER = (
    r'\G((?:[^"\-0-9]|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?(?:0|[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,}\]])"
)


def decode_text(raw: Column) -> Column:
    """UTF-8 text of a binary column; NULL stays NULL, empty bytes give ''."""
    return raw.cast("string")


def _field(value: Column, kind: DataType) -> Column:
    """A parsed field as its schema has it: texts and numbers give text, other variants NULL."""
    if kind != StringType():
        return value
    return F.when(F.schema_of_variant(value).isin("STRING", "BIGINT"), F.try_variant_get(value, "$", "string"))


def event_struct(json_text: Column) -> Column:
    """Parse a JSON event with the fixed event schema, permissively.

    Field names match case-sensitively and unknown fields are ignored. A field
    that is absent, null or of the wrong type (a quoted, fractional or
    out-of-range number for an INT) is NULL while the other fields are kept;
    a JSON number in a text field gives its text as written, and a truth value,
    object or list there gives NULL. Broken JSON, text after the
    object, a JSON array, ``null`` or an empty text give a NULL struct. Nothing ever fails.
    """
    # As the only element of an array, the object has to be followed by the end of the text.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    plain = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), ArrayType(EVENT_SCHEMA), strict)
    # Parsing would round long numbers or drop their zeros; in quotes they stay, and no INT field takes them either way.
    quoted = F.regexp_replace(json_text, _LONG_NUMBER, '$1"$2"')
    variants = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), _WITH_VARIANTS, strict)
    typed = F.transform(variants, lambda event: F.struct(*(_field(event[f.name], f.dataType).alias(f.name) for f in EVENT_SCHEMA)))
    parsed = F.when(json_text.rlike(_UNQUOTED), typed).otherwise(plain)
    # A lambda's argument is computed once, however often it is used.
    return F.transform(F.array(parsed), lambda events: F.when(F.size(events) == 1, F.get(events, 0)))[0]


def encode_key(user_id: Column) -> Column:
    """Message key: the user id as decimal UTF-8 text; NULL for a NULL user."""
    return user_id.cast("string").cast("binary")


def encode_value(
    user_id: Column,
    event_type: Column,
    timestamp: Column,
    page_id: Column,
    product_id: Column,
    session_id: Column,
) -> Column:
    """Message value: a compact UTF-8 JSON event object with NULL fields left out."""
    event = F.struct(
        user_id.alias("user_id"),
        event_type.alias("event_type"),
        timestamp.alias("timestamp"),
        page_id.alias("page_id"),
        product_id.alias("product_id"),
        session_id.alias("session_id"),
    )
    return F.to_json(event, {"ignoreNullFields": "true"}).cast("binary")
