"""Decoding broker message values and judging whether they are JSON objects of the right shape.

Each value is parsed once, as the first element of an array whose second element is an empty object. Only
a text that is exactly one object leaves the array with two elements: whatever follows the object, cuts it short or closes
the array early changes that. Fields are parsed as variants, which keep their JSON type; of a repeated field the last one counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestrata.schemas import MESSAGE_PAYLOAD

# JSON type each payload field must carry when present and not null.
FIELD_JSON_KINDS = {
    "event_id": "string",
    "timestamp": "integer",
    "amount": "number",
    "customer_id": "integer",
    "store_id": "integer",
    "product_id": "integer",
    "quantity": "integer",
    "currency": "string",
    "payment_method": "string",
    "channel": "string",
}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FIELDS = f"array<struct<{', '.join(f'{name}: variant' for name in FIELD_JSON_KINDS)}>>"


def value_text(value: Column) -> Column:
    """The message bytes read as UTF-8 text."""
    return value.cast("string")


def _from_parsed(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of the contract's fields as variants, which are null when the value isn't exactly one JSON object in UTF-8.

    The fields are bound to a lambda's variable, or Spark would parse the value again wherever they are used.
    """
    text = value_text(value)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _FIELDS, {"allowSingleQuotes": "false"})
    checked = F.transform(F.array(F.when(F.is_valid_utf8(text), elements)), lambda e: F.when(F.size(e) == 2, F.get(e, F.lit(0))))
    return F.get(F.transform(checked, result), F.lit(0))


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _number_as_text(value: Column, field: Column, name: str) -> Column:
    """NaN and infinite numbers, which a variant holds as text; null for a field that is quoted in the message."""
    quoted = value_text(value).rlike(rf'"{name}"\s*:\s*"')
    return F.when((_kind(field) == "STRING") & ~quoted, F.try_variant_get(field, "$", "string").try_cast("double"))


def _kind_ok(type_name: Column, kind: str) -> Column:
    if kind == "string":
        return type_name == F.lit("STRING")
    if kind == "integer":
        return type_name.isin(*_INTEGER_TYPES)
    return type_name.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def decode_payload(value: Column) -> Column:
    """Struct of the typed payload fields. Unknown fields are ignored, a field of another JSON
    type than the contract's is null, and so is every field of a value that is quarantined."""
    def typed_fields(parsed: Column) -> Column:
        fields = []
        for field in MESSAGE_PAYLOAD.fields:
            kind, raw = FIELD_JSON_KINDS[field.name], parsed[field.name]
            typed = F.when(_kind_ok(_kind(raw), kind), F.try_variant_get(raw, "$", field.dataType.simpleString()))
            fields.append((F.coalesce(typed, _number_as_text(value, raw, field.name)) if kind == "number" else typed).alias(field.name))
        return F.struct(*fields)
    return _from_parsed(value, typed_fields)


def decodes_to_object(value: Column) -> Column:
    """True when the bytes are valid UTF-8 holding exactly one JSON object."""
    return _from_parsed(value, lambda parsed: parsed.isNotNull())


def field_text(value: Column, name: str) -> Column:
    """A payload field that holds a JSON string, without spaces around it; null for any other type."""
    return _from_parsed(value, lambda parsed: F.when(_kind(parsed[name]) == F.lit("STRING"), F.trim(F.try_variant_get(parsed[name], "$", "string"))))


def quarantine_reason(value: Column) -> Column:
    """Why a message cannot be decoded, or null when it decodes to a JSON object."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.octet_length(value) == 0, F.lit("empty_value"))
            .when(~decodes_to_object(value), F.lit("malformed")))


def conforms_to_contract(value: Column) -> Column:
    """True when the value is one JSON object whose present, non-null contract fields all
    carry the contract's JSON type. Missing, null and extra fields do not matter."""
    def fits(parsed: Column) -> Column:
        ok = parsed.isNotNull()
        for name, kind in FIELD_JSON_KINDS.items():
            type_name = _kind(parsed[name])
            field_ok = type_name.isNull() | (type_name == F.lit("VOID")) | _kind_ok(type_name, kind)
            ok = ok & (field_ok | _number_as_text(value, parsed[name], name).isNotNull() if kind == "number" else field_ok)
        return F.coalesce(ok, F.lit(False))
    return _from_parsed(value, fits)
