"""JSON message decoding and encoding as JVM-side column expressions.

A message is parsed once into a VARIANT; each declared field is then read
by exact name and kept only when its JSON kind is the declared one, so one
bad field never voids the rest of the order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewflow.schemas import AMOUNT, INTEGER, NUMBER_TEXT, TEXT, TIME, Field

# Event and received times: date, space, time, optional fraction of a second.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
# Times on the wire are written with whole seconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def message_text(col: Column) -> Column:
    """Binary payload as UTF-8 text, invalid byte sequences replaced."""
    return F.make_valid_utf8(col.cast("string"))


def message_items(text: Column) -> Column:
    """JSON text parsed as the first of two list items, the second being a hash of the text.

    The parser ignores what follows the first value of a text.  Inside a list,
    whatever follows it takes the hash's place, and no text holds its own hash.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def lone_message(items: Column, text: Column) -> Column:
    """``message_items(text)``; NULL when the text was not one JSON value."""
    return F.when(F.try_variant_get(items, "$[1]", "long") == F.xxhash64(text), items)


def field_path(name: str) -> str:
    """Where a field of the message lies in ``message_items``."""
    return f"$[0].{name}"


def json_kind(variant: Column, name: str) -> Column:
    """The JSON type of one field ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(F.variant_get(variant, field_path(name), "variant"))


def is_json_number(kind: Column) -> Column:
    """Whether a JSON kind (from ``json_kind``) is a number of any form."""
    return kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE")


def parse_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' as a timestamp cut to milliseconds."""
    return F.date_trunc("millisecond", F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def field_value(variant: Column, field: Field) -> Column:
    """Read one declared field, NULL unless its JSON kind matches."""
    place = field.path or field.name
    path, kind = field_path(place), json_kind(variant, place)
    if field.kind == TEXT:
        return F.when(kind == "STRING", F.try_variant_get(variant, path, "string"))
    if field.kind == TIME:
        return parse_time(
            F.when(kind == "STRING", F.try_variant_get(variant, path, "string")))
    if field.kind == NUMBER_TEXT:
        return F.when(is_json_number(kind), F.try_variant_get(variant, path, "string"))
    if field.kind == INTEGER:
        return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(variant, path, "int"))
    if field.kind == AMOUNT:
        amount = F.try_variant_get(variant, path, "double")
        return F.when(is_json_number(kind), _truncate_to_int(amount))
    raise ValueError(f"unknown wire kind {field.kind!r}")


def _truncate_to_int(amount: Column) -> Column:
    """Truncate toward zero; amounts beyond the int range become NULL."""
    return amount.try_cast("int")


def decoded_fields(variant: Column, fields, only=None) -> list[Column]:
    """Columns for the declared fields (or the named subset), in order."""
    wanted = None if only is None else set(only)
    return [field_value(variant, f).alias(f.name) for f in fields
            if wanted is None or f.name in wanted]


def is_blank(text: Column) -> Column:
    """True for a NULL, zero-length or all-whitespace payload."""
    return text.isNull() | text.rlike(r"^\s*$")


def is_object(text: Column, variant: Column) -> Column:
    """True when the payload parsed as JSON and is one JSON object."""
    return variant.isNotNull() & text.rlike(r"^\s*\{")


def encode_json(columns: list[Column]) -> Column:
    """One JSON object with the given columns in order, nulls written as null,
    times with whole seconds, non-ASCII kept as UTF-8."""
    return F.to_json(F.struct(*columns),
                     {"timestampFormat": WIRE_TIME_FORMAT,
                      "timestampNTZFormat": WIRE_TIME_FORMAT,
                      "ignoreNullFields": "false"})


def wire_columns(fields) -> list[Column]:
    """Decoded columns in the feed's wire shape: fields that travel as JSON
    numbers but are kept as text go back to numbers."""
    cols = []
    for f in fields:
        c = F.col(f.name)
        if f.kind == NUMBER_TEXT:
            c = F.try_parse_json(c)
        cols.append(c.alias(f.name))
    return cols
