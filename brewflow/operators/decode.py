"""Decode JSON order messages into typed columns, and set bad ones aside.

A message is *bad* when it is empty, is not one JSON object, or has no
parseable ``event_time``.  Tolerant decoding turns a bad message into a row
of NULLs; strict decoding stops the job; quarantine lists bad messages with
the reason so they can be set aside beside the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.codec import (decoded_fields, field_value, is_blank, is_object,
                                      lone_message, message_items, message_text)
from brewflow.schemas import PRICED_FIELDS, UNPRICED_FIELDS

TEXT = "_message_text"
MESSAGE = "_message"

EMPTY = "empty"
MALFORMED = "malformed"
NO_EVENT_TIME = "no_event_time"


def with_message(records: DataFrame, payload: str, keep=()) -> DataFrame:
    """The ``keep`` columns, the payload's text and its parsed JSON (see ``message_items``)."""
    # Parsed in a projection of its own: the optimizer keeps an expensive column
    # that is read several times from being computed anew for each reader.
    return (records.select(*keep, message_text(F.col(payload)).alias(TEXT))
            .select(*keep, TEXT, message_items(F.col(TEXT)).alias("_items"))
            .select(*keep, TEXT, lone_message(F.col("_items"), F.col(TEXT)).alias(MESSAGE)))


def decode(records: DataFrame, fields, payload: str = "value", keep=(),
           only=None) -> DataFrame:
    """Typed order columns from a payload column; ``keep`` columns lead.

    ``only`` restricts decoding to a subset of fields (in declared order),
    e.g. the three a statistics branch needs.
    """
    keep = list(keep)
    msg = with_message(records, payload, keep)
    decoded = msg.select(*keep, *decoded_fields(F.col(MESSAGE), fields, only))
    return fence(decoded)


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator.

    Filters on decoded fields (such as the NULL-time filter a window adds)
    cannot be pushed below a generator, so they stay above the decoding
    projection instead of being rewritten into a second JSON parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_priced(records: DataFrame, payload: str = "value", keep=(), only=None) -> DataFrame:
    return decode(records, PRICED_FIELDS, payload, keep, only)


def decode_unpriced(records: DataFrame, payload: str = "data", keep=(), only=None) -> DataFrame:
    return decode(records, UNPRICED_FIELDS, payload, keep, only)


def bad_reason(text: Column, message: Column, fields) -> Column:
    """'empty', 'malformed' or 'no_event_time' for a bad message, else NULL."""
    event_time = field_value(message, next(f for f in fields if f.name == "event_time"))
    return (F.when(is_blank(text), F.lit(EMPTY))
            .when(~is_object(text, message), F.lit(MALFORMED))
            .when(event_time.isNull(), F.lit(NO_EVENT_TIME)))


def quarantine(records: DataFrame, fields, payload: str, keep) -> DataFrame:
    """One row per bad message: the ``keep`` columns, reason and raw text."""
    keep = list(keep)
    msg = with_message(records, payload, keep)
    rows = msg.select(*keep, bad_reason(F.col(TEXT), F.col(MESSAGE), fields).alias("reason"),
                      F.col(TEXT).alias("raw"))
    return fence(rows).filter(F.col("reason").isNotNull())


def strict_decode(records: DataFrame, fields, payload: str = "value", keep=()) -> DataFrame:
    """Decode, failing the query on the first bad message.

    The check is a column expression, so a streaming batch that meets a bad
    message fails before its output is committed.
    """
    keep = list(keep)
    msg = with_message(records, payload, keep)
    reason = bad_reason(F.col(TEXT), F.col(MESSAGE), fields)
    # A filter, so that the check stays even if no decoded column is used.
    guarded = msg.filter(F.when(
        reason.isNotNull(), F.raise_error(F.concat(F.lit("bad order message: "), reason)).cast("boolean"))
        .otherwise(True))
    return guarded.select(*keep, *decoded_fields(F.col(MESSAGE), fields))


__all__ = ["decode", "decode_priced", "decode_unpriced", "quarantine", "strict_decode",
           "bad_reason", "fence", "PRICED_FIELDS", "UNPRICED_FIELDS"]
