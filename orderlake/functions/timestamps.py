"""Timestamp parsing, formatting and delivery days, as built-in column expressions.

The order exports carry timestamps as text. The accepted form is a valid calendar date
``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``,
with surrounding white space ignored. A bare date means midnight. Anything else -- empty
text, ``nope``, ``31/12/2022 10:00``, month 13, February 30 -- is not a timestamp.

All expressions are JVM built-ins, so they stay inside whole-stage code generation. The
session time zone must be UTC (see ``orderlake.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The accepted timestamp text: optional surrounding white space, a date with a year other
#: than 0000, then optionally a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``.
TIMESTAMP_SHAPE = (
    r"^\s*(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\s*$"
)

#: Text form in which timestamps are stored when they are kept as text.
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: The order columns that the silver build parses.
PARSED_ORDER_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, strict: bool = False) -> Column:
    """Text to timestamp; NULL for text that is not a valid timestamp.

    With ``strict=True`` a non-NULL value that does not parse (empty text included) raises
    an error when the plan runs, so the job fails and a write in progress is aborted.
    NULL input is never an error.
    """
    # The shape test rejects everything the cast would otherwise accept beyond the
    # documented form (single digits, fractions, zones, bare years); the cast then checks
    # the calendar (month 13, February 30, hour 24 give NULL) in the session zone.
    parsed = F.when(_col(c).rlike(TIMESTAMP_SHAPE), _col(c).try_cast("timestamp"))
    if not strict:
        return parsed
    message = F.concat(F.lit("unparseable timestamp: '"), _col(c), F.lit("'"))
    return F.when(_col(c).isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def format_timestamp(c: str | Column) -> Column:
    """Timestamp to text ``yyyy-MM-dd HH:mm:ss`` (whole seconds, zero-padded)."""
    return F.date_format(_col(c), TEXT_FORMAT)


def normalize_timestamp_text(c: str | Column) -> Column:
    """Parse leniently, then write back as ``yyyy-MM-dd HH:mm:ss``; NULL when it fails."""
    return format_timestamp(parse_timestamp(c))


def delivery_days(delivered: str | Column, purchased: str | Column) -> Column:
    """Calendar days from purchase to delivery (23:59 to 00:01 next day is 1).

    Negative when delivery precedes purchase; NULL when either side is NULL.
    """
    return F.date_diff(_col(delivered), _col(purchased))


def parse_order_timestamps(df, strict: bool = False, columns=PARSED_ORDER_COLUMNS):
    """Parse the order timestamp columns in place, keeping the column order."""
    return df.withColumns({name: parse_timestamp(name, strict=strict) for name in columns})


def require_order_timestamps(df, columns=PARSED_ORDER_COLUMNS) -> None:
    """Fail if any of the order timestamps does not parse.

    A job of its own: an error raised by a column alone is lost when that column is not
    read, as in a count.
    """
    df.agg(*(F.max(parse_timestamp(name, strict=True)) for name in columns)).collect()


def format_order_timestamps(df, columns=PARSED_ORDER_COLUMNS):
    """Normalise the order timestamp columns to text in place."""
    return df.withColumns({name: normalize_timestamp_text(name) for name in columns})


def with_delivery_days(df, name: str = "time_taken_to_deliver"):
    """Append the delivery metric to parsed order rows."""
    return df.withColumn(
        name, delivery_days("order_delivered_customer_date", "order_purchase_timestamp")
    )
