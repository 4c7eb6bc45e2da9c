"""Parsing of raw text columns into typed values.

All parsers are built from JVM-side expressions (regular expressions plus
``try_make_timestamp``), so they stay inside whole-stage code generation and never throw
under ANSI mode: text that does not fit gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits only.
_INTEGER_TEXT = r"^-?[0-9]+\z"

# Date text layouts understood by the loaders: pattern name -> whole-text regex. Parts
# are then cut by position (ISO layouts) or split on '/' (US layout).
_LAYOUTS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "yyyy-MM-dd'T'HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
}

# Formats tried, in order, when landing sales, returns and inventory dates.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy")

# Formats accepted for message business dates (ISO only).
ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def _layout_timestamp(text: Column, layout: str, zone: str) -> Column:
    def cut(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    if layout == "M/d/yyyy":
        parts = F.split(text, "/")
        y, mo, d = parts[2].cast("int"), parts[0].cast("int"), parts[1].cast("int")
        h = mi = sec = F.lit(0)
    else:
        y, mo, d = cut(1, 4), cut(6, 2), cut(9, 2)
        if layout == "yyyy-MM-dd":
            h = mi = sec = F.lit(0)
        else:
            h, mi, sec = cut(12, 2), cut(15, 2), cut(18, 2)
    # A second of 60 would carry over into the next minute.
    return F.when(text.rlike(_LAYOUTS[layout]) & (sec < 60), F.try_make_timestamp(y, mo, d, h, mi, sec, F.lit(zone)))


def parse_timestamp(text: Column, formats=DATE_FORMATS, zone: str = "UTC") -> Column:
    """Timestamp from date or date-time text, trying ``formats`` in order.

    Each format must match the whole text (no surrounding blanks) and name a real calendar
    instant; the text is read in ``zone``. Anything else is NULL.
    """
    return F.coalesce(*[_layout_timestamp(text, layout, zone) for layout in formats])


def date_format_class(text: Column) -> Column:
    """Classify raw date text as null, iso_date, iso_datetime, us_date or unparseable."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(_layout_timestamp(text, "yyyy-MM-dd", "UTC").isNotNull(), F.lit("iso_date"))
        .when(_layout_timestamp(text, "yyyy-MM-dd HH:mm:ss", "UTC").isNotNull(), F.lit("iso_datetime"))
        .when(_layout_timestamp(text, "M/d/yyyy", "UTC").isNotNull(), F.lit("us_date"))
        .otherwise(F.lit("unparseable"))
    )


def strict_int(text: Column) -> Column:
    """32-bit integer from text that is an optional minus sign and ASCII digits, else NULL.

    Blank-padded, decimal, non-Latin-digit or out-of-range text is NULL.
    """
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def id_text(column: Column) -> Column:
    """Identifier rendered as decimal text (NULL stays NULL)."""
    return column.cast("string")
