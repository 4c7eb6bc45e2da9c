"""Column expressions shared by the jobs: text parsing, keys and time."""

from lakeweave.functions.parsing import (
    DATE_FORMATS,
    date_format_class,
    id_text,
    parse_timestamp,
    strict_int,
)
from lakeweave.functions.time import utc_day, utc_days_between, utc_month_start
from lakeweave.functions.keys import surrogate_key

__all__ = [
    "DATE_FORMATS",
    "date_format_class",
    "id_text",
    "parse_timestamp",
    "strict_int",
    "utc_day",
    "utc_days_between",
    "utc_month_start",
    "surrogate_key",
]
