"""Synthetic keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(prefix: str, *parts: Column) -> Column:
    """``prefix`` and the parts' text joined by '-', NULL parts skipped (never NULL itself)."""
    return F.concat_ws("-", F.lit(prefix), *[p.cast("string") for p in parts])
