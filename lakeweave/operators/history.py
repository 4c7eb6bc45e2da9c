"""Slowly changing dimension, type 2.

``scd2_history`` turns a log of keyed snapshots or changes into one row per version:

* rows sharing key and sequence value count once (the greatest by the tracked columns,
  NULL lowest);
* a row opens a version when it is the key's first or a tracked column differs,
  NULL-safely, from the previous row; other columns update the open version in place;
* ``__START_AT`` is the version's first sequence value, the other columns come from its
  last row, and ``__END_AT`` is the next version's ``__START_AT`` (NULL when open).

Everything runs over one window specification (partition by key, order by sequence), so
the plan has a single shuffle and a single sort. A key's window holds at most one row per
distinct sequence value (one per load), not a share of the data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def scd2_history(
    changes: DataFrame,
    keys: list[str],
    sequence: str,
    tracked: list[str],
    start_col: str = START,
    end_col: str = END,
    tie_break: list[str] = (),
) -> DataFrame:
    """Build type-2 history from ``changes`` (see module docs).

    Rows sharing key and sequence that also tie on the tracked columns are resolved by
    ``tie_break`` (greatest first, NULL lowest); with none given, such ties stay open and
    Spark reads only the columns the caller uses.
    """
    columns = changes.columns
    by_key = Window.partitionBy(*keys)
    tie_order = by_key.orderBy(
        F.col(sequence).asc_nulls_first(),
        *[F.col(c).desc_nulls_last() for c in tracked],
        *[F.col(c).desc_nulls_last() for c in tie_break],
    )
    ordered = by_key.orderBy(F.col(sequence).asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    tracked_struct = F.struct(*[F.col(c) for c in tracked])
    one_per_sequence = changes.withColumn("_prev_seq", F.lag(sequence).over(tie_order)).filter(
        F.col("_prev_seq").isNull() | ~F.col("_prev_seq").eqNullSafe(F.col(sequence))
    )
    # A NULL sequence value is a value of its own: keep only the first of those too.
    one_per_sequence = one_per_sequence.withColumn("_rn_seq", F.row_number().over(tie_order)).filter(
        F.col(sequence).isNotNull() | (F.col("_rn_seq") == 1)
    )
    flagged = one_per_sequence.withColumn(
        "_opens",
        F.coalesce(~F.lag(tracked_struct).over(ordered).eqNullSafe(tracked_struct), F.lit(True)),
    )
    versions = (
        flagged.withColumn("_next_opens", F.lead("_opens").over(ordered))
        .withColumn(start_col, F.last(F.when(F.col("_opens"), F.col(sequence)), ignorenulls=True).over(running))
        .withColumn(end_col, F.lead(sequence).over(ordered))
        .filter(F.col("_next_opens").isNull() | F.col("_next_opens"))
    )
    return versions.select(*columns, start_col, end_col)


def current_versions(history: DataFrame, end_col: str = END) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col(end_col).isNull())


def versions_as_of(history: DataFrame, instant: datetime, start_col: str = START, end_col: str = END) -> DataFrame:
    """The version of every key that was current at ``instant``."""
    t = F.lit(instant).cast("timestamp")
    return history.filter((F.col(start_col) <= t) & (F.col(end_col).isNull() | (t < F.col(end_col))))
