"""Deduplication with a stated, total choice of the surviving row.

``first_per_key`` filters ``row_number() == 1`` over a window partitioned by the key.
Spark plans that with a partial ``WindowGroupLimit`` before the shuffle: each map task
keeps only its best row per key, so a key holding a large share of the input (a hot
store, or the single NULL key) reaches the reducer as one row per task instead of being
materialised whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    """One ordering term: a column name, direction, and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, True, nulls_last)


def orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(orderable(f.dataType) for f in dtype.fields)
    return True


def first_per_key(df: DataFrame, keys: list[str], order: list[SortKey]) -> DataFrame:
    """Keep one row per value of ``keys`` (NULL is a value): the first under ``order``.

    Rows still tied after ``order`` are resolved by the remaining column values, so the
    result is deterministic.
    """
    named = set(keys) | {k.column for k in order}
    rest = [f.name for f in df.schema.fields if f.name not in named and orderable(f.dataType)]
    w = Window.partitionBy(*keys).orderBy(*[k.expr() for k in order], *[F.col(c).asc_nulls_first() for c in rest])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
