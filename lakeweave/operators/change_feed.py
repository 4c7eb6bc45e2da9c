"""Row-level change capture as the difference of two snapshots of a table.

With a key: one full outer join on it and one ``explode``; each key yields an insert, a delete,
an update pre-image and post-image pair, or nothing. Without one, rows are counted: those that
the new snapshot holds more often are inserts, those that it holds less often are deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(old: DataFrame, new: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Changes turning ``old`` into ``new``, with ``_change_type`` as the first column.

    Columns listed in ``ignore`` do not make a row count as changed.
    """
    columns = new.columns
    compared = [c for c in columns if c not in ignore]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns]).withColumn("_in_old", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns]).withColumn("_in_new", F.lit(True))
    cond = None
    for k in keys:
        term = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = term if cond is None else cond & term
    joined = o.join(n, cond, "full_outer")

    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    same = F.struct(*[F.col(f"o_{c}") for c in compared]).eqNullSafe(F.struct(*[F.col(f"n_{c}") for c in compared]))

    def image(kind: str, side: str):
        return F.struct(F.lit(kind).alias("_change_type"), *[F.col(f"{side}_{c}").alias(c) for c in columns])

    changes = F.array(
        F.when(in_new & ~in_old, image("insert", "n")),
        F.when(in_old & ~in_new, image("delete", "o")),
        F.when(in_old & in_new & ~same, image("update_preimage", "o")),
        F.when(in_old & in_new & ~same, image("update_postimage", "n")),
    )
    return joined.select(F.explode(changes).alias("_c")).filter(F.col("_c").isNotNull()).select("_c.*")


def apply_change_feed(old: DataFrame, feed: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a feed to ``old``: drop deleted and pre-image keys, add inserts and post-images."""
    removed = feed.filter(F.col("_change_type").isin("delete", "update_preimage")).select(*keys)
    added = feed.filter(F.col("_change_type").isin("insert", "update_postimage")).drop("_change_type")
    kept = old.join(removed, keys, "left_anti")
    return kept.unionByName(added.select(*old.columns))


def row_changes(old: DataFrame, new: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Inserts and deletes turning ``old`` into ``new``, for tables whose rows have no key and may
    repeat. Each row counts as often as it stands there; Spark sums equal rows before the
    shuffle. Rows that differ only in columns listed in ``ignore`` are equal."""
    columns = new.columns
    compared = [c for c in columns if c not in ignore]
    # Of ignored columns any value does.
    others = [F.any_value(c).alias(c) for c in columns if c in ignore]
    signed = old.select(*columns).withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    net = signed.groupBy(*compared).agg(F.sum("_n").alias("_n"), *others).where("_n != 0")
    kind = F.when(F.col("_n") > 0, "insert").otherwise("delete")
    return net.select(kind.alias("_change_type"), *columns, F.explode(F.array_repeat(F.lit(0), F.abs("_n").cast("int")))).drop("col")


def apply_row_changes(old: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a feed without key to ``old``."""
    removed, added = (feed.where(F.col("_change_type") == kind).select(*old.columns) for kind in ("delete", "insert"))
    return old.exceptAll(removed).unionByName(added)
