"""Rows laid out in files so that a filter on any one of several keys skips most of them.

Each key's values are cut into ranges that hold equally many rows. The numbers of a row's ranges,
their bits taken in turns, are its place on a curve through all combinations of ranges (a Z-order
curve). Every file takes a stretch of the curve, which spans few ranges of each key, so the
minimum and maximum that Parquet keeps per file exclude most files.

The ranges come from a sample of the keys. Rows then go straight to their file: unlike range
partitioning, this does not run the query twice to find its own borders.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 5  #: each key is cut into 2 ** RANGE_BITS ranges
SAMPLE_ROWS = 20_000
ROWS_PER_FILE = 1_000_000
_FRACTIONS = 1 << 20


def _place(ranges: list, bit) -> object:
    """Interleave range numbers; ``bit`` takes one bit of a number."""
    return sum(bit(number, b) * (1 << (b * len(ranges) + k)) for b in range(RANGE_BITS) for k, number in enumerate(ranges))


def _range_of(key: Column, edges: list, low: int = 0) -> Column:
    """How many edges are not above the key, found by halving them."""
    if not edges:
        return F.lit(low)
    middle = len(edges) // 2
    return F.when(key < F.lit(edges[middle]), _range_of(key, edges[:middle], low)).otherwise(
        _range_of(key, edges[middle + 1 :], low + middle + 1)
    )


def along_curve(df: DataFrame, keys: list[str], like: DataFrame | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``df`` partitioned along a curve through ``keys`` and sorted by them, one partition per
    file. NULL keys count as smallest.

    ``like`` is a table with about the same distribution of keys that is cheaper to read, such
    as the stored one that ``df`` is derived from. Its sample decides how rows are laid out, never
    which rows there are.
    """
    known = (df if like is None else like).select(*keys)
    total = known.count()
    files = max(1, -(-total // rows_per_file))
    if files == 1:
        return df.repartition(1).sortWithinPartitions(*keys)
    sample = [tuple(row) for row in known.sample(min(1.0, SAMPLE_ROWS / total), seed=1).collect()]
    edges = []
    for values in zip(*sample):
        ordered = sorted(v for v in values if v is not None)
        # A frequent value takes several ranges' rows, and is one edge.
        edges.append(sorted({ordered[i * len(ordered) >> RANGE_BITS] for i in range(1, 1 << RANGE_BITS)}) if ordered else [])

    cells = 1 << (RANGE_BITS * len(keys))
    ranges = (tuple(0 if v is None else bisect_right(e, v) for v, e in zip(row, edges)) for row in sample)
    counts = Counter(_place(row, lambda number, b: number >> b & 1) for row in ranges)
    share = [counts[cell] / len(sample) for cell in range(cells)] if sample else [1 / cells] * cells
    before = [0.0, *accumulate(share)][:cells]

    numbers = [F.coalesce(F.when(F.col(key).isNull(), 0), _range_of(F.col(key), e)) for key, e in zip(keys, edges or [[]] * len(keys))]
    placed = df.withColumns({f"_range{k}": number for k, number in enumerate(numbers)})
    cell = _place([F.col(f"_range{k}") for k in range(len(keys))], lambda number, b: F.shiftright(number, b).bitwiseAND(1))
    # Rows of one cell spread evenly over the files that its share of all rows fills.
    fraction = F.pmod(F.xxhash64(*df.columns), F.lit(_FRACTIONS)) / _FRACTIONS
    position = F.element_at(F.lit(before), F.col("_cell") + 1) + F.element_at(F.lit(share), F.col("_cell") + 1) * fraction
    file = F.least(F.floor(position * files), F.lit(files - 1)).cast("int")
    dealt = placed.withColumn("_cell", cell.cast("int")).withColumn("_file", file)
    return dealt.repartitionById(files, "_file").sortWithinPartitions(*keys).select(*df.columns)
