"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in few
bits are linked, and linked documents form a group.

The search is a hierarchical index. With at most ``distance`` differing bits, at least one
of ``distance + 1`` blocks of a fingerprint is untouched, and the same holds again for the
remaining bits; so the top nodes are the masked patterns of one block plus one sub-block,
dealt to tasks by pattern. Inside a node, fingerprints are sorted by their rank in Gray
order, neighbours share most bits, and runs of them form lower nodes with the pattern that
all members share. Differences between two shared patterns add up to a lower bound that
discards whole pairs of nodes; only the rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.components import connected_components
from lakeweave.llm.storage import stored, whole_groups
from lakeweave.llm.words import UNSPACED, chunks, find_words

SHINGLE_WORDS = 3
DISTANCE = 3
_SEED = 42
_RUN = 32  #: fingerprints in a lowest node
_BRANCH = 32  #: lowest nodes in the node above


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text: a bit is set if it is set in more than half of the XXH64
    hashes of the lower-cased shingles. Shorter texts are one shingle; none gives zero."""
    words = find_words(texts, UNSPACED, lower=True)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    result = np.zeros(len(texts), np.uint64)
    if not shingles.sum():
        return result
    text = np.repeat(np.arange(len(texts)), shingles)
    offset = np.concatenate(([0], np.cumsum(shingles)))
    head = words.first[text] + np.arange(offset[-1]) - offset[text]
    tail = head + np.minimum(counts[text], shingle_words) - 1
    spaced, start, end = words.spaced()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(spaced[a:b], _SEED) for a, b in zip(start[head].tolist(), end[tail].tolist())), np.dtype(">u8"), offset[-1]
    )
    filled = np.flatnonzero(shingles)
    # Few texts hold most shingles, so a sum per text beats one over all of them.
    for i in filled.tolist():
        own = hashes[offset[i] : offset[i + 1]]
        ones = np.zeros(64, np.int64)
        for part in range(0, len(own), 1 << 16):
            bits = np.unpackbits(own[part : part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.uint32)
        result[i] = np.packbits(2 * ones > len(own)).view(">u8")[0]
    return result


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [fingerprints(chunk, shingle_words) for chunk in chunks(batch)]
            yield pd.Series(np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64))

    return compute.asNondeterministic()(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _blocks(bits: list[int], parts: int) -> list[list[int]]:
    return [list(x) for x in np.array_split(bits, parts)]


def pattern_masks(distance: int) -> list[int]:
    """Masks of which at least one covers equal bits in any two fingerprints that differ in
    at most ``distance`` bits."""
    masks = []
    for block in _blocks(list(range(64)), distance + 1):
        rest = [b for b in range(64) if b not in block]
        for inner in _blocks(rest, distance + 1):
            masks.append(sum(1 << int(b) for b in [*block, *inner]))
    return masks


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the sequence where successors differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels after joining each left element with its right one."""
    parent = np.arange(len(labels))
    while True:
        a, b = parent[labels[left]], parent[labels[right]]
        if (a == b).all():
            return parent[labels]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


class _Nodes:
    """Runs of Gray-sorted fingerprints with the bits that all members share."""

    def __init__(self, values: np.ndarray, size: int):
        self.start = np.arange(0, len(values), size)
        self.pattern = np.bitwise_and.reduceat(values, self.start)
        self.shared = ~(np.bitwise_or.reduceat(values, self.start) ^ self.pattern)

    def bound(self, a, b) -> np.ndarray:
        """Bits in which any member of ``a`` differs from any member of ``b``, at least."""
        return np.bitwise_count((self.pattern[a] ^ self.pattern[b]) & self.shared[a] & self.shared[b])


def link_close(values: np.ndarray, distance: int) -> np.ndarray:
    """Labels that are equal for fingerprints connected by steps of at most ``distance``
    bits. Node pairs that are already connected are not compared again."""
    n = len(values)
    order = np.argsort(gray_rank(values), kind="stable")
    values = values[order]
    labels = np.arange(n)
    if n <= _RUN:
        left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
        labels = _merge(labels, left, right)
    else:
        low, high = _Nodes(values, _RUN), _Nodes(values, _RUN * _BRANCH)
        padded = np.concatenate((values, np.zeros(-n % _RUN, np.uint64))).reshape(-1, _RUN)
        for a in range(len(high.start)):
            for b in a + np.flatnonzero(high.bound(a, np.arange(a, len(high.start))) <= distance):
                spans = [slice(high.start[x], high.start[x] + _RUN * _BRANCH) for x in (a, b)]
                if len({*np.unique(labels[spans[0]]), *np.unique(labels[spans[1]])}) == 1:
                    continue
                i, j = (np.arange(x * _BRANCH, min((x + 1) * _BRANCH, len(low.start))) for x in (a, b))
                i, j = (x.ravel() for x in np.meshgrid(i, j, indexing="ij"))
                near = (low.bound(i, j) <= distance) & (i <= j)
                i, j = i[near], j[near]
                pair, x, y = np.nonzero(np.bitwise_count(padded[i][:, :, None] ^ padded[j][:, None, :]) <= distance)
                left, right = i[pair] * _RUN + x, j[pair] * _RUN + y
                real = (left < n) & (right < n)
                labels = _merge(labels, left[real], right[real])
    result = np.empty(n, np.int64)
    result[order] = order[labels]
    return result


def _link_patterns(distance: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["mask", "pattern"]):
            mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
            values, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
            new = np.flatnonzero((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])) + 1
            start = np.concatenate(([0], new))
            size = np.diff(np.concatenate((start, [len(rows)])))
            pairs = start[size == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            left, right = [ids[pairs]], [ids[pairs + 1]]
            for at, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
                labels = link_close(values[at : at + n], distance)
                moved = np.flatnonzero(labels != np.arange(n))
                left.append(ids[at + moved])
                right.append(ids[at + labels[moved]])
            yield pd.DataFrame({"left": np.concatenate(left), "right": np.concatenate(right)})

    return link


def near_duplicate_groups(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
    also: Sequence[str] = (),
) -> DataFrame:
    """``key``, the columns ``also``, ``fingerprint`` and ``component_id`` of every row of
    ``documents``.

    ``component_id`` is the smallest key reachable over fingerprints that differ in at most
    ``distance`` bits, the row's own included. Texts without words (NULL, empty, blanks) have
    fingerprint zero and are linked like any other. Rows with a NULL key belong to the group
    of their fingerprint, which is NULL if no row with a key has it. Other columns are
    ignored; repeated rows stay.
    """
    prints = stored(documents.select(key, *also, fingerprint_column(text, shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first_id"))
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in pattern_masks(distance)])
    patterns = (
        distinct.where(F.col("first_id").isNotNull())
        .select("fingerprint", "first_id", F.posexplode(masks).alias("mask", "bits"))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("pattern"), "fingerprint", "first_id")
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern")
    )
    links = patterns.mapInPandas(_link_patterns(distance), "left bigint, right bigint")
    components = connected_components(links, "left", "right")
    groups = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(key, *also, "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one that names it.

    Rows are told apart by key and text, so a unique text stays although its key also belongs
    to a copy. Of rows that share the group's key one stays. Rows with a NULL key stay where no
    row of their group has one. ``options`` are those of ``near_duplicate_groups``.
    """
    content = F.xxhash64(text)
    rows = documents.select(key, text, content.alias("content"))
    groups = stored(near_duplicate_groups(rows, text, key, also=["content"], **options).withColumnRenamed(key, "named"))
    named = F.col("named").eqNullSafe(F.col("component_id"))
    copies = groups.where(~named).select("named", F.col("content").alias("copied"))
    kept = documents.join(copies, documents[key].eqNullSafe(copies["named"]) & (F.xxhash64(documents[text]) == copies["copied"]), "left_anti")
    shared = groups.where(named & F.col("named").isNotNull()).groupBy("named").count().where("count > 1").select(F.col("named").alias(key))
    if shared.isEmpty():
        return kept
    return kept.join(shared, key, "left_anti").unionByName(kept.join(shared, key, "left_semi").dropDuplicates([key])).select(documents.columns)


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
