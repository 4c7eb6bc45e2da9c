"""Benchmark passages in training documents, found by word n-grams.

The n-grams of all benchmark items form a hash set that is sent to every worker. Each
document is scanned once: windows whose hash is in the set are compared word for word with
the benchmark text, and the words that they cover count as hit. The set is built for a
bounded amount of benchmark text; a larger benchmark takes one pass over the documents for
each such part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.storage import stored
from lakeweave.llm.words import ALPHANUMERIC, chunks, find_words

NGRAM_WORDS = 13
PART_BYTES = 16 << 20  #: benchmark text whose n-grams one pass holds in a worker, about 100 MB
HIT_SHARE = 0.05  #: of a document's words, from which on it is contaminated
_RESULT = "n_words bigint, n_hit bigint, spans array<int>, items array<string>"


@dataclass
class NgramSet:
    """n-grams of benchmark items by length, sorted by hash."""

    text: bytes
    sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    items: np.ndarray

    @classmethod
    def build(cls, items: list[str], texts: list[bytes], ngram_words: int) -> NgramSet:
        words = find_words(texts, ALPHANUMERIC, lower=True)
        counts = np.diff(words.first)
        text, start, end = words.spaced()
        owner = words.owner
        sizes = {}
        for size in np.unique(np.minimum(counts[counts > 0], ngram_words)).tolist():
            at, hashes = words.windows(size)
            own = np.minimum(counts[owner[at]], ngram_words) == size
            at, hashes = at[own], hashes[own]
            order = np.argsort(hashes, kind="stable")
            at = at[order]
            sizes[size] = hashes[order], owner[at], start[at], end[at + size - 1]
        return cls(text, sizes, np.array(items, object))

    def scan(self, texts: list[bytes], spans: list, listed: list) -> pd.DataFrame:
        """Hit words and items of each text, added to those of earlier passes."""
        words = find_words(texts, ALPHANUMERIC, lower=True)
        text, start, end = words.spaced()
        owner = words.owner
        cover = np.zeros(len(start) + 1, np.int64)
        found: list[set[str]] = [set() if x is None else set(x) for x in listed]
        for first, earlier in zip(words.first, spans):
            if earlier is not None and len(earlier):
                np.add.at(cover, first + np.asarray(earlier[::2]), 1)
                np.add.at(cover, first + np.asarray(earlier[1::2]), -1)
        for size, (hashes, item, item_start, item_end) in self.sizes.items():
            at, own = words.windows(size)
            place = np.searchsorted(hashes, own)
            place[place == len(hashes)] = 0
            known = hashes[place] == own
            verified: dict[tuple[int, bytes], bool] = {}
            for i, low in zip(at[known].tolist(), place[known].tolist()):
                seen = owner[i], text[start[i] : end[i + size - 1]]
                if seen not in verified:
                    same = np.arange(low, np.searchsorted(hashes, hashes[low], "right"))
                    same = [k for k in same if self.text[item_start[k] : item_end[k]] == seen[1]]
                    found[seen[0]].update(x for x in self.items[item[same]] if x is not None)
                    verified[seen] = bool(same)
                if verified[seen]:
                    cover[i] += 1
                    cover[i + size] -= 1
        hit = np.cumsum(cover[:-1]) > 0
        runs = [np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b], [0])))) for a, b in zip(words.first, words.first[1:])]
        return pd.DataFrame(
            {
                "n_words": np.diff(words.first),
                "n_hit": np.array([(x[1::2] - x[::2]).sum() for x in runs], np.int64),
                "spans": [x.astype(np.int32) for x in runs],
                "items": [sorted(x) for x in found],
            }
        )


def _scanner(spark: SparkSession, part: NgramSet):
    shared = spark.sparkContext.broadcast(part)

    @F.pandas_udf(_RESULT)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, spans, items in batches:
            done, found = 0, [shared.value.scan([], [], [])]
            for chunk in chunks(text):
                own = slice(done, done + len(chunk))
                found.append(shared.value.scan(chunk, list(spans[own]), list(items[own])))
                done += len(chunk)
            yield pd.concat(found, ignore_index=True)

    return scan.asNondeterministic()


def without_words(text: Column | str, spans: Column | str) -> Column:
    """The text without the words in ``spans`` (word numbers, each first one included and
    each second one excluded) and what stands between them."""

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, runs in batches:
            yield pd.Series([_cut(t, r) for t, r in zip(texts, runs)], dtype=object)

    return cut(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), spans)


def _cut(text: bytes | None, runs) -> str | None:
    if text is None or runs is None or not len(runs):
        return None if text is None else text.decode(errors="replace")
    words = find_words([text], ALPHANUMERIC)
    pieces, done = [], 0
    for a, b in zip(runs[::2], runs[1::2]):
        pieces.append(text[done : words.start[a]])
        done = words.end[b - 1]
    return b"".join([*pieces, text[done:]]).decode(errors="replace")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    ngram_words: int = NGRAM_WORDS,
    result: str = "contamination",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``documents`` with a struct column ``result``: ``n_words``, ``n_hit``, ``spans`` (runs
    of hit words, see ``without_words``) and ``items`` (sorted ids, as text, of the items with
    a window in the document).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A to Z in
    lower case. A window is ``ngram_words`` consecutive words of an item; a shorter item is
    one window. A NULL text, on either side, has no words; items without an id mark words but
    are not listed. A column that is already called ``result`` is replaced.
    """
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.col(item).cast("string").alias("item"), F.col(text).cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    spans, listed = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        ngrams = NgramSet.build([r["item"] for r in rows], [bytes(r["text"]) for r in rows], ngram_words)
        scan = _scanner(documents.sparkSession, ngrams)
        documents = documents.withColumn(result, scan(F.col(text).cast("binary"), spans, listed))
        if parts > 1:
            documents = stored(documents)
        spans, listed = F.col(f"{result}.spans"), F.col(f"{result}.items")
    return documents


def is_contaminated(result: str = "contamination", share: float = HIT_SHARE) -> Column:
    """Whether hit words make up at least ``share`` of a document's words."""
    hit = F.col(f"{result}.n_hit")
    return (hit > 0) & (hit >= F.col(f"{result}.n_words") * F.lit(share).cast("decimal(10,6)"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document: counts, a digest of the items, and the verdict."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
