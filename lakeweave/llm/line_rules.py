"""Quality rules on documents, and on the lines that documents of one host share.

Boilerplate shows across documents: menus, notices and footers repeat all over a host.
Normalised lines are hashed, distinct documents are counted per host and line, and lines
above the limit are removed everywhere but in the first document that has them. A document
that keeps too few words is rejected. Only hashes and counts are shuffled, never text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.storage import stored
from lakeweave.llm.words import UNSPACED, byte_hashes, chunks, find_words, mix, range_hashes

MAX_DOCUMENTS = 50  #: distinct documents of a host that may share a line
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_LINE = "array<struct<hash:bigint,words:bigint>>"
_RESULT = f"n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lines {_LINE}"


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks of the hashes that occur twice or more under one owner."""
    _, place, count = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    return count[place] > 1


def measure(texts: list[bytes]) -> pd.DataFrame:
    """Counts of each text and the hashes of its distinct lines, lower-cased and with blanks
    evened out, with the words that all their occurrences hold."""
    words = find_words(texts, UNSPACED)
    data, first = words.data, words.first
    owner = words.owner
    # A character is counted at its first byte; the others look like 10xxxxxx.
    characters = _sums(((data & 0xC0) != 0x80) & UNSPACED[data], words.text_start)

    at, hashes = words.windows(WINDOW_WORDS)
    again = at[_repeated(owner[at], hashes)]
    cover = np.bincount(again, minlength=len(owner) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(owner) + 1)
    repeated = np.cumsum(cover[:-1]) > 0

    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    edges = np.searchsorted(words.start, np.concatenate((line_start, [len(data)])))
    filled = np.flatnonzero(np.diff(edges))
    line_owner = owner[edges[filled]]
    raw = byte_hashes(data, line_start[filled], line_end[filled]) ^ mix(line_owner.astype(np.uint64))
    distinct = np.unique(raw, return_index=True)[1]
    n = len(texts)

    lowered = find_words(texts, UNSPACED, lower=True)
    lines = pd.DataFrame(
        {
            "owner": line_owner,
            "hash": range_hashes(lowered.hashes, edges[filled], edges[filled + 1]).view(np.int64),
            "words": np.diff(edges)[filled],
        }
    )
    lines = lines.groupby(["owner", "hash"], as_index=False)["words"].sum()
    pairs = [{"hash": h, "words": w} for h, w in zip(lines["hash"].tolist(), lines["words"].tolist())]
    at = np.searchsorted(lines["owner"].to_numpy(), np.arange(n + 1))
    return pd.DataFrame(
        {
            "n_words": np.diff(first),
            "word_chars": characters,
            "n_symbols": _sums(np.isin(data, list(_SYMBOLS)), words.text_start),
            "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[distinct], minlength=n),
            "n_repeat_words": _sums(repeated, first),
            "lines": [pairs[a:b] for a, b in zip(at, at[1:])],
        }
    )


def measure_column(text: str) -> Column:
    """The result of ``measure`` for a text column, as a struct."""

    @F.pandas_udf(_RESULT)
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [measure(chunk) for chunk in chunks(batch)]
            yield pd.concat(parts, ignore_index=True) if parts else measure([])

    return compute.asNondeterministic()(F.col(text).cast("binary"))


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or too many words in passages that the text itself repeats."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def apply_line_rules(
    documents: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source", max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """One row per document: ``key``, counts, ``removed_words`` (in lines that more than
    ``max_documents`` documents of the host share, but for each line's first document),
    ``base_failed`` and ``kept``.

    Words are separated by ASCII white space; a NULL text has none and fails. Documents with
    a NULL host form one host. Rows that share a key count as one document of the host, but
    each has its own counts and verdict. Rows without a key never lose lines. Other columns
    are ignored.
    """
    measured = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            measure_column(text).alias("m"),
        )
    )
    lines = measured.where("key is not null").select("row", "key", "host", F.explode("m.lines").alias("line")).select("row", "key", "host", "line.*")
    # Lines in many rows are few, so only their documents are told apart.
    frequent = lines.groupBy("host", "hash").count().where(F.col("count") > max_documents).drop("count")
    common = (
        lines.join(frequent, ["host", "hash"])
        .groupBy("host", "hash")
        .agg(F.count_distinct("key").alias("n"), F.min("key").alias("first"))
        .where(F.col("n") > max_documents)
    )
    removed = (
        lines.join(common.drop("n"), ["host", "hash"])
        .where(F.col("key") != F.col("first"))
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"))
    )
    left = F.col("n_words") - F.col("removed_words")
    return (
        measured.select("row", "key", "m.*")
        .drop("lines")
        .join(removed, "row", "left")
        .drop("row")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", fails_base_rules(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS))
        .withColumnRenamed("key", key)
    )


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return apply_line_rules(spark.read.parquet(f"{folder}/documents.parquet"))
