"""Passages that repeat across documents, wherever they stand in a text.

Copied passages start and end anywhere, so lines do not delimit them. A paragraph here is a
stretch of successive word shingles that starts at any word, and its MinHash value is the
lowest hash among its shingles. Neighbouring stretches mostly share that value, so a text has few of
them. The shorter the stretch, the more surely copies with changed words still share a value:
a copy is found if twice as many successive words as a stretch has, less one, are unchanged.

Stretches collide where the words that start at their lowest shingle are equal. The document with
the smallest key keeps the passage. Every other one is aligned with it word by word
from there, over changed, added and missing words too, for as long as the Jaccard similarity
of both sides' shingles stays high enough. Passages that share a stretch form one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeweave.llm.components import connected_components
from lakeweave.llm.storage import written
from lakeweave.llm.words import UNSPACED, Words, chunks, find_words, range_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
STRETCH_WORDS = 15  #: finds every copy with 29 unchanged words in a row, and most with 20
MIN_PASSAGE_WORDS = 20  #: shorter passages are not reported
REACH = 4  #: stretches to look at beside a passage for what else belongs to it
MOST_CHANGED = 3  #: words in a row that may differ inside a passage
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE = "at int, until int, start int, end int"


def lowest_shingles(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which the lowest shingle of some stretch begins. ``values`` are the
    shingle hashes, ``first`` the number of each text's first word. ``size`` words must follow in the text."""
    if len(values) < 2 * size - 1:
        starts = np.zeros(0, np.int64)
    else:
        at = np.arange(len(values) - 2 * size + 2)
        at = at[at + 2 * size - 1 <= np.repeat(first[1:], np.diff(first))[at]]
        starts = _thinned(values, np.unique(at + np.lib.stride_tricks.sliding_window_view(values, size).argmin(axis=1)[at]), size)
    long_enough = np.diff(first) >= size
    return np.unique(np.concatenate((starts, first[:-1][long_enough], first[1:][long_enough] - size)))


def _thinned(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Where a text repeats a few words over and over, its lowest shingle comes again at once.
    Of such a series, two in each ``size`` words and the last one are enough."""
    if not len(starts):
        return starts
    opens = np.concatenate(([True], (np.diff(values[starts].view(np.int64)) != 0) | (np.diff(starts) >= size)))
    part = (starts - np.maximum.accumulate(np.where(opens, starts, 0))) // (size // 2)
    return starts[opens | np.append(opens[1:], True) | np.concatenate(([True], np.diff(part) != 0))]


def _characters(words: Words) -> np.ndarray:
    """Characters before each byte. They begin at bytes that do not look like 10xxxxxx."""
    return np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))


def split_stretches(texts: list[bytes], shingle_words: int, size: int) -> pd.DataFrame:
    """``size`` words from each lowest shingle of the texts, with their hash, and whether the text has
    them before. Those at the two ends of a text count too, so that whole copies need no search for their ends."""
    words = find_words(texts, UNSPACED, lower=True)
    shingles = np.full(len(words.hashes), _NEVER)
    at = np.arange(max(0, len(words.hashes) - shingle_words + 1))
    shingles[at] = range_hashes(words.hashes, at, at + shingle_words)
    start = lowest_shingles(shingles, words.first, size)
    owner, character = words.owner[start], _characters(words)
    before = character[words.text_start[owner]]
    table = pd.DataFrame(
        {
            "owner": owner,
            "at": start - words.first[owner],
            "until": start + size - words.first[owner],
            "start": character[words.start[start]] - before,
            "end": character[words.end[start + size - 1]] - before,
            "hash": range_hashes(words.hashes, start, start + size).view(np.int64),
        }
    )
    table["again"] = table.duplicated(["owner", "hash"])
    return table


def _stretches(texts: DataFrame, shingle_words: int, size: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch["text"]):
                table = split_stretches(chunk, shingle_words, size)
                table["key"] = batch["key"].to_numpy()[done + table.pop("owner").to_numpy(np.int64)]
                yield table
                done += len(chunk)

    return texts.mapInPandas(rows, f"key bigint, {_PLACE}, hash bigint, again boolean")


def aligned(own: np.ndarray, copy: np.ndarray, known: int, shingle_words: int, similarity: float) -> tuple[int, int]:
    """How many words of both sequences continue a passage of ``known`` equal words.

    Differences of up to ``MOST_CHANGED`` words are passed if a whole shingle of equal words follows
    and the passage so far keeps the Jaccard similarity of its shingles."""
    i = j = differing = 0
    segments, equal, reached = 1, known, (0, 0)
    skips = sorted(((a, b) for a in range(MOST_CHANGED + 1) for b in range(MOST_CHANGED + 1) if a or b), key=lambda s: (max(s), abs(s[0] - s[1])))
    while True:
        length = min(len(own) - i, len(copy) - j)
        differs = np.flatnonzero(own[i : i + length] != copy[j : j + length])
        n = int(differs[0]) if len(differs) else length
        i, j, equal = i + n, j + n, equal + n
        common = equal - (shingle_words - 1) * segments
        if common >= similarity * (common + differing):
            reached = i, j
        for a, b in skips:
            following = own[i + a : i + a + shingle_words]
            if len(following) == shingle_words and np.array_equal(following, copy[j + b : j + b + shingle_words]):
                break
        else:
            return reached
        i, j, segments = i + a, j + b, segments + 1
        differing += a + b + 2 * (shingle_words - 1)


def repeated_passages(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    min_words: int = MIN_PASSAGE_WORDS,
    stretch_words: int = STRETCH_WORDS,
) -> DataFrame:
    """One row per passage and document that shares it: ``key`` (an integer), ``start`` and ``length`` in
    characters, ``n_words``, ``component_id`` (equal for passages that share a stretch),
    ``first_id`` (the document that keeps it) and ``removed``. Passages that
    different documents keep can overlap; what is removed anywhere stays in an earlier document.

    Words are separated by ASCII white space, A to Z in lower case. Repeats inside one
    document alone are not reported. Rows with a NULL key are left out, rows that share a key
    count as one document, and NULL texts and those of fewer than ``min_words`` words have no passages.
    """
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
    stretches = written(_stretches(texts, shingle_words, stretch_words))
    copies = F.min("key").alias("first_id"), F.min_by("at", "key").alias("copy"), F.max("key").alias("last")
    shared = stretches.where("not again").groupBy("hash").agg(*copies).where("first_id <> last").drop("last")
    found = written(_numbered(stretches.drop("again").join(shared, "hash").withColumnRenamed("hash", "class")))
    runs = written(_joined(found, edges=True))
    beside = _beside(runs, texts, REACH * stretch_words, shingle_words, similarity)
    grown = written(_numbered(runs.drop("left", "right").unionByName(beside)))
    links = found.select("class", "lead").union(grown.select("class", "lead"))
    components = connected_components(links, "class", "lead")
    passages = _joined(grown).where(F.col("until") - F.col("at") >= min_words)
    return passages.join(components, F.col("class") == F.col("node"), "left").select(
        F.col("key").alias(key),
        F.col("start").cast("bigint"),
        (F.col("end") - F.col("start")).cast("bigint").alias("length"),
        (F.col("until") - F.col("at")).cast("bigint").alias("n_words"),
        F.coalesce("component", "class").alias("component_id"),
        "first_id",
        (F.col("first_id") != F.col("key")).alias("removed"),
    )


def _numbered(parts: DataFrame) -> DataFrame:
    """Parts with the number of the ``run`` they belong to: those of a document that touch or
    overlap and are kept by the same document. ``lead`` is the run's lowest class."""
    order = Window.partitionBy("key", "first_id").orderBy("at", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = parts.withColumn("opens", F.when(F.col("at") <= reached, 0).otherwise(1))
    runs = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")
    return runs.withColumn("lead", F.min("class").over(Window.partitionBy("key", "first_id", "run")))


def _joined(parts: DataFrame, edges: bool = False) -> DataFrame:
    """One row for each run. ``edges`` adds where its ends lie in the document that keeps it."""
    ends = [F.min("at").alias("at"), F.max("until").alias("until"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("class").alias("class")]
    if edges:
        ends.append(F.min(F.struct(F.col("at").alias("own"), "copy")).alias("left"))
        until = F.col("copy") + F.col("until") - F.col("at")
        ends.append(F.max(F.struct(F.col("until").alias("own"), until.alias("copy"))).alias("right"))
    return parts.groupBy("key", "first_id", "run").agg(*ends).drop("run")


def _beside(runs: DataFrame, texts: DataFrame, reach: int, shingle_words: int, similarity: float) -> DataFrame:
    """What lies next to the runs and continues the passage, in the document itself and in the
    one that keeps it."""
    sides = F.array(*(F.struct(F.lit(step).alias("step"), f"{side}.own", f"{side}.copy") for step, side in ((-1, "left"), (1, "right"))))
    edges = runs.where("key <> first_id").select("key", "first_id", "class", (F.col("until") - F.col("at")).alias("known"), F.inline(sides))
    edges = edges.where("step > 0 or (own > 0 and copy > 0)")
    asked = edges.select("key", "step", F.col("own").alias("edge")).union(edges.select("first_id", "step", "copy")).distinct()
    words = written(
        texts.join(asked.groupBy("key").agg(F.collect_list(F.struct("step", "edge")).alias("edges")), "key")
        .select("key", "text", F.col("edges.step").alias("steps"), F.col("edges.edge").alias("edges"))
        .mapInPandas(_words_beside(reach), "key bigint, step int, edge int, words array<int>, places array<int>")
        .dropDuplicates(["key", "step", "edge"])
    )
    pairs = edges.join(words.toDF("key", "step", "own", "own_words", "own_places"), ["key", "step", "own"]).join(
        words.toDF("first_id", "step", "copy", "copy_words", "copy_places"), ["first_id", "step", "copy"]
    )

    columns = ["key", "first_id", "class", "step", "known", "own", "own_words", "own_places", "copy", "copy_words", "copy_places"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, first_id, group, step, known, own, own_words, own_places, copy, copy_words, copy_places in batch.itertuples(index=False):
                lengths = aligned(own_words, copy_words, known, shingle_words, similarity)
                for document, edge, places, n in ((key, own, own_places, lengths[0]), (first_id, copy, copy_places, lengths[1])):
                    if n:
                        far, place = edge + step * n, places[n - 1]
                        rows.append((document, first_id, min(edge, far), max(edge, far), place, place, group))
            yield pd.DataFrame(rows, columns=["key", "first_id", "at", "until", "start", "end", "class"])

    return pairs.select(columns).mapInPandas(align, f"key bigint, first_id bigint, {_PLACE}, class bigint").distinct()


def _words_beside(reach: int):
    """Hashes of the words before or after each edge, the nearest first, and the characters at
    which they start or end."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch["text"]):
                rows, words = [], find_words(chunk, UNSPACED, lower=True)
                character, hashes = _characters(words), words.hashes.astype(np.uint32).view(np.int32)
                for i in range(len(chunk)):
                    row = batch.iloc[done + i]
                    low, high, before = words.first[i], words.first[i + 1], character[words.text_start[i]]
                    for step, edge in zip(row["steps"], row["edges"]):
                        if step < 0:
                            near = np.arange(low + edge - 1, max(low, low + edge - reach) - 1, -1)
                        else:
                            near = np.arange(low + edge, min(high, low + edge + reach))
                        near = near[near < high]
                        places = character[(words.start if step < 0 else words.end)[near]] - before
                        rows.append((row["key"], step, edge, hashes[near], places.astype(np.int32)))
                done += len(chunk)
                yield pd.DataFrame(rows, columns=["key", "step", "edge", "words", "places"])

    return look


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents of the table share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
