"""Toxic spans in texts, tagged by a linear-chain conditional random field.

Labels say only which documents are toxic. Words that stand in many different contexts of
toxic documents and hardly in others become the labelled tokens, so that text copied between
toxic documents labels nothing. The field learns a weight for each known word and one for
each pair of neighbouring tags. Forward and backward passes give each word's probability of
being toxic; spans are runs of likely words, and a document's score is a logistic function
of its likely words, fitted to the document labels.

Training uses a bounded sample of labelled documents. Scoring reads every word, in chains of
up to ``CHAIN_WORDS``, with the passes of all chains of a chunk done together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.words import ALPHANUMERIC, Words, chunks, find_words

SAMPLE_PER_LABEL = 3000  #: documents of either label that training uses at most
CHAIN_WORDS = 64
TOXIC_SCORE = 0.3
_MIN_CONTEXTS = 3  #: in which a word must have been seen to get its own weight
_MIN_EVIDENCE = 20.0  #: log-likelihood ratio that makes a word a labelled token
_MIN_LIFT = 10.0  #: how much more frequent it must be in toxic documents
_STEPS = 60
_RESULT = "score double, spans array<struct<start:int,length:int>>"


class Chains:
    """Words of many texts laid out as columns of equal height, one chain each."""

    def __init__(self, words: Words):
        counts = np.diff(words.first)
        place = np.arange(len(words.start)) - np.repeat(words.first[:-1], counts)
        new = place % CHAIN_WORDS == 0
        self.row = place % CHAIN_WORDS
        self.column = np.cumsum(new) - 1
        self.shape = min(CHAIN_WORDS, counts.max(initial=0)), int(new.sum())
        self.filled = np.zeros(self.shape, bool)
        self.filled[self.row, self.column] = True

    def lay(self, values: np.ndarray) -> np.ndarray:
        grid = np.zeros(self.shape, values.dtype)
        grid[self.row, self.column] = values
        return grid


def marginals(scores: np.ndarray, filled: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each word, and expected counts of neighbouring tag pairs.

    ``scores`` are log odds of tag 1 by position and chain; ``links`` the 2x2 weights of tag
    pairs."""
    odds, move = np.exp(scores), np.exp(links)
    height = len(scores)
    forward = np.empty_like(odds)  # probability of tag 1 given the words so far
    if height:
        forward[0] = odds[0] / (1 + odds[0])
    for t in range(1, height):
        one = forward[t - 1]
        up = (move[0, 1] + one * (move[1, 1] - move[0, 1])) * odds[t]
        forward[t] = up / (up + move[0, 0] + one * (move[1, 0] - move[0, 0]))
    after = np.full_like(odds, 0.5)  # share of tag 1 in what the later words say
    pairs = np.zeros((2, 2))
    for t in range(height - 2, -1, -1):
        one, up = forward[t], odds[t + 1] * after[t + 1]
        down = 1 - after[t + 1]
        if_one, if_zero = move[1, 1] * up + move[1, 0] * down, move[0, 1] * up + move[0, 0] * down
        more = filled[t + 1]
        after[t] = np.where(more, if_one / (if_one + if_zero), 0.5)
        weight = more / (one * if_one + (1 - one) * if_zero)
        pairs += [
            [((1 - one) * move[0, 0] * down * weight).sum(), ((1 - one) * move[0, 1] * up * weight).sum()],
            [(one * move[1, 0] * down * weight).sum(), (one * move[1, 1] * up * weight).sum()],
        ]
    both = forward * after
    return both / (both + (1 - forward) * (1 - after)), pairs


@dataclass
class ToxicityModel:
    known: np.ndarray  #: sorted hashes of the words with a weight of their own
    weights: np.ndarray  #: of those words, and last of all others
    links: np.ndarray
    scale: np.ndarray  #: of the document score: constant, likeliest word, likely words

    def _numbers(self, words: Words) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(words.hashes), np.int64)
        place = np.searchsorted(self.known, words.hashes)
        place[place == len(self.known)] = 0
        return np.where(self.known[place] == words.hashes, place, len(self.known))

    def tag(self, words: Words) -> np.ndarray:
        """Probability of being toxic for each word."""
        if not len(words.start):
            return np.zeros(0)
        chains = Chains(words)
        scores = chains.lay(self.weights[self._numbers(words)])
        return marginals(scores, chains.filled, self.links)[0][chains.row, chains.column]

    def features(self, texts: list[bytes]) -> np.ndarray:
        words = find_words(texts, ALPHANUMERIC, lower=True)
        return _features(words, self.tag(words))

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        words = find_words(texts, ALPHANUMERIC, lower=True)
        tagged = self.tag(words)
        score = 1 / (1 + np.exp(-_features(words, tagged) @ self.scale))
        return pd.DataFrame({"score": score, "spans": _spans(words, tagged >= 0.5)})


def _features(words: Words, tagged: np.ndarray) -> np.ndarray:
    n = len(words.first) - 1
    top = np.zeros(n)
    np.maximum.at(top, words.owner, tagged)
    likely = np.bincount(words.owner, np.where(tagged >= 0.5, tagged, 0), n)
    return np.column_stack((np.ones(n), top, np.log1p(likely)))


def _spans(words: Words, toxic: np.ndarray) -> list[list[dict]]:
    """Runs of toxic words as character positions in their text."""
    spans: list[list[dict]] = [[] for _ in words.first[1:]]
    owner = words.owner
    marked = np.flatnonzero(toxic)
    if not len(marked):
        return spans
    # Characters begin at bytes that do not look like 10xxxxxx.
    character = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(owner[marked]) > 0)) + 1
    for run in np.split(marked, breaks):
        text = owner[run[0]]
        before, start, end = (int(character[x]) for x in (words.text_start[text], words.start[run[0]], words.end[run[-1]]))
        spans[text].append({"start": start - before, "length": end - start})
    return spans


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words and in how many different neighbourhoods (one word on either side) they stand."""
    pairs = []
    for chunk in chunks(texts):
        words = find_words(chunk, ALPHANUMERIC, lower=True)
        at, around = words.windows(3)
        around, one = np.unique(around, return_index=True)
        pairs.append((around, words.hashes[at[one] + 1]))
    around, middle = (np.concatenate([x[i] for x in pairs] or [np.zeros(0, np.uint64)]) for i in (0, 1))
    return np.unique(middle[np.unique(around, return_index=True)[1]], return_counts=True)


def _counts(words: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    place = np.minimum(np.searchsorted(found[0], words), max(len(found[0]) - 1, 0))
    return np.where(found[0][place] == words, found[1][place], 0) if len(found[0]) else np.zeros(len(words))


def train(toxic: list[bytes], clean: list[bytes], toxic_share: float) -> ToxicityModel:
    """A model from texts of either label; ``toxic_share`` is the share of toxic documents
    among all labelled ones, which the sample need not reflect."""
    by_label = [_contexts(toxic), _contexts(clean)]
    known = np.union1d(*(found[0][found[1] >= _MIN_CONTEXTS] for found in by_label))
    seen = [_counts(known, found) for found in by_label]
    total = [max(1, found[1].sum()) for found in by_label]
    lift = (seen[0] + 0.5) / total[0] / ((seen[1] + 0.5) / total[1])
    expected = [(seen[0] + seen[1]) * t / sum(total) for t in total]
    evidence = 2 * sum(s * np.log(np.maximum(s, 1e-9) / np.maximum(e, 1e-9)) for s, e in zip(seen, expected))
    marked = np.append((lift >= _MIN_LIFT) & (evidence >= _MIN_EVIDENCE), False)

    model = ToxicityModel(known, np.append(np.where(marked[:-1], 2.0, -2.0), -2.0), np.zeros((2, 2)), np.zeros(3))
    _fit_field(model, [*_tagged_chains(model, toxic, marked), *_tagged_chains(model, clean, np.zeros_like(marked))])
    inputs = np.concatenate([np.zeros((0, 3)), *(model.features(chunk) for part in (toxic, clean) for chunk in chunks(part))])
    is_toxic = np.arange(len(inputs)) < len(toxic)
    weight = np.where(is_toxic, toxic_share / max(1, len(toxic)), (1 - toxic_share) / max(1, len(clean)))
    for _ in range(25):  # Newton steps of a slightly regularised logistic regression
        p = 1 / (1 + np.exp(-inputs @ model.scale))
        slope = inputs.T @ (weight * (is_toxic - p)) - 1e-4 * model.scale
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(3)
        model.scale = model.scale + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def _tagged_chains(model: ToxicityModel, texts: list[bytes], marked: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Word numbers, tags and filled places of the chains of each chunk of texts."""
    for chunk in chunks(texts):
        words = find_words(chunk, ALPHANUMERIC, lower=True)
        if len(words.start):
            chains, numbers = Chains(words), model._numbers(words)
            yield chains.lay(numbers.astype(np.int32)), chains.lay(marked[numbers]), chains.filled


def _fit_field(model: ToxicityModel, parts: list[tuple[np.ndarray, ...]]) -> None:
    """Adam steps on the regularised likelihood of the tags."""
    size = len(model.weights)
    values = np.concatenate((model.weights, model.links.ravel()))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        slope = -0.05 * values
        for numbers, tags, filled in parts:
            chance, pairs = marginals(values[numbers], filled, values[size:].reshape(2, 2))
            slope[:size] += np.bincount(numbers[filled], (tags - chance)[filled], size)
            slope[size:] += np.bincount((2 * tags[:-1] + tags[1:])[filled[1:]], minlength=4) - pairs.ravel()
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values = values + 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.weights, model.links = values[:size], values[size:].reshape(2, 2)


def train_on_labels(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", sample: int = SAMPLE_PER_LABEL
) -> ToxicityModel:
    """A model from up to ``sample`` documents of either label, chosen by a hash of the key.
    Rows whose label or key is NULL are not used. Without labelled documents every word
    and document is taken for clean."""
    labels = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    # The sample size bounds both the broadcast and, with one text for each key, what is collected for training.
    rows = documents.select(key, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")).join(F.broadcast(chosen), key)
    rows = rows.groupBy(key, "label").agg(F.min("text").alias("text"))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in rows.select("label", "text").toLocalIterator():
        texts[row["label"]].append(bytes(row["text"]))
    return train(sorted(texts[1]), sorted(texts[0]), counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (character positions of toxic passages)
    for a text column. NULL and empty texts get the score of a text without toxic words."""

    @F.pandas_udf(_RESULT)
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.score(chunk) for chunk in chunks(batch)]
            yield pd.concat(parts, ignore_index=True) if parts else model.score([])

    return compute.asNondeterministic()(F.col(text).cast("binary"))


def in_held_out_fold(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~in_held_out_fold()))
    scored = documents.select("doc_id", in_held_out_fold().alias("held_out"), toxicity(model).alias("toxicity"))
    return scored.select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxicity.spans"
    )
