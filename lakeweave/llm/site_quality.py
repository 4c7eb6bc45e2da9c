"""Document quality from a classifier and from what is known of the document's site.

A classifier gives each document a probability of being good. Documents of one host, and of
one path on it, resemble each other, so their mean is evidence too, but a mean over few
documents is mostly noise. Hierarchical empirical Bayes weighs it: a path's mean is drawn
towards its host's, and a host's towards the global one, by a number of pseudo-documents
that is estimated from how much the means really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.storage import stored
from lakeweave.llm.words import UNSPACED, chunks, find_words

SAMPLE = 10_000  #: labelled documents that training uses at most
KEEP_SCORE = 0.5


def describe(texts: list[bytes]) -> np.ndarray:
    """Features of each text that tell prose from lists, shouting, symbols and repetition."""
    words = find_words(texts, UNSPACED, lower=True)
    raw = find_words(texts, UNSPACED).data
    counts = np.diff(words.first)
    owner = words.owner

    def per_word(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return (total[words.text_start[1:]] - total[words.text_start[:-1]]) / np.maximum(counts, 1)

    again = np.concatenate(([False], (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))) if len(owner) else np.zeros(0, bool)
    distinct = np.unique(np.column_stack((owner.astype(np.uint64), words.hashes)), axis=0)[:, 0].astype(np.int64)
    features = [
        np.log1p(counts),
        per_word((raw >= ord("A")) & (raw <= ord("Z"))),
        per_word((raw >= ord("0")) & (raw <= ord("9"))),
        per_word(np.isin(raw, list(b"#*$%&<>"))),
        per_word(np.isin(raw, list(b"|"))),
        per_word(np.isin(raw, list(b"!?"))),
        per_word(UNSPACED[raw]),
        np.bincount(owner, again, len(texts)) / np.maximum(counts, 1),
        np.bincount(distinct, minlength=len(texts)) / np.maximum(counts, 1),
    ]
    return np.column_stack([np.ones(len(texts)), *(np.minimum(f, 20) for f in features)])


@dataclass
class QualityModel:
    """Logistic regression on standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, texts: list[bytes], good: np.ndarray) -> QualityModel:
        features = np.concatenate([describe(chunk) for chunk in chunks(texts)]) if texts else describe([])
        centre = features.mean(axis=0) if texts else np.zeros(features.shape[1])
        spread = np.maximum(features.std(axis=0), 1e-3) if texts else np.ones(features.shape[1])
        centre[0], spread[0] = 0, 1
        model = cls(centre, spread, np.zeros(features.shape[1]))
        inputs = (features - centre) / spread
        for _ in range(30):
            p = 1 / (1 + np.exp(-inputs @ model.weights))
            slope = inputs.T @ (good - p) - model.weights
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(len(model.weights))
            model.weights = model.weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
        return model

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-((describe(texts) - self.centre) / self.spread) @ self.weights))


def train_on_labels(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", sample: int = SAMPLE
) -> QualityModel:
    """A model from up to ``sample`` labelled documents, chosen by a hash of the key. Rows
    whose label or key is NULL are not used."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(sample)
    # The sample size bounds both the broadcast and, with one text for each key, what is collected for training.
    rows = documents.select(key, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")).join(F.broadcast(chosen), key)
    rows = rows.groupBy(key, "label").agg(F.min("text").alias("text"))
    found = sorted((bytes(r["text"]), r["label"]) for r in rows.select("text", "label").toLocalIterator())
    return QualityModel.train([t for t, _ in found], np.array([y for _, y in found], float))


def classifier_score(model: QualityModel, text: str = "text") -> Column:
    """The classifier's probability that a text is good; NULL counts as empty."""

    @F.pandas_udf("double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(chunk) for chunk in chunks(batch)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return compute.asNondeterministic()(F.col(text).cast("binary"))


def prior_strength(groups: DataFrame, total: str, squares: str, n: str) -> float:
    """Pseudo-documents that a group's prior weighs, by the method of moments: the variance
    inside groups over the variance between their true means. ``groups`` has the sums,
    sums of squares and counts of the groups' members."""
    mean = F.col(total) / F.col(n)
    rows, members, inside, grand, between, uneven = groups.agg(
        F.count("*"),
        F.sum(n),
        F.sum(F.col(squares) - mean * F.col(total)),
        F.sum(total),
        F.sum(mean * F.col(total)),
        F.sum(F.col(n) * F.col(n).cast("double")),
    ).first()
    if not rows or members <= rows or rows < 2:
        return 1.0
    within = inside / (members - rows)
    spread = between - grand * grand / members - (rows - 1) * within
    scale = members - uneven / members
    return float(np.clip(within * scale / spread if spread > 0 else np.inf, 1.0, 1e6))


def score_with_sites(
    documents: DataFrame, model: QualityModel, host: Column | str = "source", path: Column | str = "lang", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key``, ``evidence`` (the classifier's probability), ``host_mean`` and ``path_mean``
    (shrunken means of the site's other documents), ``score`` and ``kept`` of every row.

    The score's log odds are the classifier's plus how far the path's mean is from the
    global one. A NULL host or path is a site of its own. Rows and keys may repeat; other
    columns are ignored.
    """
    named = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in (host, path)]
    scored = stored(documents.select(F.col(key).alias("key"), named[0].alias("host"), named[1].alias("path"), classifier_score(model, text).alias("evidence")))
    sums = [F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares"), F.count("*").alias("n")]
    paths = stored(scored.groupBy("host", "path").agg(*sums))
    hosts = paths.groupBy("host").agg(F.sum("total").alias("host_total"), F.sum("squares").alias("host_squares"), F.sum("n").alias("host_n"))
    host_prior = prior_strength(hosts, "host_total", "host_squares", "host_n")
    path_prior = prior_strength(paths, "total", "squares", "n")
    total, count = paths.agg(F.sum("total"), F.sum("n")).first()
    overall = min(max((total or 0) / (count or 1), 1e-6), 1 - 1e-6)

    own = F.col("evidence")
    host_mean = (F.col("host_total") - own + host_prior * overall) / (F.col("host_n") - 1 + host_prior)
    path_mean = (F.col("total") - own + path_prior * F.col("host_mean")) / (F.col("n") - 1 + path_prior)

    def log_odds(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.log(p / (1 - p))

    return (
        scored.join(paths.join(hosts, "host"), ["host", "path"])
        .withColumn("host_mean", host_mean)
        .withColumn("path_mean", path_mean)
        .withColumn("score", 1 / (1 + F.exp(-(log_odds(own) + log_odds(F.col("path_mean")) - log_odds(F.lit(overall))))))
        .select(F.col("key").alias(key), "evidence", "host_mean", "path_mean", "score", (F.col("score") >= KEEP_SCORE).alias("kept"))
    )


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the host and its language the path."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_with_sites(documents, train_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet")))
