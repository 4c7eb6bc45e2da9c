"""Stretches of text that repeat the same few words over and over, and texts without them.

A run is a longest stretch of words with a period: words that far apart are equal. Runs of at
least four periods and six words are found through a grammar of each text:

1. Re-Pair the words: the most frequent pair of neighbours becomes a symbol of its own, again
   and again, until no pair is frequent. Every pair of words inside a run of four periods
   occurs three times or more, so rarer pairs need no symbol. Pairs that do not touch are
   replaced in one step.
2. Each symbol stands for two shorter ones. Runs that cross the border between them are found
   once, at the symbol's first place, and hold at all of its places. What remains of a text is
   joined by a balanced tree of further borders, each with one place.
3. Every run crosses the border of the smallest symbol that holds it, and is found whole there.
   Parts of it found in smaller symbols lie within it and are dropped.

All texts of a chunk are worked on together with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweave.llm.words import UNSPACED, chunks, find_words, mix

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Occurrences that a pair of neighbours has at least inside a run.
FREQUENT = LEAST_PERIODS - 1
#: Border and period combinations examined at once.
BLOCK = 1 << 21
_PRIMES = ((2147483647, 1000003), (2147483629, 998244353))


@dataclass
class Borders:
    """Places where two neighbouring stretches ``[begin, middle)`` and ``[middle, end)`` meet."""

    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    def __getitem__(self, chosen) -> Borders:
        return Borders(self.begin[chosen], self.middle[chosen], self.end[chosen])


class Comparison:
    """Compares stretches of one sequence by hashes modulo two primes."""

    def __init__(self, symbols: np.ndarray):
        self._tables = []
        for prime, base in _PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(symbols):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            sums = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum((symbols + 1) % prime * powers[: len(symbols)] % prime, out=sums[1:])
            self._tables.append((prime, powers, sums % prime))

    def equal(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` symbols from ``first`` on equal those from ``second`` on, which
        is no smaller."""
        same = np.ones(len(first), bool)
        for prime, powers, sums in self._tables:
            moved = (sums[first + length] - sums[first]) % prime * powers[second - first] % prime
            same &= moved == (sums[second + length] - sums[second]) % prime
        return same

    def _longest(self, holds, limit: np.ndarray) -> np.ndarray:
        """The largest length up to ``limit`` for which ``holds`` is true."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low

    def extend(self, first: np.ndarray, second: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch of ``[begin, end)`` around ``first`` and ``second`` that keeps
        their distance as its period."""
        after = self._longest(lambda n: self.equal(first, second, n), end - second)
        before = self._longest(lambda n: self.equal(first - n, second - n, n), first - begin)
        return first - before, second + after


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, one list after another."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def repair(symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, Borders]]]:
    """Re-Pair sequences laid end to end; ``opens`` marks their first symbols.

    Returns where the remaining symbols begin, and for each step the numbers of the new symbols
    and the borders within them, one entry per place.
    """
    size = len(symbols)
    place = np.arange(size)
    end, begin_of_last = place + 1, place.copy()  # where a symbol ends, by its first word; where it begins, by its last
    rank = np.zeros(size + 1, np.int64)
    merged = np.zeros(size, bool)
    closes = np.append(opens[1:], True)
    at, steps, known = place, [], int(symbols.max(initial=-1)) + 1
    while True:
        # A pair that is rare stays rare until one of its symbols changes, so only pairs that
        # were frequent or are new are counted.
        at = at[~closes[end[at] - 1]]
        pairs, _ = pd.factorize(symbols[at] << 32 | symbols[end[at]])
        uses = np.bincount(pairs, minlength=1)
        frequent = uses[pairs] >= FREQUENT
        at, pairs = at[frequent], pairs[frequent]
        if not len(at):
            return np.flatnonzero(~merged), steps
        # Of overlapping pairs the most frequent one goes first; in a repeated symbol, every other.
        own = uses[pairs] * (len(uses) + 1) + pairs + 1
        rank[at] = own
        left = np.where(opens[at], size, begin_of_last[at - 1])
        order = np.arange(len(at))
        goes_on = np.concatenate([[False], (left[1:] == at[:-1]) & (own[1:] == own[:-1])])
        offset = order - np.maximum.accumulate(np.where(goes_on, 0, order))
        chosen = (offset % 2 == 0) & (rank[left] <= own) & (rank[end[at]] <= own)
        rank[at] = 0
        names, _ = pd.factorize(own[chosen])
        first = at[chosen]
        second = end[first]
        stop = end[second]
        steps.append((names, Borders(first, second, stop)))
        symbols[first] = known + names
        known += int(names.max()) + 1
        end[first], begin_of_last[stop - 1], merged[second] = stop, first, True
        before = begin_of_last[first[~opens[first]] - 1]
        at = np.union1d(at, before)
        at = at[~merged[at]]


def joining_borders(begin: np.ndarray, first: np.ndarray) -> Borders:
    """The borders of a balanced binary tree over the remaining symbols of each text.
    ``first`` holds the first word of each text, and the number of words."""
    edges = np.searchsorted(begin, first)
    count = np.diff(edges)
    place = _expand(np.zeros(len(count), np.int64), count)
    inner = np.flatnonzero(place)
    place, total = place[inner], np.repeat(count, count)[inner]
    reach = place & -place
    starts = np.append(begin, first[-1])
    return Borders(starts[inner - reach], starts[inner], starts[inner + np.minimum(reach, total - place)])


class PairPlaces:
    """Where each frequent pair of neighbouring words occurs."""

    def __init__(self, symbols: np.ndarray, opens: np.ndarray):
        pairs, _ = pd.factorize(symbols[:-1] << 32 | symbols[1:])
        pairs[opens[1:]] = -1
        uses = np.bincount(pairs + 1)
        pairs[uses[pairs + 1] < FREQUENT] = -1
        self.size = len(symbols)
        self.pair = np.append(pairs, -1)
        self.keys = np.sort(pairs[pairs >= 0] * self.size + np.flatnonzero(pairs >= 0))

    def between(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First entry and number of entries of ``keys`` for other places of the pair at
        ``at``, from ``low`` to ``high``."""
        pair = self.pair[at]
        begin = np.searchsorted(self.keys, pair * self.size + low)
        count = np.searchsorted(self.keys, pair * self.size + high, "right") - begin
        return begin, np.where(pair >= 0, np.maximum(count, 0), 0)


def crossing_runs(borders: Borders, places: PairPlaces, words: Comparison) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs across the borders, cut off at their ends: number of the border, start, end, period.

    A run of four periods has two on one side of the border. So the pair of words beside the
    border is there again one period away, and the period beside the border equals the next.
    """
    middle = borders.middle
    for side in (1, -1):
        if side > 0:
            usable = np.flatnonzero(borders.end - middle >= LEAST_WORDS // 2)
            at = middle[usable]
            first, count = places.between(at, at + 1, at + (borders.end[usable] - at) // 2)
        else:
            usable = np.flatnonzero(middle - borders.begin >= LEAST_WORDS // 2)
            at = middle[usable] - 2
            first, count = places.between(at, at - (middle[usable] - borders.begin[usable]) // 2, at - 1)
        usable, at, first, count = (values[count > 0] for values in (usable, at, first, count))
        ends = np.cumsum(count)
        done = 0
        while done < len(count):
            block = slice(done, max(done + 1, int(np.searchsorted(ends, ends[done] - count[done] + BLOCK, "right"))))
            done = block.stop
            border = np.repeat(usable[block], count[block])
            period = side * (places.keys[_expand(first[block], count[block])] % places.size - np.repeat(at[block], count[block]))
            one = middle[border] if side > 0 else middle[border] - period
            other = middle[border] + period if side > 0 else middle[border]
            compared = one if side > 0 else one - period
            twice = words.equal(compared, compared + period, period)
            border, period, one, other = border[twice], period[twice], one[twice], other[twice]
            start, end = words.extend(one, other, borders.begin[border], borders.end[border])
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            yield border[long], start[long], end[long], period[long]


def _smallest_period(where: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which runs to keep so that each stretch stands once, with its smallest period."""
    order = np.lexsort((period, end, start, where))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(where[order]) != 0) | (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0)
    return order[fresh]


def find_runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, by start and period, in texts laid end to end.

    ``symbols`` are numbers that no two texts share; ``first`` holds where each text begins,
    and the number of words.
    """
    nothing = np.zeros(0, np.int64)
    if len(symbols) < LEAST_WORDS:
        return nothing, nothing, nothing
    opens = np.zeros(len(symbols) + 1, bool)
    opens[first] = True
    opens = opens[:-1]
    places, words = PairPlaces(symbols, opens), Comparison(symbols)
    begin, steps = repair(symbols.copy(), opens)
    found = [(nothing, nothing, nothing)]
    for names, borders in [*steps, (None, joining_borders(begin, first))]:
        once = borders
        if names is not None:
            _, chosen = np.unique(names, return_index=True)
            once = borders[chosen]
            order = np.argsort(names, kind="stable")
            uses = np.bincount(names)
            listed = np.cumsum(uses) - uses
        for border, start, end, period in crossing_runs(once, places, words):
            kept = _smallest_period(border, start, end, period)
            border, start, end, period = border[kept], start[kept], end[kept], period[kept]
            if names is not None:
                # The same stretches at every place of the symbol.
                everywhere = borders.begin[order[_expand(listed[border], uses[border])]]
                moved = everywhere - np.repeat(once.begin[border], uses[border])
                start, end, period = (np.repeat(values, uses[border]) for values in (start, end, period))
                start, end = start + moved, end + moved
            found.append((start, end, period))
    start, end, period = map(np.concatenate, zip(*found))
    # A stretch that lies within another one of its period is a part of that run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(end + period * (len(symbols) + 1))
    whole = np.ones(len(start), bool)
    whole[1:] = end[1:] + period[1:] * (len(symbols) + 1) > reached[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    kept = _smallest_period(np.zeros_like(start), start, end, period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _examined(texts: list[bytes]) -> Iterator[tuple[int, list[dict], bytes]]:
    """Number of words, runs and collapsed form of each text."""
    words = find_words(texts, UNSPACED)
    symbols, _ = pd.factorize(words.hashes ^ mix(words.owner.astype(np.uint64) + np.uint64(1)))
    start, end, period = find_runs(symbols, words.first)
    dropped = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    spaced, _, _ = words.spaced()
    lengths = words.end - words.start + 1
    content = np.frombuffer(spaced, np.uint8)[np.repeat(kept, lengths)].tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths * kept)])[words.first]
    edges = np.searchsorted(start, words.first)
    for number in range(len(texts)):
        base, runs = int(words.first[number]), slice(edges[number], edges[number + 1])
        listed = [
            {"start": int(s) - base, "length": int(e - s), "period": int(p)} for s, e, p in zip(start[runs], end[runs], period[runs])
        ]
        yield int(words.first[number + 1]) - base, listed, content[ends[number] : max(ends[number], ends[number + 1] - 1)]


_RESULT = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


def find_periodic_runs(documents: DataFrame, text: str = "text", result: str = "repetition") -> DataFrame:
    """``documents`` with a column ``result``: the text's ``n_words``, its ``runs`` (``start``,
    ``length`` and ``period`` in words, by start and period) and the ``collapsed`` text.

    The collapsed text keeps the first period of each run and drops the words that repeat it;
    words are joined by one blank. Words are separated by ASCII white space. A NULL or empty
    text has no words and no runs. All rows and columns stay; a column called ``result`` is
    replaced.
    """

    @F.pandas_udf(_RESULT)
    def repetition(texts: pd.Series) -> pd.DataFrame:
        rows = [row for chunk in chunks(texts) for row in _examined(chunk)]
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    found = documents.withColumn(result, repetition(F.col(text).cast("binary")))
    return found.withColumn(result, F.col(result).withField("collapsed", F.col(f"{result}.collapsed").cast("string")))


def run_digests(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one, and hashes of all runs and of the
    collapsed text. Among runs of equal length the first counts, then that of smallest period."""
    found = find_periodic_runs(documents.select(F.col(key).alias("key"), F.col(text).alias("text")))
    runs = F.col("repetition.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("key").alias(key),
        F.size(runs).cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2(F.col("repetition.collapsed"), 256).alias("collapsed_sha256"),
    )
