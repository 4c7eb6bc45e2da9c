"""Runs and collapsed texts against a comparison of every word with every other. The texts are
made up for the tests."""

import random

from lakeweave.llm.periodic_runs import find_periodic_runs, run_digests

RANDOM = random.Random(11)
SCHEMA = "doc_id bigint, text string, runs string, key string, repetition string"


def expected_runs(words):
    """(start, period, length) of all runs."""
    smallest = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                smallest[start, end + period] = period
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in smallest.items())


def repetitive_text():
    words = RANDOM.choices("abcdefgh", k=RANDOM.randint(0, 20))
    for _ in range(RANDOM.randint(0, 5)):
        phrase = RANDOM.choices("abcd", k=RANDOM.randint(1, 9))
        # A phrase repeated, sometimes as part of a longer phrase that repeats too.
        part = (phrase * 9)[: RANDOM.randint(1, 9 * len(phrase))]
        words += part * RANDOM.choice([1, 1, 5]) + RANDOM.choices("abcdefgh", k=RANDOM.randint(0, 5))
    return " ".join(words)


def test_runs_equal_those_found_by_comparing_all_words(spark):
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "\ta b  a\nb a b a b ", "x " * 5000, *(repetitive_text() for _ in range(300))]
    rows = [(i, t, "r", "k", "y") for i, t in enumerate(texts)]
    found = find_periodic_runs(spark.createDataFrame([*rows, rows[7]], SCHEMA)).collect()
    assert len(found) == len(texts) + 1 and found[0].runs == "r"
    for row in found:
        words = (row.text or "").split()
        runs = [(run.start, run.period, run.length) for run in row.repetition.runs]
        assert runs == expected_runs(words), row.text
        repeats = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.repetition.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert row.repetition.n_words == len(words)


def test_long_run_inside_a_long_text(spark):
    words = [str(RANDOM.random()) for _ in range(30_000)]
    words[10_000:10_000] = words[9_000:10_000] * 4
    row = find_periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")).first()
    assert [tuple(run) for run in row.repetition.runs] == [(9000, 5000, 1000)]
    assert row.repetition.collapsed == " ".join(words[:10_000] + words[14_000:])


def test_digests_name_the_longest_run(spark):
    rows = [(1, "a b a b a b a b c c c c c c c c"), (2, "no run here"), (3, None)]
    first, second, third = run_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 8, 2, 4000)
    assert tuple(second)[1:6] == tuple(third)[1:6] == (0, None, None, None, None)
    assert third.runs_sha256 == second.runs_sha256 == third.collapsed_sha256
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
