"""The filter report against applying every order of the filters row by row, with files that
bring smaller ids later. The texts are made up for the tests."""

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from lakeweave.llm.filter_audit import count_failures, filter_interactions, order_report

RANDOM = random.Random(2)
SCHEMA = "doc_id bigint, text string, lang string"


def test_smaller_ids_take_back_earlier_entries(spark, tmp_path):
    rows = [(i, "".join(RANDOM.choices("ab#", k=RANDOM.randint(0, 2))), RANDOM.choice(["en", "fr", None])) for i in range(150)]
    rows += [(None, "a", "en"), (None, "a", "en"), rows[5], (rows[6][0], rows[6][1], "xx")]
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 150, 2)]
    # Later files hold smaller ids, and a file mixes few neighbours.
    rows.sort(key=lambda row: -(row[0] or 0) // 20)
    for number in range(0, len(rows), 15):
        spark.createDataFrame(rows[number : number + 15], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / f"in/{number:03d}"))
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", True).parquet(str(tmp_path / "in"))
        # Each call goes on from the checkpoint of the one before.
        count_failures(
            stream,
            spark.createDataFrame([*labels, labels[0]], "doc_id bigint, quality int, toxic int"),
            {"A": F.char_length("text") < 1, "D": F.col("text").contains("#")},
            str(tmp_path / "out"),
            str(tmp_path / "stream"),
            slots=3,
        )
    changes = spark.read.parquet(str(tmp_path / "out"))
    assert changes.where("documents < 0").count() > 0
    found = {tuple(row[:3]): tuple(row[3:]) for row in order_report(changes, "ADE").collect()}

    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    failed = [
        (lang or "", "".join(n for n, f in zip("ADE", (not text, "#" in text, i is not None and smallest[text] < i)) if f), marks.get(i, (0, 0)))
        for i, text, lang in rows
    ]
    expected, removals = {}, Counter()
    for part in {row[0] for row in failed}:
        for order in permutations("ADE"):
            for step in range(3):
                rest = [(f, m) for p, f, m in failed if p == part and not set(order[:step]) & set(f)]
                gone = [m for f, m in rest if order[step] in f]
                failing = [f for p, f, _ in failed if p == part and order[step] in f]
                removals[part, order[step]] += len(gone)
                expected[part, "".join(order), step + 1] = (
                    len(rest) - len(gone),
                    len(gone),
                    len(failing) - len(gone),
                    failing.count(order[step]),
                    sum(good for good, _ in gone),
                    sum(toxic for _, toxic in gone),
                )
    assert found == {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_table_of_one_file_and_empty_table(spark, tmp_path):
    long = " ".join(str(n) for n in range(250))
    rows = [(3, long, "en"), (1, long, "en"), (2, long + " $", "en"), (4, None, "en"), (5, long[:90], None)]
    labels = spark.createDataFrame([(3, 1, 0)], "doc_id bigint, quality int, toxic int")
    for name, kept in (("full", rows), ("empty", [])):
        folder = tmp_path / name
        labels.write.parquet(str(folder / "labels.parquet"))
        spark.createDataFrame(kept, SCHEMA).coalesce(1).write.parquet(str(folder / "documents.parquet"))
    report = filter_interactions(spark, str(tmp_path / "full"))
    assert report.count() == 2 * 120 * 5
    last = report.where("part = 'en' and filter_order = 'ABCDE'").orderBy("step").collect()
    assert [(row.kept, row.removed, row.good_lost) for row in last] == [(3, 1, 0), (3, 0, 0), (3, 0, 0), (2, 1, 0), (1, 1, 1)]
    assert filter_interactions(spark, str(tmp_path / "empty")).count() == 0
