import datetime as dt
import itertools

from pyspark.sql import functions as F

from lakeweave.operators.history import current_versions, scd2_history, versions_as_of

T = [dt.datetime(2026, 1, d) for d in range(1, 8)]
SCHEMA = "k long, tracked string, other string, seq timestamp"


def history(df):
    return scd2_history(df, ["k"], "seq", ["tracked"])


def test_a_b_a_is_three_versions_and_untracked_updates_in_place(spark):
    rows = [(1, "A", "x", T[0]), (1, "A", "y", T[1]), (1, "B", "y", T[2]), (1, "A", "z", T[3])]
    h = sorted(history(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["__START_AT"])
    assert [(r.tracked, r.other, r["__START_AT"], r["__END_AT"]) for r in h] == [
        ("A", "y", T[0], T[2]),
        ("B", "y", T[2], T[3]),
        ("A", "z", T[3], None),
    ]


def test_null_transitions_and_ties(spark):
    rows = [
        (2, None, "a", T[0]),
        (2, None, "b", T[1]),
        (2, "C", "c", T[2]),
        (2, "C", "d", T[2]),
        (2, "D", "e", T[2]),
        (2, None, "f", T[3]),
    ]
    h = sorted(history(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["__START_AT"])
    assert [(r.tracked, r["__START_AT"], r["__END_AT"]) for r in h] == [(None, T[0], T[2]), ("D", T[2], T[3]), (None, T[3], None)]


def test_one_open_row_per_key_and_as_of(spark):
    rows = [(k, v, "o", T[i]) for k in range(5) for i, v in enumerate(["A", "B", "B", "C"][: k + 1])]
    h = history(spark.createDataFrame(rows, SCHEMA))
    assert current_versions(h).groupBy("k").count().filter("count != 1").count() == 0
    assert current_versions(h).count() == 5
    as_of = {r.k: r.tracked for r in versions_as_of(h, T[1] + dt.timedelta(hours=1)).collect()}
    assert as_of == {0: "A", 1: "B", 2: "B", 3: "B", 4: "B"}


def test_window_plan_has_one_exchange(spark):
    rows = [(k, "A", "o", T[i]) for k, i in itertools.product(range(3), range(3))]
    plan = history(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert history(spark.createDataFrame(rows, SCHEMA)).filter(F.col("__END_AT").isNull()).count() == 3
