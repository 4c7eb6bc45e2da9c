"""Quality rules: named SQL predicates that split a dataset into valid and quarantined rows.

A rule passes only when its predicate is TRUE; FALSE and NULL both fail, so a NULL
quantity is quarantined rather than silently lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    @property
    def reason(self) -> str:
        return f"Failed expectation: {self.predicate}"


def _flag(rule: Rule) -> str:
    return f"_pass_{rule.name}"


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean column per rule, so valid and quarantined rows come from one pass."""
    return df.withColumns({_flag(r): r.passes() for r in rules})


def all_pass(rules: list[Rule]) -> Column:
    """Whether an evaluated row passes every rule."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.col(_flag(r))
    return cond


def valid_rows(evaluated: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows of an evaluated dataset passing every rule, rule columns dropped."""
    return evaluated.filter(all_pass(rules)).drop(*[_flag(r) for r in rules])


def quarantined_rows(evaluated: DataFrame, rules: list[Rule], clock: datetime) -> DataFrame:
    """Rows failing at least one rule, with the failed rules in rule order and the run's clock."""
    reasons = F.concat_ws("; ", *[F.when(~F.col(_flag(r)), F.lit(r.reason)) for r in rules])
    return (
        evaluated.filter(~all_pass(rules))
        .withColumn("quarantine_reasons", reasons)
        .withColumn("quarantined_at", F.lit(clock).cast("timestamp"))
        .drop(*[_flag(r) for r in rules])
    )


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep rows passing every rule."""
    return valid_rows(evaluate_rules(df, rules), rules)


def quarantine(df: DataFrame, rules: list[Rule], clock: datetime) -> DataFrame:
    """Keep rows failing any rule, annotated with reasons."""
    return quarantined_rows(evaluate_rules(df, rules), rules, clock)


def _totals(rules: list[Rule]) -> list[Column]:
    counts = []
    for i, r in enumerate(rules):
        counts += [F.count_if(r.passes()).alias(f"p{i}"), F.count_if(~r.passes()).alias(f"f{i}")]
    return counts


def rule_counts(df: DataFrame, rules: list[Rule], dataset: str) -> DataFrame:
    """Passed and failed row counts per rule, computed in one aggregation pass."""
    rows = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(r.name).alias("rule_name"),
                F.lit(r.predicate).alias("predicate"),
                F.col(f"p{i}").cast("long").alias("passed_records"),
                F.col(f"f{i}").cast("long").alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return df.agg(*_totals(rules)).select(F.inline(rows))


class RuleTally:
    """Counts per rule taken while the rows are written, without another scan.

    Watch rows only where no shuffle follows before the write: Spark may run the tasks
    before a shuffle again and would count their rows twice.
    """

    def __init__(self, rules: list[Rule], dataset: str):
        self.rules, self.dataset = rules, dataset
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, *_totals(self.rules))

    def counts(self, spark: SparkSession) -> DataFrame:
        """Like ``rule_counts``; waits for the write."""
        totals = self._seen.get
        rows = [(self.dataset, r.name, r.predicate, totals[f"p{i}"], totals[f"f{i}"]) for i, r in enumerate(self.rules)]
        return spark.createDataFrame(
            rows, "dataset string, rule_name string, predicate string, passed_records bigint, failed_records bigint"
        )
