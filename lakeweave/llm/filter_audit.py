"""What each quality filter of a chain removes, alone and after the others, in every order.

Documents stream in as micro-batches of files. Most filters judge a text by itself; one rejects
a text that a smaller document id has too, which only the whole table can tell. So a state per
text keeps the smallest id seen so far. When a smaller one arrives, the document that held the
place starts to fail that filter: its earlier entry is taken back from the counters of its part
and entered anew.

The counters hold how many documents of a part fail exactly which filters. This small table
answers every order of the filters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeweave.llm.storage import shared_folder
from lakeweave.sources.raw import path_exists

#: Micro-batches that a table's files are dealt to.
BATCHES = 4
#: Documents per entry of the state. Fewer cost more calls, more cost larger entries.
STATE_DOCUMENTS = 1000

_COUNTER = ["part", "failed", "good", "toxic"]
_COUNTER_DDL = "part string, failed int, good boolean, toxic boolean, documents bigint"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A, too few words; B, too few different words; C, too
    many capital letters; D, characters of code and markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


REPEATED = "E"  #: the filter that fails texts which a smaller document id has too


def _settle(rows: pd.DataFrame, repeated: int) -> pd.DataFrame:
    """Rows with the bit ``repeated`` set where their text has a smaller id among them."""
    smallest = rows.groupby("text")["doc_id"].transform("min")
    rows["failed"] = rows["failed"].where(~(rows["doc_id"] > smallest), rows["failed"] | repeated)
    return rows


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby([c for c in rows.columns if c != "documents"], dropna=False, as_index=False, sort=False)["documents"].sum()


def count_failures(documents: DataFrame, labels: DataFrame, filters: dict[str, Column], target: str, checkpoint: str, slots: int) -> None:
    """Drain a stream of ``documents`` (``doc_id``, ``text``, ``lang``) and add changes of the
    counters to the table at ``target``: part, the set of failed filters as bits (those of
    ``filters`` in order, then repeated text), whether labelled good or toxic, and documents
    gained or, if negative, lost.

    The state is dealt to ``slots`` entries. A document without an id never counts as repeated
    and makes no other text count so. Rows that repeat an id and its text count each.
    """
    repeated = 1 << len(filters)
    failed = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = documents.select(
        "doc_id",
        F.left(F.sha2(F.col("text"), 256), F.lit(32)).alias("text"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failed.cast("int").alias("failed"),
    )
    marked = judged.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text"), F.lit(slots)).alias("slot"),
        F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        "part",
        "failed",
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Copies that are sure to fail become one row each per part, without text and id, so
        that a text with very many copies sends few rows to its state."""
        for rows in batches:
            if len(rows):
                sure = _settle(rows, repeated)["failed"] >= repeated
                rows.loc[sure, ["text", "doc_id"]] = None, 0
                rows["documents"] = 1
                yield _combined(rows)

    def update(slot: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(batches, ignore_index=True).drop(columns="slot")
        old = pd.DataFrame(dict(zip(new.columns, state.get)) if state.exists else {c: [] for c in new.columns}).astype(new.dtypes)
        before = old.assign(documents=-old["documents"])
        rows = _settle(_combined(pd.concat([old, new], ignore_index=True)), repeated)
        first = rows[rows["text"].notna() & (rows["failed"] < repeated)]
        state.update(tuple(first[c].tolist() for c in first.columns))
        # Unchanged entries of the state cancel out.
        changes = _combined(pd.concat([before, rows], ignore_index=True)[[*_COUNTER, "documents"]])
        yield changes[changes["documents"] != 0]

    light = f"slot bigint, text string, doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_COUNTER_DDL}"
    held = f"text array<string>, doc_id array<bigint>, part array<string>, failed array<int>, good array<boolean>, toxic array<boolean>, documents array<bigint>"
    changes = (
        marked.mapInPandas(combine, light).groupBy("slot").applyInPandasWithState(update, _COUNTER_DDL, held, "update", GroupStateTimeout.NoTimeout)
    )

    def add(batch: DataFrame, number: int) -> None:
        # A batch that runs again replaces its own rows.
        batch.groupBy(*_COUNTER).agg(F.sum("documents").alias("documents")).write.mode("overwrite").parquet(f"{target}/batch={number}")

    query = changes.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


_REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def order_report(changes: DataFrame, names: str) -> DataFrame:
    """For each part, order of the filters and step in it, documents that are

    kept after it; removed by its filter; ``redundant``, failing it but removed earlier;
    failing it alone (``unique_fails``); removed though labelled good, or labelled toxic.
    ``shapley`` is what the filter removes summed over all orders, its fair share of the work.

    ``changes`` is what ``count_failures`` wrote, ``names`` the filters' letters in its order.
    """
    counters = changes.groupBy(*_COUNTER).agg(F.sum("documents").alias("documents"))

    def report(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        failed, documents = rows["failed"].to_numpy(), rows["documents"].to_numpy()
        good, toxic = documents * rows["good"].to_numpy(), documents * rows["toxic"].to_numpy()
        number = np.array([int(f).bit_count() for f in failed])
        share = documents * factorial(len(names)) // np.maximum(number, 1)
        found = []
        for order in permutations(range(len(names))):
            label, earlier = "".join(names[bit] for bit in order), np.zeros(len(rows), bool)
            for step, bit in enumerate(order, 1):
                fails = failed >> bit & 1 == 1
                now = fails & ~earlier
                redundant, alone = fails & earlier, fails & (number == 1)
                earlier = earlier | fails
                sums = [documents[~earlier], documents[now], documents[redundant], documents[alone], good[now], toxic[now], share[fails]]
                found.append((part[0], label, step, *(int(values.sum()) for values in sums)))
        return pd.DataFrame(found, columns=[field.split()[0] for field in _REPORT.split(", ")])

    # A part has one row per set of failed filters and labels.
    return counters.groupBy("part").applyInPandas(report, _REPORT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the documents table, per language."""
    path = f"{folder}/documents.parquet"
    table = spark.read.parquet(path)
    files = max(1, -(-len(table.inputFiles()) // BATCHES))
    # A stream takes a single file only as the match of a pattern; this one matches just it.
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(f"{path[:-1]}[{path[-1]}]")
    documents = stream.withColumn("text", F.coalesce("text", F.lit("")))
    filters = text_filters(F.col("text"))
    work = f"{shared_folder(spark)}/filter-audit-{uuid.uuid4().hex}"
    slots = max(1, table.count() // STATE_DOCUMENTS)
    count_failures(documents, spark.read.parquet(f"{folder}/labels.parquet"), filters, f"{work}/changes", f"{work}/stream", slots)
    if not path_exists(spark, f"{work}/changes"):
        return spark.createDataFrame([], _REPORT)
    return order_report(spark.read.schema(_COUNTER_DDL).parquet(f"{work}/changes"), "".join([*filters, REPEATED]))
