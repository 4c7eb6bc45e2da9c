"""Intermediate results in the shared folder, and rows grouped inside a sorted partition."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lakeweave.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A single-machine session without one gets a private
    folder; on a cluster all executors must share it, so there it has to be configured."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = checkpoint_root(spark)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder, so that later steps neither repeat the work
    nor depend on one executor's disk."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches sorted by non-null ``keys``, cut anew so that no group spans two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        tail = len(batch) - int((batch[keys] == batch[keys].iloc[-1]).all(axis=1).sum())
        opens_group = held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()
        if tail or opens_group:
            yield pd.concat([*held, batch.iloc[:tail]], ignore_index=True)
            held = []
        held.append(batch.iloc[tail:])
    if held:
        yield pd.concat(held, ignore_index=True)


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a Parquet table: smaller, and later steps read only the columns
    they use. The table stays in the checkpoint folder."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
