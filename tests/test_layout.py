"""Files laid out along a curve: a filter on either key alone skips most of them."""

from pyspark.sql import functions as F

from lakeweave.sources.layout import along_curve


def test_either_key_skips_most_files(spark, tmp_path):
    # A tenth of the rows belong to one store, a twentieth to one product, some have no store.
    store = F.when(F.col("id") % 10 == 0, "7").when(F.col("id") % 97 == 0, None).otherwise((F.xxhash64("id") % 40).cast("string"))
    product = F.when(F.col("id") % 20 == 3, "1").otherwise((F.xxhash64("id", F.lit(1)) % 300).cast("string"))
    rows = spark.range(40_000).select(store.alias("store"), product.alias("product"), "id")
    path = str(tmp_path / "t")
    laid = along_curve(rows, ["store", "product"], rows_per_file=625)
    assert "rangepartitioning" not in laid._jdf.queryExecution().executedPlan().toString()
    laid.write.parquet(path)
    table = spark.read.parquet(path)
    assert table.exceptAll(rows).count() == 0 and table.count() == 40_000
    files = (
        table.groupBy("_metadata.file_path")
        .agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("store", "product") for f in (F.min, F.max)])
        .collect()
    )
    assert 50 < len(files) <= 64 and max(f.n for f in files) < 3 * 625
    for column in ("store", "product"):
        for value in ("7", "12", "150"):
            read = sum(f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files if f[f"min_{column}"] is not None)
            assert read <= len(files) * 0.35, (column, value, read)


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(None, 1), (2, None)], "a int, b int")
    assert sorted(map(str, along_curve(rows, ["a", "b"]).collect())) == sorted(map(str, rows.collect()))
    assert sorted(map(str, along_curve(rows, ["a", "b"], rows_per_file=1).collect())) == sorted(map(str, rows.collect()))
    assert along_curve(rows.limit(0), ["a", "b"]).count() == 0
