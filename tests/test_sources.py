"""Parquet scans check their schema; the order sink bounds rows per file."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_purchases
from tillroll import jobs, schemas
from tillroll.sources.parquet import (
    TableReadError,
    load_shop_tables,
    read_shop_table,
    read_table,
    write_table,
)


def test_missing_table_names_the_path(spark, scratch):
    path = f"{scratch}/nowhere/purchases.parquet"
    with pytest.raises(TableReadError, match="nowhere/purchases.parquet"):
        read_table(spark, path, schemas.PURCHASES)


def test_wrong_column_type_is_an_error(spark, scratch):
    path = f"{scratch}/wrong-type"
    wrong = edge_purchases(spark).withColumn("quantity", F.col("quantity").cast("double"))
    wrong.write.mode("overwrite").parquet(path)
    with pytest.raises(TableReadError, match="quantity is double"):
        read_table(spark, path, schemas.PURCHASES)


def test_missing_column_is_an_error(spark, scratch):
    path = f"{scratch}/missing-column"
    edge_purchases(spark).drop("order_date").write.mode("overwrite").parquet(path)
    with pytest.raises(TableReadError, match="missing column order_date"):
        read_table(spark, path, schemas.PURCHASES)


def test_load_counts_every_stored_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["row_count"] for r in load_shop_tables(spark, folder).collect()}
    want = {name: pq.ParquetFile(f"{folder}/{name}.parquet").metadata.num_rows for name in got}
    assert got == want and set(got) == {"shoppers", "products", "purchases"}


def test_chunked_write_bounds_rows_per_file(spark, scratch, sf001):
    purchases = read_table(spark, f"{sf001}/purchases.parquet", schemas.PURCHASES)
    target = f"{scratch}/chunked"
    write_table(purchases.repartition(2), target, max_rows=7_000)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{target}/*.parquet")]
    assert max(sizes) <= 7_000
    assert sum(sizes) == purchases.count()
    back = read_table(spark, target, schemas.PURCHASES)
    assert back.exceptAll(purchases).count() == 0 and purchases.exceptAll(back).count() == 0


def test_a_new_table_replaces_the_rows_for_every_reader(spark, scratch, sf001):
    folder = f"{scratch}/written-twice"
    path = f"{folder}/purchases.parquet"
    for _ in range(2):
        jobs.write_orders_chunked(spark, sf001, out_dir=path)
    read_shop_table(spark, sf001, "products").write.parquet(f"{folder}/products.parquet")
    rows = read_shop_table(spark, sf001, "purchases").count()
    assert spark.read.parquet(path).count() == rows
    assert len(pd.read_parquet(path)) == rows
    assert duckdb.sql(f"SELECT * FROM '{path}/*.parquet'").shape[0] == rows
    batch, stream = (job(spark, folder).toPandas().sort_values("customer_id") for job in (jobs.customer_spend, jobs.streaming_customer_spend))
    assert batch["total_spend"].tolist() == pytest.approx(stream["total_spend"].tolist())
    # The earlier files are out of sight, but not lost.
    assert sum(len(pd.read_parquet(old)) for old in glob.glob(f"{path}/_replaced-*/*.parquet")) == rows


def test_a_table_can_be_rewritten_from_its_own_rows_and_survives_a_failed_run(spark, scratch):
    path = f"{scratch}/own-rows"
    write_table(edge_purchases(spark), path)
    write_table(read_table(spark, path, schemas.PURCHASES).filter("order_id <= 3"), path)
    assert read_table(spark, path, schemas.PURCHASES).count() == 3
    with pytest.raises(Exception, match="made to fail"):
        write_table(edge_purchases(spark).withColumn("quantity", F.raise_error(F.lit("made to fail")).cast("int")), path)
    assert read_table(spark, path, schemas.PURCHASES).count() == 3


def test_unreadable_file_names_the_path(spark, scratch):
    folder = f"{scratch}/garbled"
    os.makedirs(folder, exist_ok=True)
    # Made up for the test: bytes that are not a Parquet file.
    with open(f"{folder}/purchases.parquet", "wb") as handle:
        handle.write(b"not a parquet file at all")
    with pytest.raises(TableReadError, match="garbled/purchases.parquet"):
        read_table(spark, f"{folder}/purchases.parquet", schemas.PURCHASES)


def test_jobs_never_replace_their_own_input(spark, scratch, sf001):
    folder = f"{scratch}/shop-copy"
    for name in ("shoppers", "products", "purchases", "vocab"):
        read_shop_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    before = {r["table_name"]: r["row_count"] for r in jobs.load_shop_tables(spark, folder).collect()}
    assert jobs.report_suite(spark, folder, out_dir=folder).count() > 0
    for job in (jobs.dedupe_purchases, jobs.write_orders_chunked):
        for target in (folder, f"{folder}/purchases.parquet"):
            with pytest.raises(ValueError, match="overlaps"):
                job(spark, folder, out_dir=target)
    assert {r["table_name"]: r["row_count"] for r in jobs.load_shop_tables(spark, folder).collect()} == before
