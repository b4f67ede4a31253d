"""Structured Streaming jobs over a growing purchase folder.

New Parquet files in the purchase folder are read as a stream under the
declared schema. Every job keeps its progress in a checkpoint folder and can
be stopped and restarted at any time.

Result tables are change logs: each micro-batch writes the rows it changed
into its own ``batch_id=<n>`` partition, replacing that partition if the
batch is replayed after a failure. The current result is the latest row per
key (:func:`latest_rows`). Writes are proportional to the changes of a
batch. Once in :data:`WHOLE_EVERY` batches the whole current result is stored
too, in a ``_whole`` folder that readers of the change log pass over, so the
current result is always put together from a bounded number of batches.

Aggregates without a watermark keep every key in state, as late rows must
count at any delay, so the jobs keep state in the RocksDB state store (off
the JVM heap) unless the session has chosen a store of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.calendar import order_day, wall_clock_micros, year_month
from tillroll.functions.money import line_revenue

# Groups that a product's purchases are dealt to before they meet the catalogue.
PRODUCT_SPLITS = 8
# Batches of a change log after which its whole current result is stored again.
WHOLE_EVERY = 50
ALERTS = T.StructType(
    [*schemas.ARRIVALS[:4].fields, schemas.ARRIVALS["quantity"], T.StructField("usual_quantity", T.DoubleType())]
)
_EPOCH = "1970-01-01 00:00:00"


def purchase_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = schemas.PURCHASES,
) -> DataFrame:
    """New Parquet files of ``folder`` matching ``file_glob``, read under ``schema``."""
    use_disk_state(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, table: str, max_files_per_trigger: int | None = None, schema: T.StructType = schemas.PURCHASES
) -> DataFrame:
    """A purchase table read as a stream, whether it is one Parquet file or a folder of them.

    A folder streams every Parquet file added to it; a single file is
    streamed from its parent folder, matching its own name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return purchase_stream(spark, table, "*.parquet", max_files_per_trigger, schema)
    return purchase_stream(spark, path.getParent().toString(), path.getName(), max_files_per_trigger, schema)


def priced_stream(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static inner join of purchases with every listing of their product.

    Streams run without adaptive execution, so nothing else would split a
    product that very many purchases share: each product's purchases are dealt
    to ``PRODUCT_SPLITS`` groups, and every listing is joined once in each.
    """
    group = F.pmod(F.xxhash64("order_id"), F.lit(PRODUCT_SPLITS)).cast("int")
    groups = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SPLITS - 1)))
    listings = products.select("product_id", "category", "price", groups.alias("_group"))
    joined = stream.withColumn("_group", group).join(listings, ["product_id", "_group"]).drop("_group")
    return joined.withColumn("line_revenue", line_revenue())


def wall_clock_as_instant(ntz: Column | str) -> Column:
    """A zone-less time as the instant with the same UTC wall clock (for watermarks)."""
    return F.timestamp_micros(wall_clock_micros(ntz))


def instant_as_wall_clock(ltz: Column | str) -> Column:
    """Inverse of :func:`wall_clock_as_instant`."""
    col = F.col(ltz) if isinstance(ltz, str) else ltz
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH).cast("timestamp_ntz"))


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store itself.

    These jobs keep every key (customers, order ids) in state; the default
    store holds all of it on the JVM heap. A checkpoint keeps the store it was
    started with, so this only affects new checkpoints.
    """
    if _STATE_STORE not in spark.conf.getAll:
        spark.conf.set(_STATE_STORE, _ROCKSDB_STORE)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches written to ``folder``, latest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")), reverse=True)


def _last_whole(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The last batch (below ``before``) with which the whole result was stored completely."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    stored = (i for i in _batches(spark, f"{folder}/_whole") if before is None or i < before)
    return next((i for i in stored if fs.exists(path(f"{folder}/_whole/batch_id={i}/_SUCCESS"))), None)


def change_log_sink(folder: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's changed rows to its own partition.

    Every ``WHOLE_EVERY`` batches it also stores the latest row of every key. A
    batch that is replayed writes both anew, from the batches before it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, folder, batch_id)
        if (batch_id + 1) % WHOLE_EVERY == 0:
            values = [name for name in batch.columns if name not in keys]
            whole = latest_rows(batch.sparkSession, folder, keys, values, batch.schema, whole_before=batch_id)
            _write_batch(whole, f"{folder.rstrip('/')}/_whole", batch_id)

    return sink


def _read_log(spark: SparkSession, folder: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """The batches of a change log (those later than ``after``); empty when there are none."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
    batches = _batches(spark, folder)
    paths = [folder] if after is None else [f"{folder}/batch_id={i}" for i in batches if i > after]
    if batches and paths:
        return spark.read.schema(with_batch).option("basePath", folder).parquet(*paths)
    return spark.createDataFrame([], with_batch)


def latest_rows(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: T.StructType,
    whole_before: int | None = None,
) -> DataFrame:
    """Current result of a change log: the row of the highest batch per key.

    It starts from the last whole result stored (with a batch below ``whole_before``).
    """
    folder = folder.rstrip("/")
    whole = _last_whole(spark, folder, whole_before)
    log = _read_log(spark, folder, schema, whole)
    if whole is not None:
        stored = spark.read.schema(schema).parquet(f"{folder}/_whole/batch_id={whole}")
        log = log.unionByName(stored.withColumn("batch_id", F.lit(whole)))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def _aggregate_job(
    spark: SparkSession,
    stream: DataFrame,
    keys: Sequence[Column],
    aggs: Sequence[Column],
    results: str,
    checkpoint: str,
) -> T.StructType:
    updates = stream.groupBy(*keys).agg(*aggs)
    sink = change_log_sink(results, updates.columns[: len(keys)])
    writer = updates.writeStream.outputMode("update").foreachBatch(sink)
    _run(writer, checkpoint)
    return updates.schema


def daily_category_sales(
    spark: SparkSession, stream: DataFrame, products: DataFrame, results: str, checkpoint: str
) -> DataFrame:
    """Keep revenue and units per (day, category) up to date; returns the current result."""
    schema = _aggregate_job(
        spark,
        priced_stream(stream, products),
        [order_day("order_date").alias("order_day"), F.col("category")],
        [
            F.round(F.sum("line_revenue"), 2).alias("daily_revenue"),
            F.sum("quantity").cast("long").alias("units_sold"),
        ],
        results,
        checkpoint,
    )
    return latest_rows(
        spark, results, ["order_day", "category"], ["daily_revenue", "units_sold"], schema
    )


def customer_spend(
    spark: SparkSession, stream: DataFrame, products: DataFrame, results: str, checkpoint: str
) -> DataFrame:
    """Keep every customer's spend up to date; returns the current result."""
    schema = _aggregate_job(
        spark,
        priced_stream(stream, products),
        [F.col("customer_id")],
        [F.round(F.sum("line_revenue"), 2).alias("total_spend")],
        results,
        checkpoint,
    )
    return latest_rows(spark, results, ["customer_id"], ["total_spend"], schema)


def monthly_revenue(
    spark: SparkSession, stream: DataFrame, products: DataFrame, results: str, checkpoint: str
) -> DataFrame:
    """Keep monthly revenue and units up to date; returns the current result."""
    schema = _aggregate_job(
        spark,
        priced_stream(stream, products),
        [year_month("order_date").alias("year_month")],
        [
            F.round(F.sum("line_revenue"), 2).alias("monthly_revenue"),
            F.sum("quantity").cast("long").alias("units_sold"),
        ],
        results,
        checkpoint,
    )
    return latest_rows(spark, results, ["year_month"], ["monthly_revenue", "units_sold"], schema)


_SPEND = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("total_spend", T.DoubleType())]
)


def _top_order() -> list[Column]:
    return [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]


def top_customers(
    spark: SparkSession,
    stream: DataFrame,
    products: DataFrame,
    results: str,
    checkpoint: str,
    n: int = 10,
) -> DataFrame:
    """Maintain the ``n`` biggest spenders, refreshed after every batch.

    Streaming state holds every customer's spend; a batch delivers the
    customers it changed. While no line revenue is negative, spends only
    grow, so the new top ``n`` lies within the previous top ``n`` plus the
    changed customers, and each refresh touches only those. Should a
    negative line revenue ever arrive, that batch recomputes the top ``n``
    from the full spend log instead. ``results`` holds one folder per batch
    with that batch's top ``n``; the spend log sits beside it.
    """
    root = results.rstrip("/")
    snapshots, spend_log = f"{root}/top", f"{root}/spend"
    priced = priced_stream(stream, products)
    updates = priced.groupBy("customer_id").agg(
        F.round(F.sum("line_revenue"), 2).alias("total_spend"),
        F.min("line_revenue").alias("_lowest_line"),
    )

    log_spend = change_log_sink(spend_log, ["customer_id"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log_spend(batch.select("customer_id", "total_spend"), batch_id)
        shrinking = not batch.filter(F.col("_lowest_line") < 0).isEmpty()
        if shrinking:
            pool = latest_rows(spark, spend_log, ["customer_id"], ["total_spend"], _SPEND)
        else:
            pool = batch.select("customer_id", "total_spend")
            previous = _latest_snapshot(spark, snapshots, batch_id)
            if previous is not None:
                changed = pool.select("customer_id")
                pool = pool.unionByName(previous.join(changed, "customer_id", "left_anti"))
        _write_batch(pool.orderBy(*_top_order()).limit(n), snapshots, batch_id)
        batch.unpersist()

    _run(updates.writeStream.outputMode("update").foreachBatch(refresh), checkpoint)
    latest = _latest_snapshot(spark, snapshots, None)
    if latest is None:
        return spark.createDataFrame([], _SPEND)
    return latest.orderBy(*_top_order())


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None) -> DataFrame | None:
    """The top-n snapshot of the highest batch (below ``before``), or None."""
    last = next((i for i in _batches(spark, folder) if before is None or i < before), None)
    if last is None:
        return None
    return spark.read.schema(_SPEND).parquet(f"{folder}/batch_id={last}")


def dedupe_purchases(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each order id once to the Parquet ``table``, however late its copies come.

    The state keeps every order id seen, so a copy is dropped at any delay
    and across restarts; the file sink commits each batch exactly once.
    """
    distinct = stream.dropDuplicates(["order_id"])
    _run(distinct.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def ingest_purchases(stream: DataFrame, clean: str, quarantine: str, checkpoint: str) -> None:
    """Land each order id once: rows with a product in ``clean``, the rest in ``quarantine``.

    Copies are dropped against every order id seen so far; a replayed batch
    rewrites its own partitions, so a restart neither loses nor doubles rows.
    """
    distinct = stream.dropDuplicates(["order_id"])

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.filter(F.col("product_id").isNotNull()), clean, batch_id)
        _write_batch(batch.filter(F.col("product_id").isNull()), quarantine, batch_id)
        batch.unpersist()

    _run(distinct.writeStream.outputMode("append").foreachBatch(land), checkpoint)


def hourly_revenue_watermarked(
    stream: DataFrame,
    products: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "1 day",
) -> None:
    """Revenue and units per hour and category, each hour final once the watermark passes it.

    The watermark trails the latest order time seen by ``lateness``. An
    hour's row is appended to ``table`` once, when the watermark passes its
    end; a row is dropped when it is older than the watermark of the batch
    before the one it arrives in (Spark checks lateness one batch behind the
    watermark that closes hours, so a row is never dropped before its hour
    has had a full batch to close).
    """
    priced = priced_stream(stream, products).withColumn(
        "_event_time", wall_clock_as_instant("order_date")
    )
    hourly = (
        priced.withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour").alias("_hour"), "category")
        .agg(
            F.round(F.sum("line_revenue"), 2).alias("revenue"),
            F.sum("quantity").cast("long").alias("units_sold"),
            F.count(F.lit(1)).alias("order_rows"),
        )
        .select(
            instant_as_wall_clock(F.col("_hour.start")).alias("hour_start"),
            "category",
            "revenue",
            "units_sold",
            "order_rows",
        )
    )
    _run(hourly.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def purchase_alerts(
    spark: SparkSession, stream: DataFrame, results: str, checkpoint: str, factor: float = 5, least_rows: int = 5
) -> DataFrame:
    """Alert when a customer buys at least ``factor`` times its usual quantity; returns all alerts so far.

    ``stream`` holds arriving purchase rows, batch after batch in order of
    arrival; within a batch their order is free. The usual quantity is the mean
    of the customer's earlier rows, of which there must be ``least_rows``. Re-sent
    copies neither count nor alert: the state keeps the first row of each order.

    ``results`` holds the alerts and, beside them, every customer's number of
    rows and units after each batch, so a batch reads one earlier folder only.
    A batch that is replayed writes its own folders anew.
    """
    root = results.rstrip("/")
    place = ["arrived_at", "arrival_id"]
    firsts = (
        # The same time for all rows of a batch, also when it is replayed.
        stream.withColumn("batch", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.min(F.struct(*place, "customer_id", "quantity")).alias("row"),
            (F.min("batch") == F.max("batch")).alias("new"),
        )
    )

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter("new").select("order_id", "row.*").withColumn("day", F.to_date("arrived_at")).persist()
        # Sums by day first, so that no task gets all rows of a busy customer in order.
        sums = [F.count("*").alias("rows"), F.sum("quantity").alias("units")]
        days = batch.groupBy("customer_id", "day").agg(*sums)
        if batch_id:
            earlier = spark.read.schema("customer_id long, rows long, units long").parquet(f"{root}/totals/batch_id={batch_id - 1}")
            days = days.unionByName(earlier.withColumn("day", F.lit(None).cast("date")))
        before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        so_far = days.select("customer_id", "day", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("rows", "units")])
        today = Window.partitionBy("customer_id", "day").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
        rows = F.col("rows_before") + F.count("*").over(today)
        units = F.col("units_before") + F.coalesce(F.sum("quantity").over(today), F.lit(0))
        alerts = (
            batch.join(so_far, ["customer_id", "day"])
            .withColumns({"rows": rows, "usual_quantity": F.try_divide(units, rows)})
            .filter((F.col("rows") >= least_rows) & (F.col("quantity") >= factor * F.col("usual_quantity")))
        )
        _write_batch(alerts.select([F.col(name) for name in ALERTS.fieldNames()]), f"{root}/alerts", batch_id)
        totals = days.groupBy("customer_id").agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"))
        _write_batch(totals, f"{root}/totals", batch_id)
        batch.unpersist()

    _run(firsts.writeStream.outputMode("update").foreachBatch(alert), checkpoint)
    return _read_log(spark, f"{root}/alerts", ALERTS).drop("batch_id")
