"""Parquet scans with a checked schema, and Parquet sinks.

A scan compares the file's columns with the declared schema before any data
is read, so a wrong or missing column fails fast with the path in the message
instead of surfacing as nulls deep inside a report.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

# Largest number of rows the order sink puts into one file.
MAX_ROWS_PER_FILE = 1_000_000


class TableReadError(RuntimeError):
    """A table could not be read, or its columns differ from the declared ones."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, row_ids: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` and check it carries ``schema``'s columns and types.

    Extra stored columns are pruned away; the result has the declared order.
    With ``row_ids`` a ``_row_id`` string names each stored row by its file
    and its position in that file, which stays fixed however the scan is split.
    """
    try:
        df = spark.read.parquet(path)
        stored = {f.name: f.dataType for f in df.schema.fields}
    except (AnalysisException, Py4JJavaError, PySparkException) as err:
        raise TableReadError(f"cannot read table at {path}: {err}") from err
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise TableReadError(f"table at {path} does not match its schema: " + "; ".join(problems))
    columns = [F.col(f.name) for f in schema.fields]
    if row_ids:
        columns.append(
            F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_row_id")
        )
    return df.select(columns)


def read_shop_table(spark: SparkSession, folder: str, name: str, row_ids: bool = False) -> DataFrame:
    """Read one of the shop tables (shoppers, products, purchases, arrivals, vocab) from a folder."""
    return read_table(spark, table_path(folder, name), schemas.SHOP_TABLES[name], row_ids)


def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the three shop tables, read under their declared schemas.

    Each count reads only Parquet footers and row groups, no column data.
    """
    counts = [
        read_shop_table(spark, folder, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("row_count")
        )
        for name in ("shoppers", "products", "purchases")
    ]
    return reduce(DataFrame.unionByName, counts)


def refuse_overlap(spark: SparkSession, target: str, source: str) -> None:
    """Raise ValueError if a table written to ``target`` would replace ``source``, or lie inside it."""

    def full(path: str) -> str:
        found = spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString() + "/"

    out, table = full(target), full(source)
    if table.startswith(out) or out.startswith(table):
        raise ValueError(f"the output folder {target} overlaps the input table {source}")


def write_table(
    df: DataFrame, path: str, max_rows: int = 0, partition_by: Sequence[str] = (), only: Sequence[str] | None = None
) -> str:
    """Write ``df`` as the table at ``path``, in place of the rows there; returns ``path``.

    Rows are first written beside the old ones, out of readers' sight, so ``df`` may
    read the table itself, and a run that fails leaves the table as it was. Then
    the old files move to a ``_replaced-`` folder inside ``path``, which no Parquet
    reader looks into: nothing is deleted, and clearing those folders is the
    owner's to do. With ``max_rows`` every task rolls over to a new file at that
    many. ``only`` names the partition folders to replace; others stay untouched.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    root, new, old = path_of(path), path_of(f"{path}/_new-{run}"), path_of(f"{path}/_replaced-{run}")
    df.write.option("maxRecordsPerFile", max_rows).partitionBy(*partition_by).parquet(new.toString())
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(folder) -> list[str]:
        found = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return [name for name in found if not name.startswith(("_", "."))]

    replaced = [name for name in names(root) if only is None or name in only]
    if replaced:
        files.mkdirs(old)
    for source, target, moved in ((root, old, replaced), (new, root, names(new))):
        for name in moved:
            if not files.rename(path_of(source, name), path_of(target, name)):
                raise OSError(f"cannot move {name} from {source} to {target}")
    files.delete(new, True)
    return path
