"""Writing tables: full replacement and partition-level upserts.

Jobs write Parquet with plain DataFrame writers.  A full write uses
``overwrite``, so a rerun or a restart after a failure replaces the output
instead of adding to it.  An upsert rewrites only the partitions that the
batch touches: the merged rows of those partitions are first written to a
staging folder (a restart rewrites it identically), then swapped into the
table with a dynamic partition overwrite, which replaces whole partitions at
commit.  Untouched partitions are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONTH = "created_month"


def month_of(col: str = "created_at"):
    """The UTC calendar month of a timestamp as ``yyyy-MM`` text (a partition value)."""
    return F.date_format(col, "yyyy-MM")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, lookups: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the whole table at ``path``, replacing what was there.

    Columns in ``lookups`` get Parquet Bloom filters, so a search for few of their values skips
    the row groups that don't hold them.

    A partitioned table is range-partitioned on (partition, first column)
    first, so each task writes few partition folders and files stay large
    and balanced even when one partition holds a third of the rows.
    """
    writer_df = df
    if partition_by:
        writer_df = df.repartitionByRange(partition_by, df.columns[0])
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    for column in lookups:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert_partitions(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: str,
    partition_by: str,
    staging: str,
    newest_first: list | None = None,
    resume: bool = False,
) -> bool:
    """Merge ``batch`` into the partitioned table at ``target`` by ``key``.

    Per key, the row that sorts first by ``newest_first`` (column orderings)
    among the table and the batch wins; without it the batch row wins.
    Only partitions holding batch rows, or holding older rows of keys in the
    batch, are rewritten.  Re-running with the same batch gives the same
    table.  A partition that loses all its rows is left empty.

    With ``resume``, ``staging`` belongs to this batch alone: if an earlier run
    finished it, its rows are used again, so a run that was stopped while it
    replaced partitions loses none.  Returns whether that was so.
    """
    base = spark.read.parquet(target)
    batch = batch.select(*base.columns)
    batch_keys = batch.select(key).distinct()
    touched = (
        batch.select(partition_by)
        .unionByName(base.join(batch_keys, key, "left_semi").select(partition_by))
        .distinct()
    )
    affected_base = base.join(touched, partition_by, "left_semi").withColumn("_from_batch", F.lit(0))
    merged = affected_base.unionByName(batch.withColumn("_from_batch", F.lit(1)))
    order = list(newest_first or []) + [F.col("_from_batch").desc()]
    w = Window.partitionBy(key).orderBy(*order)
    merged = merged.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick", "_from_batch")
    resumed = resume and path_exists(spark, f"{staging}/_SUCCESS")
    if not resumed:
        write_table(merged, staging, partition_by)
    staged = spark.read.schema(base.schema).parquet(staging)
    # One row per partition that had rows and has none now.
    emptied = [r[0] for r in touched.join(base.select(partition_by).distinct(), partition_by, "left_semi")
               .join(staged.select(partition_by).distinct(), partition_by, "left_anti").collect()]
    writer = staged.repartitionByRange(partition_by, key).write.mode("overwrite").partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(target)
    for value in emptied:
        staged.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{target}/{partition_by}={value}")
    return resumed


def publish(spark: SparkSession, folder: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each frame as its own table under ``folder`` and read it back.

    Callers get the written tables, so what they return is exactly what was
    stored and the work is not recomputed.  A rerun overwrites the folder.
    """
    out = {}
    for name, df in frames.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def load_if_empty(spark: SparkSession, rows: DataFrame, target: str) -> bool:
    """Write ``rows`` as the table at ``target`` only when it has no rows yet; return whether it loaded.

    The emptiness check reads at most one row of the target.
    """
    empty = not path_exists(spark, target) or spark.read.parquet(target).limit(1).count() == 0
    if empty:
        write_table(rows, target)
    return empty
