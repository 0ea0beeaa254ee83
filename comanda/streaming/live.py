"""Live aggregates over versioned exports, and live order intake.

The exports arrive as a file stream.  Versions of a row may arrive in any
order, and a newer version must move the row's contribution: a refunded
payment leaves its day, an order that becomes paid leaves 'open'.  Spark's
streaming aggregations only add, so each micro-batch is handled in
``foreachBatch`` with two pieces of state under the query's checkpoint
folder:

* ``versions/batch=N`` -- the rows of batch N that were newer than all before;
* ``totals/batch=N`` -- the aggregate after batch N, a small table.

For batch N the job keeps the batch rows newer than the stored version and
writes them; then it retracts the stored versions' contributions, adds the new
ones, and writes ``totals/batch=N`` from ``totals`` of the previous batch.
Stored rows are never rewritten, so a batch writes no more than it brings.
Each folder counts once it is complete (marked by ``_SUCCESS``); a batch that is
replayed after a failure writes only what is missing, from the state before
it, so nothing is counted twice or lost.

By default a run takes all files that have arrived as one batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.money import mean_half_up
from comanda.operators.latest import latest_rows
from comanda.session import job_folder, use_utc
from comanda.sources.storage import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of table ``name`` in ``data_dir``, under its declared schema.

    The table is either a folder ``<name>.parquet/`` of files or a single
    file of that name beside other tables; files are taken in arrival order,
    ``files_per_batch`` at a time, or all that have arrived.
    """
    schema = schemas.RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _committed_batches(spark: SparkSession, folder: str) -> list[int]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


class VersionedAggregate:
    """Keep ``measures`` per ``groups`` over the current versions of a streamed table.

    ``contribution`` maps current rows to ``groups + measures`` rows (rows
    that count nowhere are filtered out).  Measures are additive, so a
    replaced version is retracted by adding its contribution negated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        version: str,
        contribution: Callable[[DataFrame], DataFrame],
        groups: list[str],
        measures: list[str],
    ):
        self.spark = spark
        self.root = root
        self.key = key
        self.version = version
        self.contribution = contribution
        self.groups = groups
        self.measures = measures

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def totals_path(self) -> str:
        return f"{self.root}/totals"

    def totals(self, before: int | None = None) -> DataFrame | None:
        done = [b for b in _committed_batches(self.spark, self.totals_path) if before is None or b < before]
        if not done:
            return None
        return self.spark.read.parquet(f"{self.totals_path}/batch={done[-1]}")

    def versions(self, before: int, columns: list[str]) -> DataFrame | None:
        """All stored rows of the batches before one; a key can have several versions."""
        paths = [f"{self.versions_path}/batch={b}" for b in _committed_batches(self.spark, self.versions_path) if b < before]
        parts = [self.spark.read.parquet(*paths).select(*columns)] if paths else []
        # State of an earlier layout: one table of current rows.
        if path_exists(self.spark, f"{self.root}/current/_SUCCESS"):
            parts.append(self.spark.read.parquet(f"{self.root}/current").select(*columns))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = self.spark, f"{self.versions_path}/batch={batch_id}"
        known = self.versions(batch_id, batch.columns)
        if batch_id not in _committed_batches(spark, self.versions_path):
            fresh = latest_rows(batch, self.key, self.version)
            if known is not None:
                stored = known.groupBy(self.key).agg(F.max(self.version).alias("_old_v"))
                fresh = fresh.join(stored, self.key, "left").where(F.col("_old_v").isNull() | (F.col(self.version) > F.col("_old_v")))
            fresh.select(*batch.columns).write.mode("overwrite").parquet(path)
        if batch_id not in _committed_batches(spark, self.totals_path):
            fresh = spark.read.schema(batch.schema).parquet(path)
            parts = [self.contribution(fresh).select(*self.groups, *self.measures)]
            if known is not None:
                replaced = latest_rows(known.join(fresh.select(self.key), self.key, "left_semi"), self.key, self.version)
                parts.append(self.contribution(replaced).select(*self.groups, *[(-F.col(m)).alias(m) for m in self.measures]))
            previous = self.totals(before=batch_id)
            if previous is not None:
                parts.append(previous)
            merged = reduce(DataFrame.unionByName, parts)
            totals = merged.groupBy(*self.groups).agg(*[F.sum(m).alias(m) for m in self.measures])
            totals.write.mode("overwrite").parquet(f"{self.totals_path}/batch={batch_id}")

    def run(self, source: DataFrame, checkpoint: str) -> DataFrame:
        """Run the stream over everything available now; return the latest totals."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        totals = self.totals()
        if totals is None:
            schema = self.contribution(source.sparkSession.createDataFrame([], source.schema)).schema
            return self.spark.createDataFrame([], schema)
        return totals


def _job_root(spark: SparkSession, job: str, root: str | None) -> str:
    use_utc(spark)
    return root or job_folder(spark, job)


# ---------------------------------------------------------------- daily sales


def completed_sales(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("status") == "completed").select(
        F.to_date("paid_at").alias("sale_date"),
        F.lit(1).cast("long").alias("transactions"),
        F.col("amount_paid").cast("decimal(20,2)").alias("revenue"),
    )


def stream_daily_sales(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-day completed sales kept current while the payment export streams in."""
    root = _job_root(spark, "stream_daily_sales", root)
    agg = VersionedAggregate(spark, root, "id", "updated_at", completed_sales, ["sale_date"], ["transactions", "revenue"])
    source = read_stream(spark, data_dir, "pos_payments", files_per_batch).select("id", "updated_at", "status", "paid_at", "amount_paid")
    totals = agg.run(source, f"{root}/checkpoint")
    return totals.where((F.col("transactions") > 0) & F.col("sale_date").isNotNull()).select(
        "sale_date",
        "transactions",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        mean_half_up("revenue", "transactions", 2, 6, 14).alias("avg_ticket"),
    )


# ---------------------------------------------------------------- order status


def status_contribution(orders: DataFrame) -> DataFrame:
    return orders.select("status", F.lit(1).cast("long").alias("count"))


def stream_order_status_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Live count of orders by current status while the order export streams in."""
    root = _job_root(spark, "stream_order_status_counts", root)
    agg = VersionedAggregate(spark, root, "id", "updated_at", status_contribution, ["status"], ["count"])
    source = read_stream(spark, data_dir, "pos_orders", files_per_batch).select("id", "updated_at", "status")
    totals = agg.run(source, f"{root}/checkpoint")
    return totals.where(F.col("count") > 0).select("status", "count")


# ---------------------------------------------------------------- kitchen backlog


def backlog_contribution(lines: DataFrame) -> DataFrame:
    open_lines = lines.where(F.col("status").isin("pending", "preparing"))
    return open_lines.select(
        "product_id",
        F.when(F.col("status") == "pending", 1).otherwise(0).cast("long").alias("pending_lines"),
        F.when(F.col("status") == "preparing", 1).otherwise(0).cast("long").alias("preparing_lines"),
        F.col("quantity").cast("long").alias("units"),
        F.lit(1).cast("long").alias("_lines"),
    )


def stream_kitchen_backlog(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Live kitchen backlog per product while order lines stream in."""
    root = _job_root(spark, "stream_kitchen_backlog", root)
    agg = VersionedAggregate(
        spark, root, "id", "updated_at", backlog_contribution, ["product_id"],
        ["pending_lines", "preparing_lines", "units", "_lines"],
    )
    source = read_stream(spark, data_dir, "order_lines", files_per_batch).select("id", "updated_at", "product_id", "status", "quantity")
    totals = agg.run(source, f"{root}/checkpoint")
    return totals.where(F.col("_lines") > 0).select("product_id", "pending_lines", "preparing_lines", "units")
