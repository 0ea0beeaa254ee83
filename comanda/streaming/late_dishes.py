"""Alerts for dishes that the kitchen did not serve within their preparation time.

Order lines and kitchen status changes arrive as two streams, in any order and either
table first.  Both feed one grouped stream, whose state Spark keeps per line: its newest
version, the times at which it was served, and its last change.  All three come out the same
in whatever order rows arrive and however often they repeat.

Each batch writes the lines it touched to a folder of its own.  A batch that is repeated
after a failure writes the same folder again, so no alert is lost or given twice.

State grows with the number of lines; for large kitchens set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.latest import latest_rows
from comanda.session import job_folder, use_utc
from comanda.sources.storage import path_exists
from comanda.sources.tables import read_raw
from comanda.streaming.live import read_stream

#: When the kitchen's status log begins; earlier lines have no changes to judge them by.
LOG_START = "2024-01-01 00:00:00"

VERSION = "struct<updated_at: timestamp, created_at: timestamp, product_id: bigint, status: string>"
LINE_STATES = f"line_id bigint, version {VERSION}, served array<timestamp>, last_change timestamp, batch bigint"


def line_states(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``line_id, version, served, last_change``: what is known of each line, from both tables."""
    versions = lines.select(
        F.col("id").alias("line_id"),
        F.struct("updated_at", "created_at", "product_id", "status").alias("version"),
        F.lit(None).cast("timestamp").alias("served_at"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )
    moves = changes.select(
        "line_id",
        F.lit(None).cast(VERSION).alias("version"),
        F.when(F.col("status") == "served", F.col("changed_at")).alias("served_at"),
        "changed_at",
    )
    return versions.unionByName(moves).groupBy("line_id").agg(
        F.max("version").alias("version"), F.collect_set("served_at").alias("served"), F.max("changed_at").alias("last_change")
    )


def late_dishes(states: DataFrame, products: DataFrame) -> DataFrame:
    """``line_id, product_id, due_at, served_at, minutes_late`` for lines served late, or still open and overdue.

    A line is overdue when it was due before the latest change in the whole log.  Cancelled lines, lines
    without a status, and products without a preparation time give no alert.
    """
    now = states.agg(F.unix_micros(F.max("last_change"))).first()[0]
    lines = states.where("version.status <> 'cancelled'").where(F.col("version.created_at") >= F.lit(LOG_START).cast("timestamp"))
    times = products.where("preparation_time > 0").select(F.col("id").alias("product_id"), "preparation_time")
    due = lines.select("line_id", "version.product_id", "version.created_at", "served").join(times, "product_id").select(
        "line_id",
        "product_id",
        (F.col("created_at") + F.make_dt_interval(mins=F.col("preparation_time"))).alias("due_at"),
        F.array_min(F.filter("served", lambda at: at >= F.col("created_at"))).alias("served_at"),
    )
    overdue = F.col("served_at").isNull() & (F.unix_micros("due_at") < F.lit(now).cast("long"))
    late = F.unix_micros("served_at") - F.unix_micros("due_at")
    return due.where((F.col("served_at") > F.col("due_at")) | overdue).withColumn("minutes_late", F.floor(late / 60_000_000))


def stream_late_dishes(spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in all lines and status changes that have arrived since the last run, and give the alerts as they now stand."""
    use_utc(spark)
    root = root or job_folder(spark, "stream_late_dishes")
    folder = f"{root}/lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    streams = [read_stream(spark, data_dir, name, files_per_batch) for name in ("order_lines", "line_status_changes")]
    query = line_states(*streams).writeStream.outputMode("update").foreachBatch(write)
    query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    written = spark.read.schema(LINE_STATES).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], LINE_STATES)
    return late_dishes(latest_rows(written, "line_id", "batch"), read_raw(spark, data_dir, "menu_products"))
