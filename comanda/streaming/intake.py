"""Live order intake: new-order requests applied as they arrive.

Whether a new-order request is accepted depends only on stored products and
tables, never on earlier requests, so each micro-batch can be judged on its
own.  What carries over between batches is numbering (ids and order numbers
continue after the orders accepted in earlier batches), stock and table
occupancy.  Every output of batch N is written under ``batch=N``, the
outcomes last; a replayed batch whose outcomes are already written is
skipped, and an unfinished one is rewritten in full.  The result after the
whole log equals applying it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.plans.changes import ACCEPTED
from comanda.plans.common import Tables
from comanda.plans.orders import create_orders, new_line_rows, new_order_rows, read_scalars, request_width, stock_ledger, table_occupancy
from comanda.streaming.live import _committed_batches, _job_root, read_stream


def stream_order_intake(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None,
    tax_rate: str = schemas.DEFAULT_TAX_RATE, requests_dir: str | None = None,
) -> DataFrame:
    """Apply new-order requests per micro-batch; return the outcome of every request so far.

    Tables are read from ``data_dir``; the request stream from
    ``requests_dir`` (default the same folder).
    """
    root = _job_root(spark, "stream_order_intake", root)
    t = Tables(spark, data_dir)
    products, orders, tables = t.products, t.orders, t.tables
    stats = read_scalars(t.raw("pos_orders"), max_id=F.max("id"), n=F.count_distinct("id"))
    line_stats = read_scalars(t.raw("order_lines"), max_id=F.max("id"))
    outcomes_path = f"{root}/outcomes"

    def latest(folder: str, before: int, fallback: DataFrame) -> DataFrame:
        done = [b for b in _committed_batches(spark, f"{root}/{folder}") if b < before]
        return spark.read.parquet(f"{root}/{folder}/batch={done[-1]}") if done else fallback

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_batches(spark, outcomes_path):
            return
        earlier = [b for b in _committed_batches(spark, outcomes_path) if b < batch_id]
        accepted_before = 0
        if earlier:
            paths = [f"{outcomes_path}/batch={b}" for b in earlier]
            accepted_before = spark.read.parquet(*paths).where(F.col("outcome") == ACCEPTED).count()
        bases = (stats["max_id"] + accepted_before, stats["n"] + accepted_before)
        result, lines = create_orders(batch, products, orders, tables, tax_rate, bases)
        width = request_width(batch)
        stock_before = latest("stock", batch_id, products.select("id", "stock"))
        sales = lines.select(
            "product_id", (F.col("seq") * width + F.col("pos")).alias("seq"), F.lit("sale").alias("kind"),
            "quantity", F.lit(None).cast("int").alias("value"),
        )
        ledger = stock_ledger(stock_before, sales)
        last = ledger.groupBy("product_id").agg(F.max_by("stock", "seq").alias("_after"))
        stock_after = stock_before.join(last, stock_before["id"] == last["product_id"], "left").select(
            "id", F.when(F.col("product_id").isNotNull(), F.col("_after")).otherwise(F.col("stock")).alias("stock")
        )
        stock_after.write.mode("overwrite").parquet(f"{root}/stock/batch={batch_id}")
        tables_before = latest("tables", batch_id, tables.select("id", "status"))
        occupy = result.where((F.col("outcome") == ACCEPTED) & F.col("table_id").isNotNull()).select(
            "table_id", F.col("ts").alias("at"), F.lit("occupy").alias("kind"), "order_id"
        )
        table_occupancy(tables_before, occupy).write.mode("overwrite").parquet(f"{root}/tables/batch={batch_id}")
        last_line = line_stats["max_id"]
        if earlier:
            written = spark.read.parquet(*[f"{root}/new_order_lines/batch={b}" for b in earlier])
            last_line = read_scalars(written, max_id=F.max("id"))["max_id"] or last_line
        new_line_rows(lines, width, last_line).write.mode("overwrite").parquet(f"{root}/new_order_lines/batch={batch_id}")
        new_order_rows(result).write.mode("overwrite").parquet(f"{root}/new_orders/batch={batch_id}")
        result.select("seq", "outcome", "order_id", "order_number", "subtotal", "tax_amount", "total").write.mode(
            "overwrite"
        ).parquet(f"{outcomes_path}/batch={batch_id}")

    source = read_stream(spark, requests_dir or data_dir, "order_requests", files_per_batch)
    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = _committed_batches(spark, outcomes_path)
    return spark.read.parquet(*[f"{outcomes_path}/batch={b}" for b in done])
