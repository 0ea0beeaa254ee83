"""Loading what others send: extracts and menu files that are checked row by row before they change stored tables.

Good rows and quarantined ones are published at one moment, so a load that is stopped has changed nothing and can
simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.text import fold_key, is_blank
from comanda.operators.latest import latest_rows
from comanda.operators.scan import gapless_rank
from comanda.plans.changes import ACCEPTED, create_products
from comanda.plans.quality import UNIQUE_TEXT_KEYS, check_table_rows
from comanda.session import cleans_intermediates, materialize
from comanda.sources.store import Change, TableStore

# ---------------------------------------------------------------- extracts


def _missing(rows: DataFrame, table: str, column: str, parents: DataFrame) -> DataFrame:
    """Rows whose reference isn't null and has no parent."""
    known = parents.select(F.col("id").alias("_parent")).distinct()
    lost = rows.where(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_parent"), "left_anti")
    return lost.select(F.lit(table).alias("table"), "id", F.lit(column).alias("column"), F.lit("foreign_key").alias("rule"))


def _taken(rows: DataFrame, table: str, column: str, stored: DataFrame) -> DataFrame:
    """Rows whose text key stands on a stored row with another id, or on a row of theirs with a smaller id.

    Only the stored keys that the rows have are looked at, and of each key only the smallest and the greatest id.
    """
    own = rows.select("id", fold_key(column).alias("_key")).where("_key is not null")
    first = own.groupBy("_key").agg(F.min("id").alias("_first"))
    held = stored.select("id", fold_key(column).alias("_key")).join(first.select("_key"), "_key", "left_semi")
    held = held.groupBy("_key").agg(F.min("id").alias("_low"), F.max("id").alias("_high"))
    clash = own.join(first, "_key").join(held, "_key", "left").where("id > _first or _low <> id or _high <> id")
    return clash.select(F.lit(table).alias("table"), "id", F.lit(column).alias("column"), F.lit("unique").alias("rule"))


@cleans_intermediates
def load_checked_extract(
    spark: SparkSession, store: TableStore, orders: DataFrame, lines: DataFrame, payments: DataFrame, tables: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge the good rows of new extracts into the store and quarantine the others; returns ``table, id, column, rule``.

    A row is bad if it breaks a row rule, refers to a row that doesn't exist, or has an order or payment number that is
    taken.  Orders exist when they are stored or good, so the lines and payments of a bad new order are bad as well.
    Of a bad row an older stored version stays.  Bad rows are kept whole, with their reasons, in ``quarantine_<table>``.
    """
    new = {name: materialize(latest_rows(rows)) for name, rows in (("pos_orders", orders), ("order_lines", lines), ("pos_payments", payments))}

    def checked(name: str, references: dict[str, DataFrame]) -> DataFrame:
        parts = [check_table_rows(new[name], name)]
        parts += [_missing(new[name], name, column, parents) for column, parents in references.items()]
        parts += [_taken(new[name], name, column, store.read(name)) for column in UNIQUE_TEXT_KEYS.get(name, ())]
        return materialize(reduce(DataFrame.unionByName, parts))

    bad = {"pos_orders": checked("pos_orders", {"table_id": tables})}
    good_orders = new["pos_orders"].select("id").join(bad["pos_orders"].select("id").distinct(), "id", "left_anti")
    existing = store.read("pos_orders").select("id").unionByName(good_orders)
    bad["order_lines"] = checked("order_lines", {"order_id": existing, "product_id": products})
    bad["pos_payments"] = checked("pos_payments", {"order_id": existing})

    change = store.change()
    for name, rows in new.items():
        reasons = bad[name].groupBy("id").agg(F.sort_array(F.collect_set(F.struct("column", "rule"))).alias("reasons"))
        change.merge(name, rows.join(reasons, "id", "left_anti"), newest=True)
        _keep(change, f"quarantine_{name}", rows.join(reasons, "id"))
    _keep(change, "quarantine_reasons", reduce(DataFrame.unionByName, bad.values()), whole=True)
    change.publish()
    return store.read("quarantine_reasons")


def _keep(change: Change, name: str, rows: DataFrame, whole: bool = False) -> None:
    """Put rows into a table of the store, which is made if it doesn't exist."""
    if whole or name not in change.state["tables"]:
        change.replace(name, rows)
    else:
        change.merge(name, rows)


# ---------------------------------------------------------------- menu files


def menu_after_file(products: DataFrame, file_rows: DataFrame, categories: DataFrame, loaded_at: str) -> tuple[DataFrame, DataFrame]:
    """The menu after a new menu file, with a column ``change``, and the file's rejected rows with their reason.

    ``file_rows`` has ``seq`` (the place in the file) and the columns of a new product.  SKUs are compared without case and accents.
    An accepted row sets name, price and category of the stored products with its SKU and makes them active; without any it is added,
    with the next id.  Products whose SKU the file doesn't have are retired.  Those without SKU, or whose SKU is on rejected rows
    only, stay as they are.
    """
    usable = file_rows.where(~F.coalesce(is_blank("sku"), F.lit(True)))
    judged = materialize(create_products(usable, categories).withColumn("_sku", fold_key("sku")))
    rejected = judged.where(F.col("outcome") != ACCEPTED).select("seq", "sku", "outcome").unionByName(
        file_rows.where(F.coalesce(is_blank("sku"), F.lit(True))).select("seq", "sku", F.lit("invalid_value").alias("outcome"))
    )
    accepted = judged.where(F.col("outcome") == ACCEPTED)
    listed = file_rows.select(fold_key("sku").alias("_sku"), F.lit(True).alias("_listed")).where("_sku is not null").distinct()
    values = accepted.select("_sku", *[F.col(c).alias(f"_{c}") for c in ("name", "price", "category_id")], F.lit(True).alias("_hit"))
    stored = products.withColumn("_sku", fold_key("sku")).join(values, "_sku", "left").join(listed, "_sku", "left")
    stored = stored.withColumn("change", F.expr("case when _hit then 'updated' when _sku is null or _listed then 'unchanged' else 'retired' end"))
    now = F.lit(loaded_at).cast("timestamp")
    new = {
        **{c: F.when(F.col("_hit"), F.col(f"_{c}")).otherwise(F.col(c)) for c in ("name", "price", "category_id")},
        "is_active": F.expr("case change when 'updated' then true when 'retired' then false else is_active end"),
        "updated_at": F.when(F.col("change") != "unchanged", now).otherwise(F.col("updated_at")),
    }
    kept = stored.select(*[new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in products.schema.fields], "change")
    fresh = accepted.join(products.select(fold_key("sku").alias("_sku")).distinct(), "_sku", "left_anti")
    last = products.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = gapless_rank(fresh.drop("id"), "seq", "_rank").withColumns({
        "id": F.col("_rank") + F.lit(last), "is_active": F.lit(True), "created_at": now, "updated_at": now
    })
    fresh = fresh.select(*[(F.col(f.name) if f.name in fresh.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in products.schema.fields], F.lit("added").alias("change"))
    return kept.unionByName(fresh), rejected


@cleans_intermediates
def update_menu_from_file(spark: SparkSession, store: TableStore, file_rows: DataFrame, categories: DataFrame, loaded_at: str) -> None:
    """Bring the stored ``menu_products`` in line with a menu file; ``menu_changes`` and ``menu_rejects`` tell what became of each row."""
    after, rejected = menu_after_file(store.read("menu_products"), file_rows, categories, loaded_at)
    after = materialize(after)
    change = store.change()
    change.replace("menu_products", after.drop("change"))
    change.replace("menu_changes", after.select("id", "change"))
    change.replace("menu_rejects", rejected)
    change.publish()
