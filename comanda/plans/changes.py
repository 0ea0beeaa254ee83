"""Batch changes to the menu, dining tables and staff, from request logs.

Each job takes the current tables and a log of requests of one kind, ordered
by ``seq``, and gives the same result as applying the requests one by one: a
rejected request changes nothing, an accepted one stamps ``updated_at`` with
its own clock ``ts``.  The one-by-one rules are turned into set operations:

* whether a request is accepted depends only on the target row as stored,
  so acceptance is one join with the current table;
* "last request wins" is a grouped ``max_by`` on ``seq`` per target (and per
  column for partial updates), which combines map-side;
* a count of accepted requests decides flips (availability toggles);
* creation numbers accepted requests with a gapless rank.

Every job writes the table after the batch and the rejected requests with
their reason, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.functions.text import char_length, fold_key, is_blank, lenient_int
from comanda.operators.scan import gapless_rank, plan_blocks
from comanda.plans.common import Tables
from comanda.session import cleans_intermediates, job_folder, materialize
from comanda.sources.storage import publish

ACCEPTED = "accepted"


def patch_log(patch_requests: DataFrame, target: str, kind: str) -> DataFrame:
    """The partial-update requests of one target and kind."""
    return patch_requests.where((F.col("target") == target) & (F.col("kind") == kind))


def with_target(requests: DataFrame, state: DataFrame, key: str = "target_id", fields: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``_found`` and the target row's ``fields`` (as ``_t_<field>``) to each request."""
    target = state.select(F.col("id").alias("_target_key"), F.lit(True).alias("_found"),
                          *[F.col(f).alias(f"_t_{f}") for f in fields])
    joined = requests.join(target, requests[key] == target["_target_key"], "left").drop("_target_key")
    return joined.withColumn("_found", F.coalesce("_found", F.lit(False)))


def outcome(*reasons: tuple[Column, str]) -> Column:
    """The first reason whose condition holds, else 'accepted'."""
    expr = None
    for cond, reason in reversed(reasons):
        expr = F.when(cond, F.lit(reason)).otherwise(expr if expr is not None else F.lit(ACCEPTED))
    return expr if expr is not None else F.lit(ACCEPTED)


def last_accepted(requests: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Per target key, the values of the accepted request with the greatest seq."""
    acc = requests.where(F.col("outcome") == ACCEPTED)
    picked = acc.groupBy(key).agg(F.max_by(F.struct(*[v.alias(n) for n, v in values.items()]), "seq").alias("_last"))
    return picked.select(F.col(key).alias("_key"), *[F.col("_last")[n].alias(n) for n in values])


def _apply_last(state: DataFrame, last: DataFrame, updates: dict[str, Column]) -> DataFrame:
    joined = state.join(last, state["id"] == last["_key"], "left")
    hit = F.col("_key").isNotNull()
    cols = []
    for c in state.columns:
        if c in updates:
            cols.append(F.when(hit, updates[c]).otherwise(state[c]).alias(c))
        else:
            cols.append(state[c])
    return joined.select(*cols)


def rejected_only(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") != ACCEPTED)


# ---------------------------------------------------------------- soft deletes


def deactivate(state: DataFrame, requests: DataFrame, guard: tuple[Column, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Soft-delete targets: ``is_active`` false, ``updated_at`` from the last accepted request."""
    fields = ("role",) if guard is not None else ()
    req = with_target(requests, state, fields=fields)
    reasons = [(~F.col("_found"), "not_found")] + ([guard] if guard is not None else [])
    req = req.withColumn("outcome", outcome(*reasons))
    last = last_accepted(req, "target_id", {"_ts": F.col("ts")})
    after = _apply_last(state, last, {"is_active": F.lit(False), "updated_at": F.col("_ts")})
    return after, req.select("seq", "outcome")


def deactivate_categories(categories: DataFrame, patch_requests: DataFrame):
    return deactivate(categories, patch_log(patch_requests, "category", "deactivate"))


def deactivate_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = deactivate_categories(t.categories, t.patch_requests)
    out = publish(spark, job_folder(spark, "deactivate_categories"),
                  {"menu_categories": after, "rejected": rejected_only(outcomes)})
    return out["menu_categories"].select("id", "is_active", "updated_at")


def deactivate_products(products: DataFrame, patch_requests: DataFrame):
    return deactivate(products, patch_log(patch_requests, "product", "deactivate"))


def deactivate_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = deactivate_products(t.products, t.patch_requests)
    out = publish(spark, job_folder(spark, "deactivate_products"),
                  {"menu_products": after, "rejected": rejected_only(outcomes)})
    return out["menu_products"].select("id", "is_active", "is_available", "updated_at")


def deactivate_users(staff: DataFrame, patch_requests: DataFrame):
    """Soft-delete staff; a member whose role is exactly 'supervisor' is refused."""
    guard = (F.col("_t_role") == "supervisor", "is_supervisor")
    return deactivate(staff, patch_log(patch_requests, "user", "deactivate"), guard)


def deactivate_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = deactivate_users(t.staff, t.patch_requests)
    out = publish(spark, job_folder(spark, "deactivate_users"),
                  {"staff_members": after, "outcomes": outcomes, "rejected": rejected_only(outcomes)})
    return out["outcomes"]


# ---------------------------------------------------------------- products


def toggle_availability(products: DataFrame, patch_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flip availability once per accepted request; null counts as false."""
    req = with_target(patch_log(patch_requests, "product", "toggle_availability"), products)
    req = req.withColumn("outcome", outcome((~F.col("_found"), "not_found")))
    acc = req.where(F.col("outcome") == ACCEPTED)
    flips = acc.groupBy("target_id").agg(F.count(F.lit(1)).alias("_n"), F.max_by("ts", "seq").alias("_ts"))
    flips = flips.withColumnRenamed("target_id", "_key")
    start = F.coalesce(F.col("is_available"), F.lit(False))
    flipped = F.when(F.col("_n") % 2 == 1, ~start).otherwise(start)
    after = _apply_last(products, flips, {"is_available": flipped, "updated_at": F.col("_ts")})
    return after, req.select("seq", "outcome")


def toggle_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = toggle_availability(t.products, t.patch_requests)
    out = publish(spark, job_folder(spark, "toggle_availability"),
                  {"menu_products": after, "rejected": rejected_only(outcomes)})
    return out["menu_products"].select("id", "is_available", "updated_at")


def set_stock(products: DataFrame, patch_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock-takes: set stock and/or min_stock from lenient text; last request wins per column.

    An absent key keeps the value; null, empty or non-numeric text sets null
    (for stock, tracking ends).  A negative value rejects the request.
    """
    req = with_target(patch_log(patch_requests, "product", "set_stock"), products)
    parsed = {}
    for c in ("stock", "min_stock"):
        has = F.coalesce(F.map_contains_key("changes", F.lit(c)), F.lit(False))
        req = req.withColumn(f"_has_{c}", has).withColumn(
            f"_val_{c}", F.when(has, lenient_int(F.element_at("changes", F.lit(c))))
        )
        parsed[c] = F.col(f"_val_{c}") < 0
    negative = F.coalesce(parsed["stock"], F.lit(False)) | F.coalesce(parsed["min_stock"], F.lit(False))
    req = req.withColumn("outcome", outcome((~F.col("_found"), "not_found"), (negative, "invalid_value")))
    acc = req.where(F.col("outcome") == ACCEPTED)
    per_col = acc.groupBy("target_id").agg(
        F.max_by("ts", "seq").alias("_ts"),
        *[F.max_by(F.struct(F.col(f"_val_{c}").alias("v")), F.when(F.col(f"_has_{c}"), F.col("seq"))).alias(f"_last_{c}")
          for c in ("stock", "min_stock")],
    ).withColumnRenamed("target_id", "_key")
    updates = {
        c: F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}")["v"]).otherwise(F.col(c))
        for c in ("stock", "min_stock")
    }
    updates["updated_at"] = F.col("_ts")
    after = _apply_last(products, per_col, updates)
    return after, req.select("seq", "outcome")


def set_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = set_stock(t.products, t.patch_requests)
    out = publish(spark, job_folder(spark, "set_stock"), {"menu_products": after, "rejected": rejected_only(outcomes)})
    return out["menu_products"].select("id", "stock", "min_stock", "updated_at")


# ---------------------------------------------------------------- staff


def rename_users(staff: DataFrame, patch_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename staff; an empty or missing name is accepted but changes nothing."""
    req = with_target(patch_log(patch_requests, "user", "rename"), staff)
    name = F.element_at("changes", F.lit("name"))
    req = req.withColumn("_name", F.when(F.col("changes").isNotNull(), name))
    too_long = F.coalesce(char_length("_name") > schemas.MAX_LENGTHS["staff_members"]["name"], F.lit(False))
    req = req.withColumn("outcome", outcome((~F.col("_found"), "not_found"), (too_long, "invalid_value")))
    changing = req.where(F.col("_name").isNotNull() & (F.col("_name") != ""))
    last = last_accepted(changing, "target_id", {"_new_name": F.col("_name"), "_ts": F.col("ts")})
    after = _apply_last(staff, last, {"name": F.col("_new_name"), "updated_at": F.col("_ts")})
    return after, req.select("seq", "outcome")


def rename_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = rename_users(t.staff, t.patch_requests)
    out = publish(spark, job_folder(spark, "rename_users"), {"staff_members": after, "rejected": rejected_only(outcomes)})
    return out["staff_members"].select("id", "name", "updated_at")


# ---------------------------------------------------------------- status changes


def set_table_status(tables: DataFrame, status_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dining-table status changes; the last accepted request per table wins."""
    req = with_target(status_requests.where(F.col("target") == "table"), tables)
    invalid = ~F.coalesce(F.col("status").isin(*schemas.TABLE_STATUSES), F.lit(False))
    req = req.withColumn("outcome", outcome((~F.col("_found"), "not_found"), (invalid, "invalid_value")))
    last = last_accepted(req, "target_id", {"_status": F.col("status"), "_ts": F.col("ts")})
    after = _apply_last(tables, last, {"status": F.col("_status"), "updated_at": F.col("_ts")})
    return after, req.select("seq", "outcome")


def set_table_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    after, outcomes = set_table_status(t.tables, t.status_requests)
    out = publish(spark, job_folder(spark, "set_table_status"), {"dining_tables": after, "rejected": rejected_only(outcomes)})
    return out["dining_tables"].select("id", "status", "updated_at")


def set_item_status(lines: DataFrame, line_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kitchen status changes on order lines; totals and stock never change."""
    req = with_target(line_requests.where(F.col("kind") == "set_status"), lines, key="item_id")
    invalid = ~F.coalesce(F.col("status").isin(*schemas.LINE_STATUSES), F.lit(False))
    req = req.withColumn("outcome", outcome((~F.col("_found"), "not_found"), (invalid, "invalid_value")))
    last = last_accepted(req, "item_id", {"_status": F.col("status"), "_ts": F.col("ts")})
    after = _apply_last(lines, last, {"status": F.col("_status"), "updated_at": F.col("_ts")})
    result = req.select(
        "seq", "outcome", "item_id", F.when(F.col("outcome") == ACCEPTED, F.col("status")).alias("status_after")
    )
    return after, result


@cleans_intermediates
def set_item_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    touched = t.line_requests.where(F.col("kind") == "set_status").select("item_id")
    after, result = set_item_status(materialize(t.current_for("order_lines", id=touched)), t.line_requests)
    changed = after.join(result.where(F.col("outcome") == ACCEPTED).select(F.col("item_id").alias("id")).distinct(),
                         "id", "left_semi")
    out = publish(spark, job_folder(spark, "set_item_status"),
                  {"order_lines_changed": changed, "outcomes": result, "rejected": rejected_only(result)})
    return out["outcomes"]


# ---------------------------------------------------------------- creation


def create_rows(
    requests: DataFrame, invalid: Column, unique_column: str | None, defaults: dict[str, Column], existing: DataFrame | None = None
) -> DataFrame:
    """Creation requests: outcome per request and the new row's id.

    A request is rejected 'invalid_value' when ``invalid`` holds, or when its ``unique_column`` (if not
    null) equals, up to case and accents, that of an ``existing`` row or of an earlier accepted request.
    Accepted requests get ids in seq order, after the largest existing one or from 1.  ``defaults`` are
    extra columns of the created row.
    """
    staged = requests.withColumn("_bad", F.coalesce(invalid, F.lit(False)))
    if unique_column is not None:
        staged = staged.withColumn("_uk", fold_key(unique_column))
        if existing is not None:
            taken = existing.select(fold_key(unique_column).alias("_uk"), F.lit(True).alias("_taken")).where("_uk is not null").distinct()
            staged = staged.join(taken, "_uk", "left").withColumn("_bad", F.col("_bad") | F.coalesce("_taken", F.lit(False))).drop("_taken")
        first = (
            staged.where(~F.col("_bad") & F.col("_uk").isNotNull())
            .groupBy("_uk")
            .agg(F.min("seq").alias("_first_seq"))
        )
        staged = staged.join(first, "_uk", "left")
        dup = F.col("_uk").isNotNull() & (F.col("seq") != F.col("_first_seq"))
        staged = staged.withColumn("_bad", F.col("_bad") | F.coalesce(dup, F.lit(False))).drop("_uk", "_first_seq")
    staged = staged.withColumn("outcome", F.when(F.col("_bad"), F.lit("invalid_value")).otherwise(F.lit(ACCEPTED)))
    accepted = gapless_rank(staged.where(~F.col("_bad")), "seq", "id", plan_blocks(requests, "seq"))
    last = 0 if existing is None else existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = staged.join(accepted.select("seq", (F.col("id") + F.lit(last)).alias("id")), "seq", "left")
    for name, value in defaults.items():
        numbered = numbered.withColumn(name, value)
    return numbered.drop("_bad")


def _too_long(table: str, cols: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(char_length(c) > schemas.MAX_LENGTHS[table][c], F.lit(False))
    return cond


def create_tables(requests: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New dining tables: number required (at most 10 characters) and unique up to case and accents."""
    invalid = F.col("number").isNull() | (F.col("number") == "") | _too_long("dining_tables", ("number",))
    defaults = {
        "status": F.lit("available"),
        "is_active": F.lit(True),
        "capacity": F.coalesce(F.col("capacity"), F.lit(schemas.DEFAULT_TABLE_CAPACITY)),
    }
    return create_rows(requests, invalid, "number", defaults, existing)


def create_categories(requests: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New categories: a non-blank name of at most 50 characters, unique up to case and accents."""
    invalid = (
        F.col("name").isNull()
        | is_blank("name")
        | _too_long("menu_categories", ("name", "color"))
    )
    defaults = {
        "is_active": F.lit(True),
        "color": F.coalesce(F.col("color"), F.lit(schemas.DEFAULT_CATEGORY_COLOR)),
        "sort_order": F.coalesce(F.col("sort_order"), F.lit(0)),
    }
    return create_rows(requests, invalid, "name", defaults, existing)


def create_products(requests: DataFrame, categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New products: name, a non-negative price and an existing category; a unique SKU."""
    known = categories.select(F.col("id").alias("_cat"), F.lit(True).alias("_cat_found"))
    req = requests.join(known, requests["category_id"] == known["_cat"], "left").drop("_cat")
    invalid = (
        F.col("name").isNull()
        | is_blank("name")
        | F.col("price").isNull()
        | (F.col("price") < 0)
        | F.col("_cat_found").isNull()
        | _too_long("menu_products", ("name", "image_url", "sku"))
    )
    defaults = {
        "is_available": F.lit(True),
        "is_active": F.lit(True),
        "cost": F.coalesce(F.col("cost"), F.lit(0).cast("decimal(10,2)")),
        "preparation_time": F.coalesce(F.col("preparation_time"), F.lit(0)),
        "sort_order": F.coalesce(F.col("sort_order"), F.lit(0)),
    }
    return create_rows(req, invalid, "sku", defaults, existing).drop("_cat_found")


def create_users(requests: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New staff members: a name of 1 to 100 characters and a role of supervisor or empleado."""
    invalid = (
        F.col("name").isNull()
        | (F.col("name") == "")
        | _too_long("staff_members", ("name",))
        | ~F.coalesce(F.col("role").isin(*schemas.STAFF_ROLES), F.lit(False))
    )
    return create_rows(requests, invalid, None, {"is_active": F.lit(True)}, existing)


def run_creates(spark: SparkSession, job: str, created: DataFrame, columns: list[str]) -> DataFrame:
    """Write the accepted rows (as ``columns``) and the rejected requests; return outcomes."""
    rows = created.where(F.col("outcome") == ACCEPTED).select(*columns)
    outcomes = created.select("seq", "outcome", "id")
    out = publish(spark, job_folder(spark, job), {"created": rows, "outcomes": outcomes, "rejected": rejected_only(outcomes)})
    return out["outcomes"]
