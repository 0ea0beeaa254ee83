"""Shared pieces of the report, listing and change jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators.latest import latest_rows_among, latest_rows_where
from comanda.session import use_utc
from comanda.sources.tables import current, read_raw


class Tables:
    """Lazy access to the current rows of the tables in one data folder.

    Each job reads only the tables it needs; reading is lazy, so Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def current_where(self, name: str, condition: Column) -> DataFrame:
        """Current rows of table ``name`` that satisfy ``condition``, for narrow filters.

        On a versioned export the filter is pushed into the scan and only the
        newest version per id is looked up in full (see
        :func:`comanda.operators.latest.latest_rows_where`).
        """
        if name in schemas.VERSIONED:
            return latest_rows_where(self.raw(name), condition)
        return current(self.spark, self.data_dir, name).where(condition)

    def current_for(self, name: str, **keys: DataFrame) -> DataFrame:
        """Current rows of ``name`` whose column ``c`` holds a value of ``keys[c]`` (any of them).

        For jobs that touch few rows of a large table: each key frame has
        one column of wanted values; only matching rows are read in full.
        """
        raw = self.raw(name)
        parts = []
        for column, values in keys.items():
            wanted = values.select(F.col(values.columns[0]).alias("_wanted")).where("_wanted is not null").distinct()
            parts.append(raw.join(wanted, raw[column] == wanted["_wanted"], "left_semi"))
        candidates = parts[0]
        for part in parts[1:]:
            candidates = candidates.unionByName(part)
        if name in schemas.VERSIONED:
            return latest_rows_among(raw, candidates)
        return candidates.dropDuplicates(["id"])

    def current_ids(self, name: str, column: str, ids: list) -> DataFrame:
        """Current rows of ``name`` with one of some given ids in ``column``; the ids are pushed into the scan."""
        return self.current_where(name, F.col(column).isin([int(i) for i in ids]))

    def raw(self, name: str) -> DataFrame:
        """The export as read, all versions included (cheap for counts and maxima of ids)."""
        return read_raw(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        names = {
            "categories": "menu_categories",
            "products": "menu_products",
            "tables": "dining_tables",
            "staff": "staff_members",
            "orders": "pos_orders",
            "lines": "order_lines",
            "payments": "pos_payments",
            "order_requests": "order_requests",
            "line_requests": "line_requests",
            "status_requests": "status_requests",
            "payment_requests": "payment_requests",
            "patch_requests": "patch_requests",
            "line_status_changes": "line_status_changes",
            "opening_hours": "opening_hours",
            "staff_shifts": "staff_shifts",
            "created_by": "created_by",
        }
        if name not in names:
            raise AttributeError(name)
        return current(self.spark, self.data_dir, names[name])


def prefixed(df: DataFrame, prefix: str, exclude: tuple[str, ...] = ()) -> list:
    """Columns of ``df`` renamed with ``prefix``, leaving out ``exclude``."""
    return [df[c].alias(prefix + c) for c in df.columns if c not in exclude]


def updated_rows(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows whose id is in ``updates`` (``id`` first, unique), with its other columns in place of theirs."""
    new = updates.columns[1:]
    renamed = updates.toDF("_updated_id", *[f"_new_{c}" for c in new])
    joined = rows.join(renamed, rows["id"] == renamed["_updated_id"])
    return joined.select(*[F.col(f"_new_{f.name}").cast(f.dataType).alias(f.name) if f.name in new else rows[f.name] for f in rows.schema.fields])


def is_true(c: str) -> Column:
    """True only when the boolean column is exactly true (null counts as not true)."""
    return F.col(c).eqNullSafe(F.lit(True))


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL stored as ``<name>.sql`` beside the module of that query."""
    package = Path(__file__).parent.parent
    for folder in ("plans", "streaming"):
        path = package / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)
