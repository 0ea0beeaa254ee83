"""Reading the point-of-sale exports under their declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
The order, order-line and payment exports are incremental extracts: an id can
appear several times, and the current row of an id is the one with the
greatest ``updated_at``.  :func:`current` reads such a table collapsed to its
current rows, which is what every report and listing works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators.latest import latest_rows


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema."""
    schema = schemas.RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with one row per id: the current version.

    Dimension exports already hold one row per id and are returned as read.
    The staff export is returned without its credential hash.
    """
    df = read_raw(spark, data_dir, name)
    if name == "staff_members":
        df = df.drop("pin_hash")
    if name in schemas.VERSIONED:
        df = latest_rows(df)
    return df


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring an export to the declared schema of table ``name``.

    Declared columns that are present are cast with ``try_cast`` (a value
    that does not cast becomes null; :func:`cast_failures` lists them);
    missing columns get their declared default, or null; columns that are
    not declared are dropped.  An explicit null stays null.
    """
    present = set(df.columns)
    defaults = schemas.DEFAULTS.get(name, {})
    cols = []
    for field in schemas.RAW_SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def cast_failures(df: DataFrame, name: str) -> DataFrame:
    """Non-null values of declared columns that don't cast: ``table, id, column, rule, value``, the value as text."""
    failed = _failed_columns(df, name).alias("failed")
    rows = df.select(F.lit(name).alias("table"), F.col("id").try_cast("bigint").alias("id"), F.explode(failed).alias("failed"))
    return rows.select("table", "id", "failed.column", F.lit("cast").alias("rule"), "failed.value")


def conforming(df: DataFrame, name: str) -> DataFrame:
    """The rows without cast failures, brought to the declared schema."""
    return conform_schema(df.where(F.size(_failed_columns(df, name)) == 0), name)


def _failed_columns(df: DataFrame, name: str) -> Column:
    checks = [
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
               F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value")))
        for f in schemas.RAW_SCHEMAS[name].fields
        if f.name in df.columns
    ]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())
