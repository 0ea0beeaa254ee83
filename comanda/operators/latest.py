"""Collapse versioned rows to the current row per key.

The current row of a key is the one with the greatest version column; rows
equal in key and version are exact copies.  The collapse is a
``row_number() == 1`` filter over a window partitioned by the key.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so copies and
old versions of a key are dropped map-side and a key repeated a million times
ships one row per map task.  Unlike a grouped ``max_by`` over a struct of all
columns, the window lets Catalyst prune the columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (nulls lose)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def latest_rows_where(df: DataFrame, condition, key: str = "id", version: str = "updated_at") -> DataFrame:
    """The current rows (greatest ``version`` per ``key``) that satisfy ``condition``.

    Equal to ``latest_rows(df).where(condition)``, planned for large
    histories: only rows passing ``condition`` -- with the condition pushed
    into the scan -- are read in full and shuffled, and the newest version is
    looked up for their keys alone.
    A row that fails the condition cannot be a current row that passes it,
    so dropping it early is exact.  Copies of the current row are collapsed
    on the join's own partitioning, without another shuffle.
    """
    return latest_rows_among(df, df.where(condition), key, version)


def latest_rows_among(df: DataFrame, candidates: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """The current rows of ``df`` that are among ``candidates`` (rows of ``df`` selected by any means).

    The newest version is looked up in two narrow columns, and only for the keys
    of the candidates: with few of them Spark sends their keys to every scan task
    and nothing else of the history is shuffled.
    """
    wanted = candidates.select(F.col(key).alias("_wanted_key"))
    versions = df.select(key, version).join(wanted, F.col(key) == F.col("_wanted_key"), "left_semi")
    newest = versions.groupBy(key).agg(F.max(version).alias("_newest"))
    matched = candidates.join(
        newest.withColumnRenamed(key, "_newest_key"),
        (F.col(key) == F.col("_newest_key")) & (F.col(version) == F.col("_newest")),
        "left_semi",
    )
    return matched.dropDuplicates([key])
