"""Reading corpus tables and writing shared intermediate results.

A data folder holds one Parquet dataset per table; ``documents`` has
``doc_id, text, lang, source, n_chars``.  Paths go through Spark's own readers
only, so the tables can lie in any store that Spark reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.session import use_utc
from comanda.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a data folder, as stored."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """The text with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Rows up to which one side of a join is sent to every task; a row here is some tens of bytes.
SMALL_ROWS = 1_000_000


def small_side(rows: DataFrame) -> DataFrame:
    """The rows, marked to be sent to every task if a count finds at most ``SMALL_ROWS``; else Spark shuffles both sides."""
    return F.broadcast(rows) if rows.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else rows
