"""Exact deduplication by content hash, with a byte comparison against collisions.

Documents are equal when their texts are identical after every run of ASCII
white space is replaced by one space.  Of equal documents the one with the
smallest id stays.

1. A narrow pass hashes every whole text to 128 bits and counts the hashes.
   Map-side partial counts keep a text that fills a third of the corpus cheap.
2. Only texts whose hash occurs more than once are looked at again: they are
   grouped by hash *and* by the text itself, which compares the bytes.  Copies
   collapse before the shuffle, so each task sends one copy of a text.
3. Members find their byte-equal group by hash and SHA-256 digest, both narrow.

Null text counts as empty; all empty texts are copies of one another.  An empty
table gives an empty result.  Other columns, whatever their names, are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus, small_side, text_or_empty
from comanda.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128 bits of the text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among documents with the same normalised
    text.  ``hash_of`` may be any hash: texts that collide are told apart.
    """
    normal = docs.select(
        F.col(id_column).alias("_id"),
        F.regexp_replace(text_or_empty(text_column), WHITE_SPACE, " ").alias("_text"),
    ).withColumn("_hash", hash_of(F.col("_text")))
    narrow = materialize(normal.select("_id", "_hash", F.unhex(F.sha2("_text", 256)).alias("_sha")))
    repeated = narrow.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    groups = (
        normal.join(small_side(materialize(repeated)), "_hash", "left_semi")
        .groupBy("_hash", "_text")
        .agg(F.min("_id").alias("_keep"), F.count("*").alias("_size"))
        .select("_hash", F.unhex(F.sha2("_text", 256)).alias("_sha"), "_keep", "_size")
    )
    return narrow.join(groups, ["_hash", "_sha"], "left").select(
        F.col("_id").alias(id_column),
        F.coalesce("_keep", "_id").alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("_keep", "_id") == F.col("_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, which copy stays, and the digest of each normalised text."""
    return exact_duplicates(read_corpus(spark, data_dir))
