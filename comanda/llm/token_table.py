"""Token ids as a Parquet table made for selective reads.

One row per document in ascending id order: ``doc_id, part, part_start,
n_tokens, ids``.  Ids are dictionary-encoded (about 16 bits for a vocabulary of
50,000); ids of documents and positions are delta-encoded.  Row groups are small
enough to be read by themselves, and the page index lets a reader skip to the
pages that hold the documents it asks for.  Metadata columns can be read without
the ids.

Null text is encoded as an empty text: it has only the end id.  Documents with
equal ids stand next to each other in any order.  An empty table gives an empty
table.  Other columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus, text_or_empty, tokenizer_file
from comanda.llm.encoding import unit_encoder
from comanda.session import job_folder

PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
}
#: Ids gathered before a batch is handed on.
BATCH_IDS = 2_000_000


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the table at ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = unit_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, coded, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                rows.append((doc_id.as_py(), start, n))
                coded.append(ids)
                start, size = start + n, size + n
                if size >= BATCH_IDS:
                    yield _token_batch(part, rows, coded)
                    rows, coded, size = [], [], 0
            if rows:
                yield _token_batch(part, rows, coded)

    ordered = docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    table = ordered.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens int, ids array<int>")
    table.write.options(**PARQUET_OPTIONS).parquet(path)


def _token_batch(part: int, rows: list[tuple], coded: list[bytes]) -> pa.RecordBatch:
    doc_ids, starts, lengths = zip(*rows)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    ids = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids, pa.int64()),
            pa.array(np.full(len(rows), part, np.int32)),
            pa.array(starts, pa.int64()),
            pa.array(lengths, pa.int32()),
            pa.ListArray.from_arrays(pa.array(offsets), ids),
        ],
        names=["doc_id", "part", "part_start", "n_tokens", "ids"],
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``, where ``start`` counts the ids of all documents before it.

    Parts hold ascending ranges of documents, so a part starts where the ones
    before it end; there is one total per written part.
    """
    table = spark.read.parquet(path)
    totals = table.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return table.join(starts, "part").select(
        "doc_id", (F.col("_before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long"), "ids"
    )


def ids_checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the list column ``ids`` by the CRC-32 of its little-endian 32-bit integers."""
    for batch in batches:
        lists = batch.column(batch.schema.get_field_index("ids"))
        offsets = lists.offsets.to_numpy()
        raw, base = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), 0
        view = memoryview(np.ascontiguousarray(raw)).cast("B")
        sums = [zlib.crc32(view[4 * (a - base) : 4 * (b - base)]) for a, b in zip(offsets, offsets[1:])]
        kept = [c for c in batch.schema.names if c != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])


def token_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token table of all documents, and give each document's place and checksum as read back."""
    path = job_folder(spark, "token_table")
    write_token_table(read_corpus(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_table(spark, path).mapInArrow(ids_checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
