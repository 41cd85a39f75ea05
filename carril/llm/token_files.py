"""Token files: documents as token ids in compressed byte planes, with a chunk index.

A token file table has one row per *chunk*, which holds whole documents. A chunk's ids are cut
into blocks of a fixed size. The bytes of a block are transposed into planes (all lowest bytes,
all second bytes, ...), since the higher bytes of token ids vary much less than the lower ones,
and each plane is compressed with zstandard on its own. The columns besides ``blocks`` are the
chunk index: they tell which documents and how many ids a chunk holds without reading any plane.
The table is an ordinary Parquet folder, so writing survives lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carril.llm.text import text_chunks
from carril.llm.tokens import encoder, tokenizer_path
from carril.session import new_run_dir

BLOCK_IDS = 1 << 16
CHUNKS = ("part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "blocks array<array<binary>>")
_CHUNK_TYPES = [("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary())))]


def split_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[list[bytes]]:
    """Unsigned 32-bit ids as blocks of four compressed byte planes, lowest bytes first."""
    press = zstandard.ZstdCompressor(level=1)
    blocks = (ids[k:k + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4) for k in range(0, len(ids), block_ids))
    return [[press.compress(np.ascontiguousarray(block[:, plane])) for plane in range(4)] for block in blocks]


def join_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that ``split_planes`` was given."""
    press = zstandard.ZstdDecompressor()
    parts = [np.stack([np.frombuffer(press.decompress(plane), np.uint8) for plane in block], 1) for block in blocks]
    return np.concatenate(parts).reshape(-1).view("<u4") if parts else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every document and write a token file table to ``path``, in ascending ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``. Each document's ids are followed by ``end_id``; a NULL
    or empty text has only that. Rows with equal ids are ordered by their text, a NULL id is first.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(partial(_encode_chunks, tokenizer=tokenizer, end_id=end_id), CHUNKS)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file table, from its planes.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    index = chunks.select("part", "chunk", "n_ids")
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    starts = (index.withColumn("chunk_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
              .select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("chunk_start")))
    docs = chunks.mapInArrow(_decode_chunks, "part int, chunk int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("chunk_start")).alias("start"), "n_tokens", "ids_crc32")


def token_files_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files under the shared folder and read them back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path)


def _encode_chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, chunk = TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows, texts in text_chunks(batch):
            ids, first = encoder(tokenizer).encode(texts)
            ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
            row = (part, chunk, len(ids), rows.column(0).to_pylist(), np.diff(first), split_planes(ids))
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, (_, kind) in zip(row, _CHUNK_TYPES, strict=True)],
                                             [name for name, _ in _CHUNK_TYPES])
            chunk += 1


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = join_planes(row["blocks"]), np.array(row["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(lengths), pa.int32()),
                "chunk": pa.array([row["chunk"]] * len(lengths), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": starts, "n_tokens": lengths,
                "ids_crc32": pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(starts, lengths, strict=True)], pa.int64())})
