"""Packing of tokenized documents into training sequences of a fixed length.

Packing is online and in bounded space: every partition keeps a fixed number of open windows. A
piece goes to the window that it fills best; when none has room, the fullest window is closed and
a new one opened. What is still open at the end is merged across partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.text import runs, text_chunks
from carril.llm.tokens import encoder, tokenizer_path
from carril.session import cut_lineage

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_MERGED = 1 << 62  # sequences made of merged windows are numbered from here


class OpenWindows:
    """A fixed number of windows that are being filled."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.free: list[tuple[int, int]] = []  # room left and number of each open window, sorted
        self.held: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece where it leaves the least room; return the rows of a window closed for it."""
        at = bisect_left(self.free, (length, -1))
        closed: list[tuple] = []
        if at == len(self.free):
            if len(self.free) == self.most:
                closed = self.held.pop(self.free.pop(0)[1])
            room, number = self.size, self.next_id
            self.next_id += 1
            self.held[number] = []
        else:
            room, number = self.free.pop(at)
        self.held[number].append((*piece, number, self.size - room))
        if room == length:
            return closed + self.held.pop(number)
        insort(self.free, (room - length, number))
        return closed

    def rest(self) -> list[tuple]:
        """Rows of all windows that are still open."""
        return [row for rows in self.held.values() for row in rows]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, windows: int = 64,
                   merged_tasks: int = 256) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``. A document is its token ids and ``end_id``, so a NULL
    or empty text is one token. Documents longer than a sequence are cut into full sequences and
    a rest; all others stay whole. Returns one row per piece: its document, first token
    (``start``), ``length``, checksum of its ids as little-endian 32-bit integers, the document's
    tokens, and its sequence and place there. Places of a sequence follow on one another from 0.

    The windows left open by ``merged_tasks`` partitions are merged by one task.
    """
    placed = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_fill_windows, tokenizer=tokenizer, size=size, end_id=end_id, windows=windows),
        PIECES + ", part int"), "packed")
    left = placed.where("part is not null").withColumn("part", (F.col("part") / merged_tasks).cast("int"))
    merged = (left.repartition("part").sortWithinPartitions("part", F.desc("length"), "doc_id", "start", "ids_crc32")
              .mapInArrow(partial(_merge_windows, size=size), PIECES))
    return placed.where("part is null").drop("part").union(merged)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in byte-level BPE tokens, packed into sequences of 1,024."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def _rows(rows: list[tuple], names: list[str], part: int | None = None) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    batch = {name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=True)}
    if part != -1:
        batch["part"] = pa.array([part] * len(rows), pa.int32())
    return pa.RecordBatch.from_pydict(batch)


_NAMES = [column.split()[0] for column in PIECES.split(", ")]


def _fill_windows(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int,
                  windows: int) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    opened = OpenWindows(size, windows, part << 32)
    for batch in batches:
        for chunk, texts in text_chunks(batch):
            ids, first = encoder(tokenizer).encode(texts)
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            done: list[tuple] = []
            for doc, begin, end in zip(chunk.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                for at in range(begin, end, size):
                    length = min(size, end - at)
                    piece = (doc, at - begin, length, zlib.crc32(ids[at:at + length]), end - begin)
                    done += opened.place(piece, length)
            yield _rows(done, _NAMES)
    yield _rows(opened.rest(), _NAMES, part)


def _merge_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of open windows anew, the longest first."""
    for part, rows in runs(batches, "part"):
        pieces = rows.select(_NAMES[:5]).to_pydict()
        opened = OpenWindows(size, rows.num_rows, _MERGED + (int(part) << 32))
        done: list[tuple] = []
        for piece in zip(*pieces.values(), strict=True):
            done += opened.place(piece, piece[2])
        yield _rows(done + opened.rest(), _NAMES, -1)
