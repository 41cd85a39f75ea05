"""Hash-partitioned exchange of packed numpy arrays between tasks.

Word-level jobs move one or more small entries per word. As rows of their own these would cost
far more than their bytes, so each task packs its entries into one row per slot, and every slot
goes to one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_count(df: DataFrame) -> int:
    """As many slots as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(hashes: np.ndarray, slots: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per slot with the columns' values that belong there, as bytes.

    An entry's slot follows from the upper bits of its 64-bit hash.
    """
    slot = (hashes >> np.uint64(40)).astype(np.int64) % slots
    order = np.argsort(slot.astype(np.uint16) if slots <= 1 << 16 else slot, kind="stable")
    cuts = np.searchsorted(slot[order], np.arange(slots + 1))
    used = np.flatnonzero(np.diff(cuts))
    packed = {"slot": pa.array(used.astype(np.int32))}
    for name, values in columns.items():
        raw = np.ascontiguousarray(values[order])
        ends = np.append(cuts[used], cuts[-1]) * raw.itemsize
        packed[name] = pa.Array.from_buffers(pa.binary(), len(used), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
    return pa.RecordBatch.from_pydict(packed)


def gather(batches: Iterator[pa.RecordBatch], **types: type) -> dict[str, np.ndarray]:
    """Everything packed into one slot's partition, as one array per column."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in types}
    for batch in batches:
        for name, kind in types.items():
            column = batch.column(batch.schema.get_field_index(name))
            parts[name] += [np.frombuffer(x.as_buffer(), kind) for x in column]
    return {name: np.concatenate(parts[name]) if parts[name] else np.empty(0, kind) for name, kind in types.items()}


def unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of packed arrays, row by row, and how many each row has."""
    parts = [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.empty(0, kind) for x in column]
    return np.concatenate([np.empty(0, kind), *parts]), np.fromiter(map(len, parts), np.int64, len(parts))


def by_document(packed: DataFrame, kind: type) -> DataFrame:
    """One row per document, ``doc_id`` and ``found``, from entries packed by document.

    ``packed`` has the columns ``slot``, ``docs`` and ``found``. The entries of a document come
    from many partitions; they stay packed until they meet.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = gather(batches, docs=np.int64, found=kind)
        order = np.argsort(got["docs"], kind="stable")
        docs, found = got["docs"][order], got["found"][order]
        begins = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[:len(docs)])
        ends = (np.append(begins, len(docs)) * found.itemsize).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"doc_id": docs[begins], "found": pa.Array.from_buffers(
            pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(found)])})

    return packed.repartitionById(slot_count(packed), F.col("slot")).mapInArrow(collect, "doc_id long, found binary")


def exchange(df: DataFrame, send: Callable, sent: str, receive: Callable, received: str) -> DataFrame:
    """Run ``send`` on the rows of ``df``, bring each slot together and run ``receive`` on it."""
    packed = df.mapInArrow(send, f"slot int, {sent}")
    return packed.repartitionById(slot_count(df), F.col("slot")).mapInArrow(receive, received)
