"""A key for every row of a document table, also where ids are missing or repeat, and rows chosen by key.

Documents are chosen by a list of keys that may be too long to broadcast. A bitmap of the keys' hashes,
a few bytes a key, goes to every task instead, and only rows that it names are joined with the list. So
the texts of all other documents aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.session import cut_lineage

_LOWEST = -(1 << 63)
_BITMAP = 1 << 15  # bits in one row of a bitmap
_BITS_A_KEY = 32  # one in 32 rows that aren't listed is joined in vain


def with_row_keys(docs: DataFrame, key: str, shared: str) -> DataFrame:
    """Add a ``key`` that only rows with the same ``doc_id`` and text share, and whether it is such a key.

    It is the ``doc_id`` where no other row has it. Rows that share an id or have none get a hash of
    id and text, below zero, and are marked by ``shared``. Only the repeated ids are joined with the
    documents, and a table without any is joined with nothing.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("__id")).where("__id is not null")
    repeated = cut_lineage(ids.groupBy("__id").agg(F.count("*").alias("n")).where("n > 1").select("__id"), "repeated_ids")
    found = docs.join(repeated, docs["doc_id"].cast("long") == repeated["__id"], "left")
    found = found.withColumn(shared, F.col("__id").isNotNull() | docs["doc_id"].isNull()).drop("__id")
    own = F.xxhash64(docs["doc_id"], docs["text"]).bitwiseOR(F.lit(_LOWEST))
    return found.withColumn(key, F.when(F.col(shared), own).otherwise(docs["doc_id"].cast("long")))


def rows_with_keys(docs: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``listed``, a stored table of distinct keys."""
    return _marked(docs, key, listed).where("__marked").drop("__marked").join(listed.hint("merge"), key, "left_semi")


def rows_without_keys(docs: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``key`` isn't in ``listed``, a stored table of distinct keys."""
    marked = _marked(docs, key, listed)
    looked_up = marked.where("__marked").join(listed.hint("merge"), key, "left_anti")
    return marked.where("not __marked").unionByName(looked_up).drop("__marked")


def _marked(docs: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Add ``__marked``: true for every row whose key is listed and for few others."""
    size = (listed.count() * _BITS_A_KEY // _BITMAP + 1) * _BITMAP
    bit = F.pmod(F.xxhash64(key), F.lit(size))
    bits = listed.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BITMAP).alias("__row")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BITMAP).alias("__bits"))
    rows = docs.withColumn("__bit", bit).withColumn("__row", F.floor(F.col("__bit") / _BITMAP)).join(F.broadcast(bits), "__row", "left")
    byte = F.substring("__bits", (F.col("__bit") % _BITMAP / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("__bit") % 8).cast("int")) == 1
    return rows.withColumn("__marked", F.coalesce(marked, F.lit(False))).drop("__row", "__bit", "__bits")
