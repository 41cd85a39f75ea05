"""Exact token length histogram of a corpus and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carril.llm.text import text_chunks
from carril.llm.tokens import encoder, tokenizer_path


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of documents per ``source`` and length in tokens.

    ``docs`` needs ``source`` and ``text``. Each batch is counted where it is encoded, so only
    distinct lengths are shuffled. A NULL text has no tokens; a NULL source is a group of its own.
    """
    counted = docs.select(F.col("source").cast("string"), "text").mapInArrow(
        partial(_count_lengths, tokenizer=tokenizer), "source string, n_tokens long, documents long")
    return counted.groupBy("source", "n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals, quantiles and truncated totals of a length histogram for every context limit.

    Every distinct length of a source is a row, and what holds for a limit between two lengths
    follows from the lower one. ``scope`` is ``source`` or ``all`` (every source together).

    * ``documents``: documents of exactly that length
    * ``longer_documents``, ``longer_tokens``: those beyond the limit, from suffix sums
    * ``total_tokens``: of all the source's documents
    * ``kept_tokens``: what is left when each document is cut at the limit
    * ``share_within``: share of documents no longer than the limit, that is, which quantile it is

    An empty table gives an empty table.
    """
    total = histogram.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    rows = histogram.select(F.lit("source").alias("scope"), "source", "n_tokens", "documents").union(
        total.select(F.lit("all"), F.lit(None).cast("string"), "n_tokens", "documents"))
    group = Window.partitionBy("scope", "source")
    beyond = group.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    return (rows.withColumns({
        "longer_documents": F.coalesce(F.sum("documents").over(beyond), F.lit(0)),
        "longer_tokens": F.coalesce(F.sum(tokens).over(beyond), F.lit(0)),
        "total_tokens": F.sum(tokens).over(group),
        "all_documents": F.sum("documents").over(group)})
        .withColumn("kept_tokens", F.expr("total_tokens - longer_tokens + n_tokens * longer_documents"))
        .withColumn("share_within", F.expr("1 - longer_documents / all_documents")).drop("all_documents"))


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context limit report of all documents in byte-level BPE tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return context_limits(length_histogram(docs, tokenizer_path("byte_bpe_50k.json")))


def _count_lengths(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch):
            _, first = encoder(tokenizer).encode(texts)
            table = pa.table({"source": rows.column(0), "n_tokens": np.diff(first)})
            counts = table.group_by(["source", "n_tokens"]).aggregate([([], "count_all")])
            yield from counts.rename_columns(["source", "n_tokens", "documents"]).combine_chunks().to_batches()
