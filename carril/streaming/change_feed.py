"""Apply a change feed as it arrives, keeping the current table restart-safe.

The winning change per key (latest by the order columns) is a streaming aggregation whose
state lives in the checkpoint. Each micro-batch adds the keys whose winner changed as one part
of the table, and the current table is the latest row per key over its parts. Late changes still
obey the order columns, because a key's winner only moves forward in that order.

Parts are merged by levels: ``FAN_IN`` parts of one level become one of the next. So the number of
parts to read grows with the logarithm of the number of batches, and a row is rewritten once a level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions.codes import code
from carril.operators.maintenance import VALID_OPS
from carril.sources.parts import commit_parts, new_part, newest_parts, read_parts

FAN_IN = 8


def _winners(changes: DataFrame, key: str, order: Sequence[str], op_col: str) -> DataFrame:
    ops = changes.withColumn(op_col, code(op_col)).where(F.col(op_col).isin(*VALID_OPS))
    payload = [c for c in ops.columns if c != key]
    return (ops.groupBy(key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("__w"))
            .select(key, *[F.col("__w")[c].alias(c) for c in payload]))


def _latest(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    payload = [c for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("__w"))
            .select(key, *[F.col("__w")[c].alias(c) for c in payload]))


def current_table(spark: SparkSession, table_dir: str, schema: str, key: str, order: Sequence[str]) -> DataFrame:
    """The current table: latest row per key over all committed parts."""
    return _latest(read_parts(spark, table_dir, newest_parts(spark, table_dir)[1], schema), key, order)


def add_batch(batch: DataFrame, batch_id: int, table_dir: str, key: str, order: Sequence[str], fan_in: int = FAN_IN) -> None:
    """Add a batch of winners to the table and merge full levels.

    A batch that is repeated after a stop starts from the commit before it, so it never counts twice.
    """
    spark = batch.sparkSession
    _, parts = newest_parts(spark, table_dir, before=batch_id)
    path, part = new_part(table_dir, "0")
    batch.write.parquet(path)
    parts.append(part)
    level = 0
    while len(full := [part for part in parts if part.tag == str(level)]) >= fan_in:
        level += 1
        path, part = new_part(table_dir, str(level))
        _latest(read_parts(spark, table_dir, full, batch.schema), key, order).write.parquet(path)
        parts = [part for part in parts if part not in full] + [part]
    commit_parts(spark, table_dir, batch_id, parts)


def stream_change_feed(spark: SparkSession, source_dir: str, schema: str, table_dir: str,
                       checkpoint_dir: str, key: str, order: Sequence[str],
                       name_glob: str | None = None, op_col: str = "op",
                       current_col: str = "is_current",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every change file that has arrived, then stop; returns the current table.

    I inserts, R replaces (inserting when absent), D replaces and marks the key not current.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(f"{source_dir.rstrip('/')}/{name_glob or ''}")
    winners = _winners(changes, key, order, op_col).withColumn(current_col, F.col(op_col) != "D")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, table_dir, key, order)

    query = (winners.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in winners.schema.fields)
    return current_table(spark, table_dir, out_schema, key, order)
