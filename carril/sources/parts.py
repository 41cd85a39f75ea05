"""Tables that change by adding parts.

A part is a folder of Parquet files that never changes. A commit is one small file that names the
parts which make up the table from then on, so a table moves from one state to the next in a single
step. What a stopped job wrote without a commit is never read, and running the job again repairs
it. Nothing is overwritten or deleted: parts that the newest commit no longer names stay until their
owner removes them. One job at a time may write to a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carril.sources.tables import read_if_any

_COMMIT = "path string, tag string"


class Part(NamedTuple):
    path: str  # below the table's folder
    tag: str


def newest_parts(spark: SparkSession, table_dir: str, before: int | None = None) -> tuple[int, list[Part]]:
    """Number and parts of the newest commit, or of the newest one below ``before``; -1 without any.

    Commits are found by their names; only the chosen one is read.
    """
    files = read_if_any(spark, f"{table_dir}/commits", _COMMIT).inputFiles()
    found = [(int(match[1]), file) for file in files if (match := re.search(r"/number=(\d+)/", file))]
    number, file = max((x for x in found if before is None or x[0] < before), default=(-1, ""))
    rows = spark.read.schema(_COMMIT).parquet(file).collect() if file else []
    return number, sorted(Part(*row) for row in rows if row.path)


def new_part(table_dir: str, tag: str) -> tuple[str, Part]:
    """Where to write a new part, and its entry for the next commit."""
    path = f"parts/{uuid.uuid4().hex}"
    return f"{table_dir}/{path}", Part(path, tag)


def commit_parts(spark: SparkSession, table_dir: str, number: int, parts: Sequence[Part]) -> None:
    """Make ``parts`` the table's state. A commit that is repeated must name parts with the same rows."""
    rows = spark.createDataFrame(list(parts) or [(None, None)], _COMMIT)
    rows.coalesce(1).write.mode("append").parquet(f"{table_dir}/commits/number={number}")


def read_parts(spark: SparkSession, table_dir: str, parts: Sequence[Part], schema: str | StructType) -> DataFrame:
    """The rows of some parts of a table."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_dir}/{part.path}" for part in parts])
