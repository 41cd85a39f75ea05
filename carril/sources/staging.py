"""Staging-file ingestion: load the files whose name starts with a prefix."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ingest_staging_files(spark: SparkSession, directory: str, prefix: str, fmt: str,
                         schema: str, limit: int | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Rows of every ``fmt`` file in ``directory`` whose name starts with ``prefix``.

    A folder of part files with such a name counts as one file. No match gives an empty table.

    The schema is declared, never inferred; each row carries the file it came from
    (``source_file``, from the file metadata column). ``limit`` keeps only N rows, for a
    trial load; it is the feature, not a cap on a real load.
    """
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    try:
        df = reader.load(f"{directory.rstrip('/')}/{prefix}*")
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], f"{schema}, source_file string")
    return df.limit(limit) if limit is not None else df
