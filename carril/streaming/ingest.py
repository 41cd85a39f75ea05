"""Load each arriving file exactly once into a raw table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carril.sources.tables import read_if_any


def ingest_arriving_files(spark: SparkSession, source_dir: str, schema: str, out_dir: str,
                          checkpoint_dir: str, name_glob: str | None = None,
                          fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived in ``source_dir`` since the last run, then stop.

    ``name_glob`` chooses files, or folders of part files, by name. The schema is declared, never
    inferred. Progress (which files were taken) lives in
    ``checkpoint_dir`` and the file sink commits each batch in its own log, so stopping and
    restarting neither loses nor repeats a row. Returns the whole table read back.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.load(f"{source_dir.rstrip('/')}/{name_glob or ''}").writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start(out_dir))
    query.awaitTermination()
    return read_if_any(spark, out_dir, schema)
