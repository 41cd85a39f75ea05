"""Streaming jobs: files arrive in two waves with a restart in between; the stream must
equal the batch result, losing and repeating nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from carril.sources.tables import SCHEMAS, read_table
from carril.streaming.ingest import ingest_arriving_files


def _two_waves(df, work, folder, name):
    """Split a table in two files by a hash of its rows; the second wave arrives later.

    Each wave is written aside and then moved into the watched folder in one step, the way
    a file lands complete.
    """
    wave = F.pmod(F.xxhash64(*df.columns), F.lit(2))

    def arrive(part, i):
        staged = f"{work}/staged_{i}"
        part.coalesce(1).write.parquet(staged)
        (file,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
        os.rename(f"{staged}/{file}", f"{folder}/{name}_{i}.parquet")

    return (lambda: arrive(df.where(wave == 0), 1), lambda: arrive(df.where(wave == 1), 2))


def test_ingest_takes_each_row_once_across_restarts(spark, sf_small):
    quotes = read_table(spark, sf_small, "quote_requests")
    work = tempfile.mkdtemp(prefix="carril-ingest-")
    src = f"{work}/incoming"
    os.makedirs(src)
    wave1, wave2 = _two_waves(quotes, work, src, "quote_requests")
    args = dict(source_dir=src, schema=SCHEMAS["quote_requests"], out_dir=f"{work}/table",
                checkpoint_dir=f"{work}/checkpoint")
    wave1()
    ingest_arriving_files(spark, **args)
    wave2()
    ingest_arriving_files(spark, **args)
    out = ingest_arriving_files(spark, **args)   # a restart with nothing new adds nothing
    assert out.schema == quotes.schema
    assert Counter(out.collect()) == Counter(quotes.collect())
