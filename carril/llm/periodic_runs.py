"""Periodic runs of words: places where a text says the same sequence over and over.

Every run has a Lyndon root, the longest Lyndon word that starts where it starts, in the order of
the words or in the reverse order. So each place gives at most two candidates, which longest common
extensions to the right and left turn into the whole run. Suffix trees of the words and of their
reversal answer these extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.llm.suffix_tree import SuffixTree, next_smaller
from carril.llm.text import Words, ranges, scan_words, sequence_hashes, text_chunks

_SEED = 8  # words of a run that must have stood in the text before


def collapse_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    ``docs`` needs ``doc_id`` and ``text``; words are separated by ASCII white space. A run is a
    stretch of words with smallest period ``q`` that can't be extended, at least ``least_length``
    words and ``least_periods`` (2 or more) periods long. ``least_length`` must be at least 16.

    Returns per row of ``docs``: ``doc_id``, ``runs`` (start, length and period in words, by start
    and period) and ``text``, the words outside runs or in a run's first period, joined by one
    blank. NULL and empty texts have no runs and an empty text. Every row is judged on its own, so
    repeated rows and NULL ids stay.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        partial(_collapse, least_length=least_length, least_periods=least_periods),
        f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repetitive run, and checksums of runs and text.

    The most repetitive run has the most periods; of equal ones, the first and then the one with the
    smallest period. ``exponent_milli`` is its number of periods in thousandths, rounded down.
    """
    none = F.expr("cast(null as struct<start: long, length: long, period: long>)")
    best = F.aggregate("runs", none, lambda a, b: F.when(
        a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def find_runs(symbols: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """Start, length and period of every run of a sequence, sorted."""
    size = len(symbols)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    ahead, behind = SuffixTree(symbols), SuffixTree(symbols[::-1])
    other = np.empty(size + 1, np.int64)
    other[ahead.tour(descending=True)[0]] = np.arange(size + 1)
    found = []
    for ranks in (ahead.rank, other):
        to = next_smaller(ranks)[:size]
        at = np.flatnonzero(to < size)
        to = to[at]
        ends = to + ahead.common_prefix(at, to)
        back = np.zeros(len(at), np.int64)
        inner = at > 0
        back[inner] = behind.common_prefix(size - at[inner], size - to[inner])
        found.append(np.stack((at - back, ends - at + back, to - at), axis=1))
    runs = np.concatenate(found)
    return np.unique(runs[(runs[:, 1] >= least_length) & (runs[:, 1] >= least_periods * runs[:, 2])], axis=0)


def _stretches(words: Words, least_length: int, least_periods: int) -> Iterator[tuple[int, int, int]]:
    """Parts of texts that hold all their runs: text, first word and end.

    After its first period, every run of ``_SEED`` words inside a run stood in the text before, no
    further back than that period. Such places form a stretch that is at least as long as the other
    periods without the last words.
    """
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    seeds = sequence_hashes(words.hashes, _SEED)
    if not len(seeds):
        return
    order = np.argsort(seeds, kind="stable")
    same = (seeds[order[1:]] == seeds[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
    back = np.full(len(seeds), len(owners) + 1)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    back[owners[:len(seeds)] != owners[_SEED - 1:]] = len(owners) + 1  # seeds that reach into the next text
    inside = back <= len(owners)
    for _ in range(3):  # a shorter stretch allows shorter periods only
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        longest = (ends - starts + _SEED - 1) // (least_periods - 1)
        fits = ends - starts + _SEED - 1 >= least_length - least_length // least_periods
        at = ranges(starts[fits], (ends - starts)[fits])
        inside = np.zeros(len(seeds), bool)
        inside[at] = back[at] <= np.repeat(longest[fits], (ends - starts)[fits])
    text = end = -1
    start = 0
    for a, b, period in zip(starts[fits].tolist(), ends[fits].tolist(), longest[fits].tolist(), strict=True):
        owner = int(owners[a])
        a = max(a - period - 1, int(words.first[owner]))
        b = min(b + _SEED, int(words.first[owner + 1]))
        if owner == text and a < end:
            start, end = min(start, a), max(end, b)
        else:
            if text >= 0:
                yield text, start, end
            text, start, end = owner, a, b
    if text >= 0:
        yield text, start, end


def _collapse(batches: Iterator[pa.RecordBatch], least_length: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch):
            words = scan_words(texts)
            found: dict[int, list[np.ndarray]] = {}
            for text, start, end in _stretches(words, least_length, least_periods):
                runs = find_runs(words.hashes[start:end], least_length, least_periods)
                if len(runs):
                    runs[:, 0] += start - words.first[text]
                    found.setdefault(text, []).append(runs)
            data = words.data.tobytes()
            bounds = words.bounds.tolist()
            kept = []
            for text, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                pieces = data[begin:end].split()
                if text in found:
                    # words after the first period of any run, from where such parts begin and end
                    runs = np.concatenate(found[text])
                    depth = np.zeros(len(pieces) + 1, np.int64)
                    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                    pieces = [pieces[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                kept.append(b" ".join(pieces))
            texts_runs = [np.concatenate(found[k]) if k in found else np.empty((0, 3), np.int64) for k in range(len(texts))]
            flat = np.concatenate(texts_runs)
            ends = np.concatenate(([0], np.cumsum([len(runs) for runs in texts_runs]))).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[:, k])) for k in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), runs), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])
