"""Search for benchmark passages in documents by SimHash fingerprints of item-sized windows.

Every benchmark item is compared with the windows of its own length. Windows without a single
shingle of the benchmark are left out first, as their similarity to any item is 0. The others
get a 64-bit SimHash fingerprint. Fingerprints are looked up in eight blocks of eight bits, each
within one bit: two fingerprints that differ in at most 15 bits agree in some block but for one
bit, so no fingerprint within that radius is missed. The weighted shingle similarity of what is
found is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.text import PUNCTUATION, HashIndex, mix, ngrams, scan_words, text_chunks

RADIUS = 15
SIMILARITY = 0.8
INDEX_CHARS = 4_000_000  # benchmark text that one index holds; a larger benchmark takes several
_BITS = np.arange(64, dtype=np.uint64)
HITS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each shingle's weight, with a sign for each of its 64 bits."""
    return np.where((hashes[:, None] >> _BITS) & np.uint64(1), weights[:, None], -weights[:, None])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return ((votes > 0).astype(np.uint64) << _BITS).sum(-1, dtype=np.uint64)


class BenchmarkIndex:
    """Fingerprints and shingle weights of benchmark items.

    A shingle's weight is one over the number of different item texts of the whole benchmark that
    have it, so that phrases common to many questions count for little. All other shingles weigh 1.
    ``shared`` and ``counts`` name the shingles of several texts. As an edit of a text with many
    shared phrases weighs more than what it leaves, items are also compared with equal weights.
    """

    def __init__(self, item_ids: list[int], texts: list[str | None], shingle: int, shared: np.ndarray, counts: np.ndarray):
        words = scan_words(pa.array(texts, pa.string()).fill_null(""), PUNCTUATION, fold_case=True)
        hashes, at = ngrams(words, shingle)
        self.shingles, self.shared = HashIndex(hashes), HashIndex(shared)
        self.weights = np.append(1 / counts[np.argsort(shared)], 1.0)  # the last is for all others
        self.item_ids, self.counts, self.shingle = item_ids, words.counts, shingle
        self.sets: list[dict[int, float]] = [{} for _ in item_ids]
        scales = self.scales(hashes)
        self.prints = np.zeros((len(scales), len(item_ids)), np.uint64)
        first = np.searchsorted(at, words.first)
        for item in np.flatnonzero(np.diff(first)):
            own = slice(first[item], first[item + 1])
            self.prints[:, item] = [_fingerprints(_votes(hashes[own], weights[own]).sum(0)) for weights in scales]
            self.sets[item] = dict(zip(hashes[own].tolist(), scales[0][own].tolist(), strict=True))
        self.longest = int(self.counts.max(initial=0))
        self.by_length = [(int(n), np.flatnonzero(self.counts == n)) for n in np.unique(self.counts) if n >= shingle]
        # near[scale, block, value, item]: whether the item's block differs from the value in one bit at most
        blocks = self.prints.view(np.uint8).reshape(len(scales), -1, 8).transpose(0, 2, 1)
        self.near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ blocks[:, :, None, :]) <= 1

    def scales(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The shingles' weights and, where the benchmark has shared shingles, equal weights."""
        weights = self.weights[self.shared.find(hashes)]
        return [weights, np.ones(len(hashes))] if len(self.weights) > 1 else [weights]

    def candidates(self, prints: np.ndarray, items: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints differ in at most ``RADIUS`` bits."""
        blocks = prints.view(np.uint8).reshape(-1, 8)
        found = np.zeros((len(prints), len(items)), bool)
        for block in range(8):
            found |= self.near[scale, block][:, items][blocks[:, block]]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ self.prints[scale, items[item]]) <= RADIUS
        return window[close], items[item[close]]

    def similarity(self, window: dict[int, float], item: int) -> float:
        """Weight of the common shingles over that of all shingles of either, or their numbers if that is more."""
        other = self.sets[item]
        common = [weight for shingle, weight in window.items() if shingle in other]
        weight = sum(common)
        return max(weight / (sum(window.values()) + sum(other.values()) - weight),
                   len(common) / (len(window) + len(other) - len(common)))

    def search(self, hashes: np.ndarray, known: np.ndarray, n_words: int, least: float) -> dict[int, tuple]:
        """Best window of a text for each item that it holds: similarity, first word, words.

        ``hashes`` are the text's shingles and ``known`` tells which of them the index has.
        """
        scales = self.scales(hashes)
        hits = np.flatnonzero(known)
        best: dict[int, tuple] = {}
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > self.longest) + 1):
            low, high = max(0, group[0] - self.longest), min(len(hashes), group[-1] + self.longest + 1)
            seen = np.concatenate(([0], np.cumsum(known[low:high])))
            for scale, weights in enumerate(scales):
                sums = np.concatenate((np.zeros((1, 64)), np.cumsum(_votes(hashes[low:high], weights[low:high]), 0)))
                for length, items in self.by_length:
                    span = min(length, n_words) - self.shingle + 1
                    starts = np.arange(len(sums) - span)
                    starts = starts[seen[starts + span] > seen[starts]]
                    if not len(starts):
                        continue
                    windows, found = self.candidates(_fingerprints(sums[starts + span] - sums[starts]), items, scale)
                    for at, item in zip((starts[windows] + low).tolist(), found.tolist(), strict=True):
                        window = dict(zip(hashes[at:at + span].tolist(), scales[0][at:at + span].tolist(), strict=True))
                        score = self.similarity(window, item)
                        if score >= least and score > best.get(item, (0,))[0]:
                            best[item] = (score, at, span + self.shingle - 1)
        return best


def _text_shingles(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Every text's shingles, with a number that equal word sequences have in common."""
    for batch in batches:
        for _, texts in text_chunks(batch):
            words = scan_words(texts, PUNCTUATION, fold_case=True)
            hashes, at = ngrams(words, shingle)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
            first = np.searchsorted(at, words.first)
            same = np.repeat(sums[first[1:]] - sums[first[:-1]], np.diff(first))
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(hashes.view(np.int64)), "same": pa.array(same.view(np.int64))})


def _shared_shingles(items: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different texts have, and in how many they stand."""
    found = (items.select("text").mapInArrow(partial(_text_shingles, shingle=shingle), "shingle long, same long")
             .distinct().groupBy("shingle").count().where("count > 1").toArrow())
    return found["shingle"].to_numpy().view(np.uint64), found["count"].to_numpy()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = SIMILARITY,
                       index_chars: int = INDEX_CHARS) -> DataFrame:
    """Documents that hold a benchmark item, with its best matching window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Words are
    lower-cased runs of letters and digits. Returns ``doc_id``, ``item_id``, the window's
    ``first_word`` and ``n_words``, and the ``similarity``, weighted or not, whichever is more, once
    for each document and item. A text shorter than an item is one window. Items with fewer words than a shingle say
    too little to be looked for; NULL and empty texts hold nothing. The benchmark is read in
    parts of ``index_chars`` characters, each of which is sent to all tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [docs.mapInArrow(partial(_search, index=index, similarity=similarity), HITS)
             for index in _indexes(benchmark, shingle, index_chars)]
    return reduce(DataFrame.union, found)


def _indexes(benchmark: DataFrame, shingle: int = 5, index_chars: int = INDEX_CHARS) -> Iterator[Broadcast]:
    """The benchmark's items in parts of ``index_chars`` characters, each as a broadcast index."""
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // index_chars) + 1
    shared, counts = _shared_shingles(items, shingle)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield items.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([row.item_id for row in rows], [row.text for row in rows], shingle, shared, counts))


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay.

    Every row is judged by its own text, also where ``doc_id`` is NULL or repeated.
    """
    for index in _indexes(benchmark):
        docs = docs.where(~_holds_item(index)("text"))
    return docs


def _holds_item(index, similarity: float = SIMILARITY) -> Callable:
    """Function of a text column: whether the text holds an item of the index."""
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        held = np.zeros(len(texts), bool)
        held[[row for row, _ in _found(pa.RecordBatch.from_arrays([texts], ["text"]), index.value, similarity)]] = True
        return pa.array(held)

    return holds


def _found(batch: pa.RecordBatch, index: BenchmarkIndex, similarity: float) -> Iterator[tuple[int, dict[int, tuple]]]:
    """Rows of a batch that hold items, with the best window for each item."""
    before = 0
    for _, texts in text_chunks(batch):
        words = scan_words(texts, PUNCTUATION, fold_case=True)
        hashes, at = ngrams(words, index.shingle)
        known = index.shingles.find(hashes) >= 0
        first = np.searchsorted(at, words.first)
        for doc in np.unique(np.searchsorted(words.first, at[known], "right") - 1).tolist():
            own = slice(first[doc], first[doc + 1])
            best = index.search(hashes[own], known[own], int(words.counts[doc]), similarity)
            if best:
                yield before + doc, best
        before += len(texts)


def _search(batches: Iterator[pa.RecordBatch], index, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(batch.column(0)[row].as_py(), index.value.item_ids[item], at, size, score)
                 for row, best in _found(batch, index.value, similarity) for item, (score, at, size) in best.items()]
        yield pa.RecordBatch.from_pydict({
            name: pa.array([hit[k] for hit in found], pa.float64() if name == "similarity" else pa.int64())
            for k, name in enumerate(("doc_id", "item_id", "first_word", "n_words", "similarity"))})
