"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizers first encode the whole text. Where tokens of both end at the same byte and the next
ones begin with a blank, the text is cut into windows, most of them one word long. Equal windows of
token ids are aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.text import mix, range_hashes, ranges, running_sums, text_chunks
from carril.llm.tokens import encoder, tokenizer_path
from carril.session import cut_lineage

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_MOST_WINDOWS = 1_000_000  # kept in memory by one worker; beyond that it starts afresh


class Windows(NamedTuple):
    """Aligned windows. The parts of each follow on one another, and the sizes say how long they are."""

    text: np.ndarray  # groups as bytes, each closed by a semicolon
    text_sizes: np.ndarray
    pairs: np.ndarray  # linked pairs of ids, as a * vocabulary of b + b
    pair_sizes: np.ndarray
    group_sizes: np.ndarray  # number of groups


class Vocabulary:
    """The bytes that every id stands for, one after another."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)


class Aligner:
    """Aligns columns of text, and remembers the windows it has seen by their token ids."""

    def __init__(self, a_path: str, b_path: str):
        self.encoders = encoder(a_path, plain=True), encoder(b_path, plain=True)
        self.a, self.b = (Vocabulary(x.token_bytes()) for x in self.encoders)
        self.span = len(self.b.sizes)
        self.digits = Vocabulary([f"{k},".encode() for k in range(max(len(self.a.sizes), self.span))])
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of windows
        self.places = np.empty(0, np.int64)  # of each among the windows below
        self.windows = Windows(np.empty(0, np.uint8), *(np.empty(0, np.int64) for _ in range(4)))

    def align(self, texts: pa.Array, digests: bool) -> dict[str, pa.Array]:
        """The columns of ``align_tokens`` for texts that are neither NULL nor empty."""
        texts = pc.binary_join_element_wise(pa.scalar(" "), texts, pa.scalar(""))
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds -= bounds[0]
        coded = [x.encode(texts) for x in self.encoders]
        good = np.logical_and(*(_same_bytes(v, *c, data, bounds) for v, c in zip((self.a, self.b), coded, strict=True)))
        counts = {name: np.zeros(len(texts), np.int64) for name in _COUNTS}
        groups = [""] * len(texts)
        links = np.empty(0, np.int64)
        if good.any():
            if not good.all():
                data = data[np.repeat(good, np.diff(bounds))]
                coded = [(ids[np.repeat(good, np.diff(first))], np.concatenate(([0], np.cumsum(np.diff(first)[good]))))
                         for ids, first in coded]
            (a, a_first), (b, b_first) = coded
            a_cuts, b_cuts = self._window_ends(a, b, data)
            at, known = self._find_windows(a, b, a_cuts, b_cuts), self.windows
            first = np.concatenate(([0], np.searchsorted(a_cuts, a_first[1:]) + 1))  # each text's windows

            def joined(parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                return (parts[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])],
                        np.concatenate(([0], np.cumsum(sizes[at])))[first])

            links, link_ends = joined(known.pairs, known.pair_sizes)
            text, text_ends = joined(known.text, known.text_sizes)
            places = np.flatnonzero(good)
            counts["n_a"][places], counts["n_b"][places] = np.diff(a_first), np.diff(b_first)
            counts["n_links"][places] = np.diff(link_ends)
            counts["n_groups"][places] = np.add.reduceat(known.group_sizes[at], first[:-1])
            said = text.tobytes()
            for place, begin, end in zip(places.tolist(), text_ends[:-1].tolist(), text_ends[1:].tolist(), strict=True):
                part = said[begin:end - 1]
                groups[place] = hashlib.sha256(part).hexdigest() if digests else part.decode()
        owners = np.repeat(np.arange(len(texts)), counts["n_links"])
        keys, times = np.unique(owners << 40 | links, return_counts=True)
        ends = pa.array(np.searchsorted(keys >> 40, np.arange(len(texts) + 1)), pa.int32())
        return {**{name: pa.array(values) for name, values in counts.items()}, "groups": pa.array(groups, pa.string()),
                "pairs": pa.ListArray.from_arrays(ends, pa.array(keys & ((1 << 40) - 1))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))}

    def _window_ends(self, a: np.ndarray, b: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of both kinds up to each end of a window."""
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends = np.zeros(len(data) + 1, bool)
        ends[a_ends] = True
        shared = np.flatnonzero(ends[b_ends] & (np.append(data, 0x20)[b_ends] == 0x20))
        return np.searchsorted(a_ends, b_ends[shared]) + 1, shared + 1

    def _find_windows(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """Which known window stands at each place, after aligning those that are new."""
        a_begins, b_begins = np.concatenate(([0], a_cuts[:-1])), np.concatenate(([0], b_cuts[:-1]))
        hashes = mix(range_hashes(running_sums(a.astype(np.uint64)), a_begins, a_cuts)
                     + np.uint64(3) * range_hashes(running_sums(b.astype(np.uint64)), b_begins, b_cuts))
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _MOST_WINDOWS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, 0)[at] != distinct
        new |= at == len(self.known)
        if new.any():
            chosen = first[new]
            a_sizes, b_sizes = (a_cuts - a_begins)[chosen], (b_cuts - b_begins)[chosen]
            aligned = self.align_windows(a[ranges(a_begins[chosen], a_sizes)], b[ranges(b_begins[chosen], b_sizes)],
                                         np.cumsum(a_sizes))
            places = len(self.windows.text_sizes) + np.arange(len(chosen))
            self.windows = Windows(*map(np.concatenate, zip(self.windows, aligned, strict=True)))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], places)
            at = np.searchsorted(self.known, distinct)
        return self.places[at][number]

    def align_windows(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray) -> Windows:
        """Align windows of token ids that stand one after another; ``a_cuts`` says where each ends in ``a``.

        Between two neighbouring token ends, one token of each kind covers the text: these are linked.
        """
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        of_a, of_b = (np.bincount(ends, minlength=a_ends[-1] + 1).astype(bool) for ends in (a_ends, b_ends))
        ends, shared = np.flatnonzero(of_a | of_b), np.flatnonzero(of_a & of_b)
        pairs = a[np.searchsorted(a_ends, ends)].astype(np.int64) * self.span + b[np.searchsorted(b_ends, ends)]
        # ids in the order in which they are written, each with the sign after it
        group = np.concatenate((2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1))
        order = np.argsort(group, kind="stable")
        ids = np.concatenate((a, b))[order]
        signs = np.concatenate((np.where(of_b[a_ends], ord("|"), ord(",")), np.where(of_a[b_ends], ord(";"), ord(","))))[order]
        sizes = self.digits.sizes[ids]
        text = self.digits.bytes[ranges(self.digits.starts[ids], sizes)]
        text_ends = np.cumsum(sizes)
        text[text_ends - 1] = signs
        cuts = a_ends[a_cuts - 1]  # in bytes
        last = np.flatnonzero(signs == ord(";"))  # last id of each group
        groups, links = np.searchsorted(shared, cuts) + 1, np.searchsorted(ends, cuts) + 1
        return Windows(text, np.diff(text_ends[last[groups - 1]], prepend=0), pairs, np.diff(links, prepend=0), np.diff(groups, prepend=0))


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text say exactly its bytes."""
    sizes = vocabulary.sizes[ids]
    ends = np.concatenate(([0], np.cumsum(sizes)))[first]
    same = np.diff(ends) == np.diff(bounds)
    if not same.all():
        chosen = np.repeat(same, np.diff(first))
        ids, sizes, data = ids[chosen], sizes[chosen], data[np.repeat(same, np.diff(bounds))]
    wrong = np.flatnonzero(vocabulary.bytes[ranges(vocabulary.starts[ids], sizes)] != data)
    if len(wrong):
        texts = np.flatnonzero(same)
        same[texts[np.searchsorted(np.cumsum(np.diff(bounds)[texts]), wrong, "right")]] = False
    return same


_aligners: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, a_path: str, b_path: str, digests: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers over every text.

    ``docs`` needs ``doc_id`` and ``text``. ``a_path`` names a byte-level file of the tokenizers
    library, ``b_path`` a sentencepiece model. Both encode the text after one blank; names of special
    tokens are plain text. Token ends that both share cut a text into groups; two tokens whose bytes
    overlap are linked.

    Returns per row: ``doc_id``; the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups`` and
    ``n_links``; ``groups`` as ``a1,a2|b1;a3|b2,b3`` or, with ``digests``, its SHA-256; each linked
    pair of ids once in ``pairs``, as ``a * vocabulary of b + b``, and in ``times`` how often it is
    linked. NULL and empty texts, and texts whose tokens don't say their exact bytes, have no tokens:
    zeros, an empty ``groups`` and no pairs. Every row counts on its own, repeated ids too.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get((a_path, b_path)) or _aligners.setdefault((a_path, b_path), Aligner(a_path, b_path))
        for batch in batches:
            for rows, texts in text_chunks(batch):
                filled = pc.greater(pc.binary_length(texts), 0)
                for part in (True, False):
                    mask = filled if part else pc.invert(filled)
                    some = rows.filter(mask)
                    if some.num_rows:
                        found = aligner.align(texts.filter(mask), digests) if part else _no_tokens(some.num_rows)
                        yield pa.RecordBatch.from_pydict({"doc_id": some.column(0), **found})

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, groups string, pairs array<long>, times array<int>")


def _no_tokens(rows: int) -> dict[str, pa.Array]:
    return {**{name: pa.array([0] * rows, pa.int64()) for name in _COUNTS}, "groups": pa.array([""] * rows),
            "pairs": pa.array([[]] * rows, pa.list_(pa.int64())), "times": pa.array([[]] * rows, pa.list_(pa.int32()))}


def rate_links(aligned: DataFrame, b_size: int, most_common: int = 300_000) -> DataFrame:
    """Add to aligned documents how common their links are.

    ``aligned`` comes from ``align_tokens``, ``b_size`` is the vocabulary of the second tokenizer. A
    pair of ids counts once for each row that links it. ``n_best`` is the number of a document's links
    whose pair no other pair of the same first id exceeds, ``count_sum`` the sum of its links' counts.

    The ``most_common`` pairs stand in nearly every document, so their counts are sent to all tasks;
    documents and counts are shuffled only for the others.
    """
    rows = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = cut_lineage(counts, "pair_counts")
    a = F.floor(F.col("pair") / b_size).alias("a")
    best = counts.groupBy(a).agg(F.max("docs").alias("most"))  # one row for each id of the first vocabulary
    rated = (counts.withColumn("a", a).join(F.broadcast(best), "a")
             .select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best")))
    common = F.broadcast(rated.orderBy(F.desc("docs"), "pair").limit(most_common))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))

    sums = (summed(links.join(common, "pair")).union(summed(links.join(common, "pair", "left_anti").join(rated, "pair")))
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (rows.drop("pairs", "times").join(sums, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, aligned between a byte-level and a sentencepiece vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    b_path = tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), b_path, digests=True)
    return (rate_links(aligned, len(encoder(b_path, plain=True).token_bytes()))
            .select("doc_id", *_COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256")))
