"""Removal of word passages that repeat across documents, with fixed-block anchors.

A passage of ``window`` words always holds a whole block of the half as many words (rounded up)
that begins at a multiple of the block's length in its document. So the search goes in two steps:

1. Index the non-overlapping blocks of all documents and probe them with every rolling window of
   a block's length. What only one document has is done with; that is nearly all of a corpus.
2. Extend the hits: windows around them are compared over their full length, and those whose
   words also stand in a document with a smaller id are removed. Their union is each document's
   set of maximal exact repeats.

The first step shuffles about five bytes per word. Hits are only counted and compared within a
slot of the hash space, so a passage in very many documents costs no more than its own words. Each
document sends equal blocks and equal windows once, however often it repeats them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.exchange import by_document, exchange, gather, pack, slot_count, unpack
from carril.llm.text import Words, mix, ngrams, scan_words, text_chunks


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word of a window that also stands in a document with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Windows are judged on the
    input, not on what is left. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by one blank. A NULL text has no words;
    texts shorter than a window, and rows with a NULL ``doc_id``, lose nothing. Rows that share a
    ``doc_id`` take nothing from each other, whether their texts are equal or not.
    """
    docs = docs.select("doc_id", "text")
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    known = docs.where("doc_id is not null")
    slots, block = slot_count(docs), (window + 1) // 2
    shared = exchange(known, partial(_send_blocks, block=block, slots=slots), "keys binary, docs binary",
                      partial(_match_blocks, slots=slots), "slot int, docs binary, found binary")
    near = known.join(by_document(shared, np.uint32).hint("merge"), "doc_id")
    repeated = exchange(near, partial(_send_windows, window=window, block=block, slots=slots),
                        "keys binary, docs binary",
                        partial(_match_windows, slots=slots), "slot int, docs binary, found binary")
    # both joins read the same shuffled texts; rows without an id are kept out of them
    found = known.join(by_document(repeated, np.uint64).hint("merge"), "doc_id", "left")
    unknown = docs.where("doc_id is null").withColumn("found", F.lit(None).cast("binary"))
    return found.union(unknown).mapInArrow(
        partial(_cut_windows, window=window), "doc_id long, n_words long, n_removed long, text string")


def repeats_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier document has."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Short form of a block's hash. Equal codes of different blocks only cost time later on."""
    return (hashes & np.uint64(0xFFFFFFFE)).astype(np.uint32)


def _block_codes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all rolling blocks, their first words and their texts."""
    hashes, at = ngrams(words, block)
    return hashes, at, np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - block + 1, 0))


def _own_keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal word sequences of one text."""
    return hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))


def _send_blocks(batches: Iterator[pa.RecordBatch], block: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Every different rolling block of a text; the lowest bit of its code marks those that stand at an anchor."""
    for batch in batches:
        hashes, codes, docs = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for rows, texts in text_chunks(batch):
            words = scan_words(texts)
            found, at, owner = _block_codes(words, block)
            if not len(found):
                continue
            keys = _own_keys(found, owner)
            order = np.argsort(keys)
            begins = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
            marks = np.zeros(len(found), np.uint32)
            marks[order[begins]] = np.bitwise_or.reduceat((at - words.first[owner])[order] % block == 0, begins)
            once = np.sort(order[begins])  # in the order of the texts, which packs best
            hashes.append(found[once])
            codes.append(_codes(found[once]) | marks[once])
            docs.append(rows.column(0).to_numpy(zero_copy_only=False)[owner[once]])
        yield pack(np.concatenate(hashes), slots, keys=np.concatenate(codes), docs=np.concatenate(docs))


def _match_blocks(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Codes that stand in two documents, in one of them as a non-overlapping block."""
    got = gather(batches, keys=np.uint32, docs=np.int64)
    order = np.sort((got["keys"].astype(np.uint64) << np.uint64(32)) | np.arange(len(got["keys"]), dtype=np.uint64))
    keys, docs = (order >> np.uint64(32)).astype(np.uint32), got["docs"][(order & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    del got, order
    codes = keys & np.uint32(0xFFFFFFFE)
    begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    if not len(begins):
        return
    several = np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins)
    several &= np.bitwise_or.reduceat(keys & np.uint32(1), begins) > 0
    chosen = np.repeat(several, np.diff(np.append(begins, len(codes))))
    yield pack(mix(docs[chosen].view(np.uint64)), slots, docs=docs[chosen], found=codes[chosen])


def _send_windows(batches: Iterator[pa.RecordBatch], window: int, block: int, slots: int) -> Iterator[pa.RecordBatch]:
    """The full windows around each hit, equal ones of a text once."""
    for batch in batches:
        hashes, docs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for rows, texts in text_chunks(batch):
            words = scan_words(texts)
            found, at, owner = _block_codes(words, block)
            codes, counts = unpack(rows.column(2), np.uint32)
            wanted = np.unique((np.repeat(np.arange(len(counts)), counts).astype(np.uint64) << np.uint64(32)) | codes)
            hit = np.zeros(len(words.hashes) + window, np.int64)
            hit[at[np.isin((owner.astype(np.uint64) << np.uint64(32)) | _codes(found), wanted)]] = 1
            sums = np.concatenate(([0], np.cumsum(hit)))
            full, at = ngrams(words, window)
            near = np.flatnonzero(sums[at + window - block + 1] > sums[at])
            owner = np.searchsorted(words.first, at[near], "right") - 1
            once = np.sort(np.unique(_own_keys(full[near], owner), return_index=True)[1])
            hashes.append(full[near[once]])
            docs.append(rows.column(0).to_numpy(zero_copy_only=False)[owner[once]])
        keys = np.concatenate(hashes)
        yield pack(keys, slots, keys=keys, docs=np.concatenate(docs))


def _match_windows(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """The windows of each document that one with a smaller id has too."""
    got = gather(batches, keys=np.uint64, docs=np.int64)
    order = np.argsort(got["keys"])
    keys, docs = got["keys"][order], got["docs"][order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(begins):
        return
    later = docs > np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(keys))))
    yield pack(mix(docs[later].view(np.uint64)), slots, docs=docs[later], found=keys[later])


def _all_places(words: Words, found: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the windows found for each text, text by text, and how many each text has."""
    hashes, at = ngrams(words, window)
    owner = np.repeat(np.arange(len(counts)), np.maximum(words.counts - window + 1, 0))
    same = np.isin(_own_keys(hashes, owner), _own_keys(found, np.repeat(np.arange(len(counts)), counts)))
    return (at - words.first[owner])[same], np.bincount(owner[same], minlength=len(counts))


def _cut_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch):
            places, counts = unpack(rows.column(2), np.uint64)
            if len(places):
                places, counts = _all_places(scan_words(texts), places, counts, window)
            ends = np.cumsum(counts)
            kept, totals, removed = [], [], []
            for text, begin, end in zip(texts, ends - counts, ends, strict=True):
                words = text.as_buffer().to_pybytes().split()  # cuts where the word scan does
                gone = 0
                totals.append(len(words))
                if end > begin:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, places[begin:end], 1)
                    np.add.at(edges, places[begin:end] + window, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    words = compress(words, stays)
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})
