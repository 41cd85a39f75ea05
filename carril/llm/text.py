"""Columnar text scanning for Arrow batches: word boundaries, word hashes and word n-grams.

All functions work on whole columns with numpy, so their cost per word is a few array passes.
Hashes have 64 bits; equal word sequences always get equal hashes, and with 64 bits unequal
ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words in most jobs: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII byte but letters and digits: words are then free of punctuation.
PUNCTUATION = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

_CHUNK_BYTES = 1 << 20
_CHUNK_TEXTS = 4096
_PART_BYTES = 7 << 19  # 3.5 MB: four chunks, which end a little below one megabyte each
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of some texts. ``first`` has one more entry than there are texts."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # one unsigned 64-bit hash per word
    first: np.ndarray  # index of each text's first word
    bounds: np.ndarray  # first byte of each text, and the end of the last
    sums: np.ndarray  # running sums from which any byte range can be hashed

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 16 * _CHUNK_BYTES:
            _powers[base] = table
    return table


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of whole rows with about one megabyte of text; NULL reads as empty."""
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(ends, ends[at] + _CHUNK_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + _CHUNK_TEXTS, len(texts))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with a few megabytes of text.

    What a task sends for every word takes several times the text's memory until it is packed.
    A batch holds thousands of texts of any length, so a task packs and sends it in parts.
    """
    for batch in batches:
        at = length = size = 0
        for rows, texts in text_chunks(batch, column):
            length, size = length + len(rows), size + pc.sum(pc.binary_length(texts)).as_py()
            if size >= _PART_BYTES:
                yield batch.slice(at, length)
                at, length, size = at + length, 0, 0
        if length:
            yield batch.slice(at, length)


def scan_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Find the words of every text: longest runs of bytes that ``breaks`` doesn't mark.

    ``fold_case`` makes A-Z and a-z hash alike. Words never run over from one text to the next.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.empty(0, np.int64)
        zeros = np.zeros(len(texts) + 1, np.int64)
        return Words(np.empty(0, np.uint8), none, none, np.empty(0, np.uint64), zeros, zeros, np.zeros(1, np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~breaks[data]
    begins = offsets[:-1][np.diff(offsets) > 0]  # of texts that aren't empty
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[begins] = inside[begins]
    closes[:-1] &= ~inside[1:]
    lasts = np.append(begins[1:], size) - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _power_table(_MULTIPLIER, size)[:size], out=sums[1:])
    return Words(data, starts, ends, range_hashes(sums, starts, ends), np.searchsorted(starts, offsets), offsets, sums)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of unsigned 64-bit values, from which ``range_hashes`` hashes any range of them."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values) * _power_table(_MULTIPLIER, len(values))[:len(values)])))


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, the same for equal bytes at any place."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each given length, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words within one text, and the window's first word."""
    at = ranges(words.first[:-1], np.maximum(words.counts - size + 1, 0))
    return sequence_hashes(words.hashes, size)[at] if len(at) else np.empty(0, np.uint64), at


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k:k + count]
    return mix(total)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 52-bit values, and where each text's begin.

    A text with fewer than ``size`` words, but at least one, has its whole word sequence as its
    only shingle. At most 4,096 texts can be given.
    """
    values, at = ngrams(words, size)
    owners = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - size + 1, 0))
    for short in range(1, size):
        texts = np.flatnonzero(words.counts == short)
        if len(texts):
            values = np.append(values, sequence_hashes(words.hashes, short)[words.first[texts]])
            owners = np.append(owners, texts)
    keys = np.unique((owners.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12)))
    sizes = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(words.counts))
    first = np.concatenate(([0], np.cumsum(sizes)))
    return keys & np.uint64((1 << 52) - 1), first


class HashIndex:
    """Looks up many hashes in a small set of known ones."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.possible = np.zeros(1 << 20, bool)
        self.possible[(self.known >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash among the sorted known ones, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.possible[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.searchsorted(self.known, hashes[maybe])
        at[at == len(self.known)] = 0
        same = self.known[at] == hashes[maybe] if len(self.known) else np.zeros(len(at), bool)
        found[maybe[same]] = at[same]
        return found


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each key, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)
