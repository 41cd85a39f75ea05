"""Tokenizing whole columns with the tokenizers and sentencepiece libraries, each distinct word only once.

The supported tokenizers never merge across the start of white space, so the ids of a text are
those of its pieces, and a piece that was seen before needs no second encoding.
"""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carril.llm.text import range_hashes, ranges, scan_words

MOST_PIECES = 1_500_000  # kept in memory by one worker; beyond that it starts afresh
# White space outside ASCII. Tokenizers treat it as such, the word scan doesn't: such texts are one piece.
_WIDE_SPACE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_MARK = "\u2581"  # what sentencepiece writes for a blank
_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, plain: bool = False) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; it keeps the pieces it has seen."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = SentencePieceEncoder(path) if path.endswith(".model") else PieceEncoder(path, plain)
    return _encoders[path, plain]


class PieceEncoder:
    """Encodes columns of text as the tokenizers library does, adding no special tokens.

    The name of a special token inside a text becomes that token, or with ``plain`` ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, most_pieces: int = MOST_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.unsplit = _WIDE_SPACE
        self.most_pieces = most_pieces
        self._forget()

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece of text on its own."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [byte for byte in range(256) if byte not in shown]  # written as the characters from 256 on
        values = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
        table = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            table[number] = bytes(values[char] for char in token)
        return table

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of pieces
        self.places = np.empty(0, np.int64)  # where each piece's ids begin in the pool
        self.lengths = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and where each text's ids begin (one more entry)."""
        words = scan_words(texts)
        whole = pc.match_substring_regex(texts, self.unsplit).to_numpy(zero_copy_only=False)
        # pieces: each word with the white space before it, and what is left at a text's end
        counts = words.counts
        last = np.where(counts > 0, words.ends[np.maximum(words.first[1:] - 1, 0)] if len(words.ends) else 0, words.bounds[:-1])
        tail = last < words.bounds[1:]
        begins = np.concatenate(([0], words.ends))[:-1] if len(words.ends) else words.ends
        begins = begins.copy()
        begins[words.first[:-1][counts > 0]] = words.bounds[:-1][counts > 0]
        owners = np.concatenate((np.repeat(np.arange(len(counts)), counts), np.flatnonzero(tail)))
        begins, ends = np.concatenate((begins, last[tail])), np.concatenate((words.ends, words.bounds[1:][tail]))
        if whole.any():
            cut = ~whole[owners]
            filled = np.flatnonzero(whole & (np.diff(words.bounds) > 0))
            owners = np.concatenate((owners[cut], filled))
            begins = np.concatenate((begins[cut], words.bounds[:-1][filled]))
            ends = np.concatenate((ends[cut], words.bounds[1:][filled]))
        order = np.argsort(begins, kind="stable")
        owners, begins, ends = owners[order], begins[order], ends[order]
        at = self._places_of(words.data, range_hashes(words.sums, begins, ends), begins, ends)
        lengths = self.lengths[at]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        return self.pool[ranges(self.places[at], lengths)], sums[np.searchsorted(owners, np.arange(len(counts) + 1))]

    def _places_of(self, data: np.ndarray, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Index of each piece among the known ones, after encoding those that are new."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most_pieces:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, 0)[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        new |= at == len(self.known)
        if new.any():
            raw = data.tobytes()
            pieces = [raw[begins[k]:ends[k]].decode("utf-8", "replace") for k in first[new]]
            found = self.ids_of(pieces)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            places = len(self.pool) + np.cumsum(lengths) - lengths
            self.pool = np.concatenate((self.pool, np.fromiter((i for ids in found for i in ids), np.uint32, lengths.sum())))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], places)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            at = np.searchsorted(self.known, distinct)
        return at[inverse]


class SentencePieceEncoder(PieceEncoder):
    """Encodes columns of text with a sentencepiece model.

    The model puts a blank before every text. Texts given here already begin with it.
    """

    def __init__(self, path: str, most_pieces: int = MOST_PIECES):
        self.model = SentencePieceProcessor(model_file=path)
        self.blank = self.model.piece_to_id(_MARK)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        # white space that some piece has after another character: texts with it can't be split there
        inner = {char for piece in pieces for before, char in pairwise(piece)
                 if (char.isspace() or char == _MARK) and not before == char == _MARK}
        self.unsplit = "[" + "".join(f"\\x{{{ord(' ' if char == _MARK else char):x}}}" for char in sorted(inner | {"\r"})) + "]"
        self.most_pieces = most_pieces
        self._forget()

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([piece.removeprefix(" ") for piece in pieces], num_threads=1)
        # a piece that begins with other white space has got a blank too many, one of a blank none
        return [ids[1:] if piece[0] != " " else ids or [self.blank] for piece, ids in zip(pieces, found, strict=True)]

    def token_bytes(self) -> list[bytes]:
        model = self.model
        return [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace(_MARK, " ").encode()
                for k in range(model.vocab_size())]
