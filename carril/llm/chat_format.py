"""Formatting of conversations as training text with a loss mask, column by column.

A conversation is its turns, each written as ``<s>``, role, line feed, text, ``</s>``, line feed.
Control strings inside a role or text get a backslash after their first character, and one more
where they have some already, so that the original can always be read back.

The text is assembled without touching single rows: segment lengths give cumulative offsets, these
give the places of every byte, and headers and contents are copied into one Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.llm.text import ranges

OPEN, CLOSE = b"<s>", b"</s>\n"
# The template's own marks, and those of a common instruction template.
_CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
FORMATTED = "conv_id long, text string, loss array<struct<start:long,end:long>>"
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(texts: pa.Array) -> pa.Array:
    """Break up control strings so that tokenizers and readers see plain text."""
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation with the spans that count for the loss.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's rows are put in
    order of ``turn``, then role and text; repeated rows are repeated turns. NULL roles and texts
    read as empty; a NULL ``conv_id`` is a conversation of its own. ``loss`` holds start and end,
    in characters of the formatted text, of each text by ``trained_role``.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(partial(_format, trained_role=trained_role), FORMATTED))


def parse_conversation(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for turn in text.split(CLOSE.decode())[:-1]:
        role, _, content = turn[len(OPEN):].partition("\n")
        turns.append((re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(content)))
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up what they hold.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (each turn's role and text, both followed by
    a line feed), ``loss_chars`` and ``loss_sha256`` (the original texts under the loss mask, one
    after another) and ``formatted_chars``.
    """
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")


def _format(batches: Iterator[pa.RecordBatch], trained_role: str) -> Iterator[pa.RecordBatch]:
    """Assemble complete conversations; the last one of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = pc.fill_null(batch.column(0), -(1 << 63)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        if held and len(ids) and held[-1].column(0)[-1] != batch.column(0)[0]:
            yield _assemble(held, trained_role)
            held = []
        if len(cuts):
            yield _assemble([*held, batch.slice(0, cuts[-1])], trained_role)
            held, batch = [], batch.slice(cuts[-1])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _assemble(held, trained_role)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and each row's number of bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets).astype(np.int64)


def _assemble(batches: list[pa.RecordBatch], trained_role: str) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    plain = rows.column(2)
    roles = pc.replace_substring(pc.replace_substring(plain, "\\", "\\\\"), "\n", "\\n")
    (role, role_sizes), (text, text_sizes) = _bytes_of(escape(roles)), _bytes_of(escape(rows.column(3)))
    count = len(rows)
    sizes = np.stack([np.full(count, len(OPEN)), role_sizes, np.ones(count, int), text_sizes, np.full(count, len(CLOSE))], 1)
    ends = np.cumsum(sizes.reshape(-1)).reshape(-1, 5)
    starts = ends - sizes
    out = np.empty(ends[-1, -1], np.uint8)
    for column, mark in ((0, OPEN), (2, b"\n"), (4, CLOSE)):
        out[starts[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    out[ranges(starts[:, 1], role_sizes)] = role
    out[ranges(starts[:, 3], text_sizes)] = text
    ids = pc.fill_null(rows.column(0), -(1 << 63)).to_numpy(zero_copy_only=False)
    begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    offsets = np.append(starts[begins, 0], ends[-1, -1])
    # bytes that begin a character, counted up to each place: character offsets of the trained texts
    chars = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    trained = np.flatnonzero(pc.equal(plain, trained_role).to_numpy(zero_copy_only=False))
    base = chars[offsets[np.searchsorted(begins, trained, "right") - 1]]
    loss = pa.StructArray.from_arrays([pa.array(chars[starts[trained, 3]] - base), pa.array(chars[ends[trained, 3]] - base)],
                                      ["start", "end"])
    lists = np.searchsorted(trained, np.append(begins, count)).astype(np.int32)
    texts = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    return pa.RecordBatch.from_pydict({"conv_id": rows.column(0).take(pa.array(begins)), "text": texts.cast(pa.string()),
                                       "loss": pa.ListArray.from_arrays(pa.array(lists), loss).cast(_LOSS)})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            text, turns = row["text"], parse_conversation(row["text"])
            trained = "".join(unescape(text[span["start"]:span["end"]]) for span in row["loss"])
            found.append((row["conv_id"], len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                          len(trained), sha256(trained.encode()).hexdigest(), len(text)))
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        yield pa.RecordBatch.from_pydict({name: pa.array([row[k] for row in found], pa.string() if "sha" in name else pa.int64())
                                          for k, name in enumerate(names)})
