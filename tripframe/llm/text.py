"""Texts of an Arrow batch as flat arrays, cut into pieces without a Python string per word.

A batch's texts lie end to end in one UTF-8 buffer. Cutting that buffer at computed byte
offsets gives an Arrow string array whose dictionary encoding names every distinct piece
once, so work per word shrinks to work per distinct word.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, SPACE = 1, 2, 3

# White space as Unicode defines it (str.isspace counts four separators more).
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Bytes of text worked on at once; bounds a Python worker's memory whatever the rows' sizes.
SLICE_BYTES = 4 << 20


class Pieces(NamedTuple):
    """Pieces of the texts of a batch: ``codes`` index ``distinct``; row i has codes[rows[i]:rows[i + 1]]."""

    codes: np.ndarray
    rows: np.ndarray
    distinct: pa.Array


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the byte offset of each row (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def ragged(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the elements of the given rows of a ragged array, and the offsets of the result."""
    return spans(offsets[rows], offsets[rows + 1] - offsets[rows])


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the elements of spans, one after another, and the offsets of the result."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1]), ends


def cut(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the strings between consecutive byte offsets ``cuts``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, *buffers[1:]).dictionary_encode()


def words(column: pa.Array) -> Pieces:
    """Words of each row: runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    data, offsets = flat(column)
    n = len(data)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    breaks = np.ones(n + 1, bool)
    breaks[1:n] = blank[1:] != blank[:-1]
    breaks[offsets] = True
    cuts = np.flatnonzero(breaks) if n else np.zeros(1, np.int64)
    coded = cut(data, cuts)
    word = ~blank[cuts[:-1]]
    rows = np.concatenate([[0], np.cumsum(word)])[np.searchsorted(cuts, offsets)]
    return Pieces(coded.indices.to_numpy()[word], rows, coded.dictionary)


@functools.cache
def character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or (0) anything else."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def subword_pieces(column: pa.Array, spaced: bool) -> Pieces:
    """Cut texts where byte-pair tokenizers do before merging.

    Runs of letters, of numbers and of other signs are pieces, and an apostrophe takes a
    following s, t, m, d, re, ve or ll. ``spaced``: a run keeps one space before it, and
    further white space forms pieces. Otherwise each number character is a piece and white
    space is dropped.
    """
    data, offsets = flat(column)
    if not len(data):
        return Pieces(np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), pa.array([], pa.large_string()))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = character_kinds()[points]
    n = len(points)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    starts = np.zeros(n + 1, bool)
    starts[np.searchsorted(at, offsets)] = True
    breaks = starts.copy()
    breaks[1:n] |= kind[1:] != kind[:-1]
    if spaced:
        ends = np.flatnonzero(breaks[1:n] & (kind[:-1] == SPACE) & ~starts[1:n]) + 1
        breaks[ends - 1] = True
        breaks[ends[points[ends - 1] == 32]] = False
    else:
        breaks[:n] |= kind == NUMBER
    quote = np.flatnonzero(points == ord("'"))
    quote = quote[breaks[quote] & ~starts[quote + 1]]
    quote = quote[kind[quote + 1] == LETTER]
    one = quote[np.isin(points[quote + 1], [ord(c) for c in "stmd"])]
    two = quote[~starts[quote + 2]]
    a, b = points[two + 1], points[np.minimum(two + 2, n - 1)]
    two = two[((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))]
    for found, length in ((one, 2), (two, 3)):
        breaks[found + 1] = False
        breaks[found + length] = True
    first = np.flatnonzero(breaks)
    coded = cut(data, at[first])
    codes = coded.indices.to_numpy()
    rows = np.searchsorted(at[first], offsets)
    if not spaced:
        keep = kind[first[:-1]] != SPACE
        codes, rows = codes[keep], np.concatenate([[0], np.cumsum(keep)])[rows]
    return Pieces(codes, rows, coded.dictionary)
