"""Vectorised access to the words of many texts at once.

Python workers get Arrow batches of texts. The helpers here cut them into chunks of a few
megabytes and work on the UTF-8 bytes of a whole chunk with NumPy, so that a word costs some
nanoseconds instead of a Python call. All hashes depend on the bytes alone and agree between
workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text forms a chunk of its own.
CHUNK_BYTES = 2 << 20

#: Odd factor of the polynomial hashes and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _word_bytes(separators: list[int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    return inside


#: Bytes that belong to words parted by white space (space and \t to \r).
SPACED = _word_bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that belong to words of digits, lower-case letters and non-ASCII characters.
LETTERED = _word_bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Maps each byte to itself, A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def text_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about CHUNK_BYTES of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes.astype(np.int64)) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets): text i is data[offsets[i]:offsets[i + 1]]; null counts as empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words; text i has words first[i]:first[i + 1]."""
    part = inside[data]
    before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
    before[1:], after[:-1] = part[:-1], part[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(part))]
    before[bounds] = False
    after[bounds - 1] = False
    starts, ends = np.flatnonzero(part & ~before), np.flatnonzero(part & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, n: int) -> np.ndarray:
    table = _powers.get(factor)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES), factor, np.uint64)
        table[0] = 1
        _powers[factor] = table = np.cumprod(table)
    return table[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences codes[starts[i]:ends[i]], each independent of its place."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(FACTOR, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(INVERSE, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    return span_hashes(BYTE_CODES[data], starts, ends)


def windows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, text): first word and text of every run of ``length`` words within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + place, text


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[starts[i]:ends[i]], whose bytes are valid UTF-8 each."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    flat = data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)).cast(pa.string())
