"""Hashes of words and byte strings, computed over whole blocks of text with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  Hashes have 64 bits and are the same in every
process, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the memory of the arrays that hold 8 bytes per text byte.
BLOCK_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and low bits of the results behave as random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_batches(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the ``text`` column of each has about ``limit`` bytes."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(batch.num_rows * limit / max(limit, batch.column("text").nbytes)))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)


def with_context(texts: list[bytes], before: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of ``texts`` in blocks of bounded size, each byte after ``before`` earlier ones.

    Yields the bytes, and for each stretch of one text its place in ``texts``, first and last
    position.  Spaces stand before the start of a text; a long text comes in several stretches.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), BLOCK_BYTES):
            lead = text[max(0, start - before) : start]
            held.append((i, b" " * (before - len(lead)) + lead + text[start : start + BLOCK_BYTES]))
            size += len(held[-1][1])
            if size >= BLOCK_BYTES:
                yield _joined(held, before)
                held, size = [], 0
    if held:
        yield _joined(held, before)


def _joined(held: list[tuple[int, bytes]], before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(x) for _, x in held])
    firsts = np.concatenate(([0], ends[:-1])) + before
    return np.frombuffer(b"".join(x for _, x in held), np.uint8), np.array([i for i, _ in held]), firsts, ends


def stretch_sums(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows of one or more columns) from each first to before each last."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)))
    return total[lasts] - total[firsts]


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``BLOCK_BYTES``, cut at white space only."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        end = start + BLOCK_BYTES
        while end < len(text) and not _SPACES[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    inside = ~_SPACES[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.empty(0, np.int64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    offset = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    hashes = np.add.reduceat(_BYTE_CODES[codes[inside]] * _powers_to(int(lengths.max()))[offset], first)
    endings = codes[ends - 1].astype(np.int64)
    endings += np.where(lengths > 1, codes[ends - 2], 0).astype(np.int64) << 8
    return mix(hashes), starts, endings


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` in order: hashes, last two bytes, and how many each text has.

    A missing text has no words.
    """
    data = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    counts = np.zeros(len(data), np.int64)
    hashes, endings = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, end in blocks(data):
        for piece in _pieces(data[start]) if end == start + 1 else [b"\n".join(data[start:end])]:
            h, at, last = _hash_words(piece)
            hashes.append(h)
            endings.append(last)
            if end == start + 1:
                counts[start] += len(h)
            else:
                sizes = np.array([len(x) + 1 for x in data[start:end]])
                bounds = np.searchsorted(at, np.concatenate(([0], np.cumsum(sizes))))
                counts[start:end] = np.diff(bounds)
    return np.concatenate(hashes), np.concatenate(endings), counts
