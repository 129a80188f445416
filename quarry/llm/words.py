"""Words and word hashes of whole Arrow text columns, computed with numpy on their UTF-8 bytes.

A *fold* is a table of 256 byte values: 0 marks a byte that separates words,
any other value is the byte a word byte counts as.  All separators used here
are ASCII, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _lowered() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    return fold


def blank_separated() -> np.ndarray:
    """Words are runs of anything but blanks, tabs and line breaks; A-Z count as a-z."""
    fold = _lowered()
    fold[[0x20, *range(0x09, 0x0E)]] = 0
    fold[0] = 1  # a NUL character is part of a word
    return fold


def letters_and_digits() -> np.ndarray:
    """Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z."""
    fold = _lowered()
    kept = np.zeros(256, dtype=bool)
    kept[ord("0") : ord("9") + 1] = kept[ord("a") : ord("z") + 1] = kept[0x80:] = True
    fold[~kept[fold]] = 0
    return fold


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random odd number for each byte; 0 for a separator."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[0] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def block_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, for up to two blocks of bytes."""
    return _powers(_STEP, 2 * BLOCK), _powers(_BACK, 2 * BLOCK)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without copying, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_string()) if column.null_count == 0 else column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def short_batches(batch: pa.RecordBatch, column: int, size: int = 8 * BLOCK) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``size`` bytes; one longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def word_hashes(data: np.ndarray, at: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and where each text's words start among them.

    Bytes are taken in blocks that end between words, so the working memory
    doesn't grow with the batch or with one long text.
    """
    found, firsts = [], []
    heads = at[:-1][at[:-1] < at[1:]]
    start = 0
    while start < len(data):
        stop = _between_words(data, heads, fold, min(start + BLOCK, len(data)))
        code = fold[data[start:stop]]
        inside = code != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = heads[np.searchsorted(heads, start) : np.searchsorted(heads, stop)] - start
        first[own] = inside[own]
        starts = np.flatnonzero(first)
        if len(starts):
            ahead, back = block_powers() if len(code) <= 2 * BLOCK else (_powers(_STEP, len(code)), _powers(_BACK, len(code)))
            sums = np.add.reduceat(byte_values()[code] * ahead[: len(code)], starts)
            found.append(mixed(sums * back[starts]))
            firsts.append(starts + start)
        start = stop
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(firsts), at)


def _between_words(data: np.ndarray, heads: np.ndarray, fold: np.ndarray, stop: int) -> int:
    """The first place from ``stop`` on where no word is cut."""
    while stop < len(data):
        ahead = data[stop : stop + 4096]
        free = np.flatnonzero(fold[ahead] == 0)
        cut = stop + int(free[0]) if len(free) else stop + len(ahead)
        k = np.searchsorted(heads, stop)
        if k < len(heads) and heads[k] <= cut:
            return int(heads[k])
        if len(free):
            return cut
        stop = cut
    return len(data)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct, sorted hashes of all runs of ``length`` words of one text; a shorter text is one run."""
    if len(words) == 0:
        return words
    n = min(length, len(words))
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + words[k : k + len(out)]
    out = np.sort(mixed(out + np.uint64(n)))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
