"""Vectorised 64-bit hashes of the words and shingles in an Arrow text column.

A word's hash is a polynomial over its bytes, so the words of a whole slice
of documents come from one running sum. Memory is bounded by `PIECE` bytes
of text at a time, also within one giant document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
SLICE = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_WHOLE = 1 << 64


def byte_set(pattern_bytes: bytes | range | list[int]) -> np.ndarray:
    """A 256-entry mask that is true for the given bytes."""
    mask = np.zeros(256, bool)
    mask[list(pattern_bytes)] = True
    return mask


#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_set([0x20, *range(0x09, 0x0E)])


class Tables(NamedTuple):
    """A random number per byte (A-Z as a-z, or each its own), powers of the base, and inverse powers."""

    substitute: np.ndarray
    substitute_exact: np.ndarray
    power: np.ndarray
    inverse: np.ndarray


def hash_tables() -> Tables:
    """The lookup tables of the word hashes; a task makes them once, in about 10 ms."""
    substitute = np.random.default_rng(20240229).integers(0, _WHOLE, 256, np.uint64, endpoint=False)
    exact = substitute.copy()
    substitute[0x41:0x5B] = substitute[0x61:0x7B]

    def powers(base: int) -> np.ndarray:
        table = np.full(PIECE + 1, base, np.uint64)
        table[0] = 1
        return np.cumprod(table, dtype=np.uint64)

    return Tables(substitute, exact, powers(_BASE), powers(pow(_BASE, -1, _WHOLE)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(bounds: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes; a longer row is a range of its own."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, min(upto, rows)
        row = min(upto, rows)


def word_hashes(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each row's first word.

    Words are longest runs of bytes in `in_word`, compared without regard to
    the case of A-Z; they never cross rows.
    """
    substitute, _, power, inverse = tables
    hashes, starts, length = [], [], 0
    row_starts = np.unique(bounds[:-1])
    for low in range(int(bounds[0]), int(bounds[-1]), PIECE):
        part = data[low : min(low + PIECE, int(bounds[-1]))]
        inside = in_word[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = row_starts[np.searchsorted(row_starts, low) : np.searchsorted(row_starts, low + len(part))] - low
        first[cuts] = inside[cuts]
        cuts_after = cuts[cuts > 0] - 1
        last[cuts_after] = inside[cuts_after]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(substitute[part] * power[: len(part)], out=sums[1:])
        found = (sums[end] - sums[begin]) * inverse[begin]
        continued = length and len(begin) and begin[0] == 0 and not (len(cuts) and cuts[0] == 0)
        if continued:  # the previous piece ended within this word
            more = int(found[0]) * pow(_BASE, length, _WHOLE) + int(hashes[-1][-1])
            hashes[-1][-1] = more % _WHOLE
        reaches_end = len(end) and end[-1] == len(part)
        whole = continued and len(end) == 1 and reaches_end
        length = (int(end[-1] - begin[-1]) + (length if whole else 0)) if reaches_end else 0
        skip = int(bool(continued))
        if len(found) > skip:
            hashes.append(found[skip:])
            starts.append(begin[skip:] + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), bounds)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words, by first word; runs may cross rows."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = (total + words[k : k + count]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's `width`-word shingles, and the row of each.

    A row of fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    kept = np.flatnonzero(np.arange(len(words)) + width <= bounds[1:][rows]) if len(words) else np.zeros(0, np.int64)
    found, owners = [run_hashes(words, width)[kept] if len(kept) else np.zeros(0, np.uint64)], [rows[kept]]
    for short in range(1, width):
        few = np.flatnonzero(counts == short)
        if len(few):
            found.append(run_hashes(words, short)[bounds[few]])
            owners.append(few)
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return found[order], owners[order]
