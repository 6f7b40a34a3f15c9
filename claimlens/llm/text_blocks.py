"""Words and windows of whole texts as NumPy arrays.

Operators that hash every word of a corpus read the UTF-8 bytes of an Arrow
column directly. A batch is walked in blocks of a few megabytes, so memory
depends on the block size and on the longest single text, not on the batch.
Words are runs of anything but ASCII whitespace (space and the bytes 9-13).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
HASH_BYTES = 1 << 20

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same codes with A-Z treated as a-z.
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NO_WINDOW = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums so that any of them can rank or bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_STEP, HASH_BYTES + 1), _powers(_STEP_INVERSE, HASH_BYTES + 1)


@dataclass
class TextBlock:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``.

    ``data`` holds their bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def words(self) -> Words:
        return Words.of(self)


@dataclass
class Words:
    """Byte spans of a block's words; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, separators: np.ndarray = ASCII_SPACE) -> Words:
        data, inside = block.data, block.bounds[block.bounds < len(block.data)]
        solid = ~separators[data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        first[inside] = solid[inside]  # words never cross texts
        before = inside[inside > 0] - 1
        last[before] = solid[before]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return cls(block, starts, ends, np.searchsorted(starts, block.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.block.data, self.starts, self.ends, codes)

    def complete(self, size: int) -> np.ndarray:
        """Which words start a window of ``size`` words inside their own text."""
        return np.arange(len(self)) + size <= self.bounds[1:][self.text]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; NULL counts as the empty text."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each byte span; ``starts`` and ``ends`` ascend.

    Prefix sums of coded bytes give every span at once. They restart after
    each megabyte, so a long text needs no longer tables.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        base = starts[a]
        b = max(int(np.searchsorted(ends, base + HASH_BYTES, "right")), a + 1)
        coded = codes[data[base : ends[b - 1]]]
        powers, inverses = _POWERS if len(coded) <= HASH_BYTES else (_powers(_STEP, len(coded)), _powers(_STEP_INVERSE, len(coded)))
        sums = np.zeros(len(coded) + 1, dtype=np.uint64)
        np.cumsum(coded * powers[: len(coded)], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - base] - sums[starts[a:b] - base]) * inverses[starts[a:b] - base]
        a = b
    return mix(out)


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive items; the last ``size - 1`` positions get a filler.

    Windows are built by doubling: two neighbouring windows of one length
    make one of twice that length.
    """
    n = len(items) - size + 1
    out = np.full(len(items), _NO_WINDOW, dtype=np.uint64)
    if n <= 0:
        return out
    step, power, length, window = int(_STEP), int(_STEP), 1, items
    for bit in bin(size)[3:]:
        window = window[: len(window) - length] * np.uint64(power) + window[length:]
        power, length = power * power % (1 << 64), length * 2
        if bit == "1":
            window = window[: len(items) - length] * _STEP + items[length:]
            power, length = power * step % (1 << 64), length + 1
    out[:n] = mix(window)
    return out


def sliding(ufunc: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Minimum or maximum over each run of ``size`` values, for the positions that have a whole run."""
    out, length = values, 1
    while length * 2 <= size:
        out, length = ufunc(out[: len(out) - length], out[length:]), length * 2
    if length < size:
        out = ufunc(out[: len(out) - (size - length)], out[size - length :])
    return out


def anchors(hashes: np.ndarray, run: int) -> np.ndarray:
    """Mark the smallest hash of every ``run`` consecutive ones.

    Two texts that share a stretch of ``run`` hashes mark the same place in it,
    so comparing marked places alone misses no shared stretch.
    """
    if len(hashes) < run:
        return np.ones(len(hashes), dtype=bool)
    least = sliding(np.minimum, hashes, run)
    edge = np.zeros(run - 1, dtype=np.uint64)
    return sliding(np.maximum, np.concatenate([edge, least, edge]), run) == hashes


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mark the positions below ``n`` inside any span of ``size`` that starts at ``starts``."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:n]) > 0
