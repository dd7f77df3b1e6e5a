"""Words of many texts as arrays: spans and 64-bit hashes straight from Arrow's UTF-8 buffers.

A word is a longest run of bytes other than space and the controls 0x09-0x0D. Those bytes
never occur inside a longer UTF-8 character, so working on bytes gives the words of the
text. Hashes depend on the word alone: they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are hashed at once; bounds the temporary arrays.
BLOCK = 1 << 18
#: Bytes of text in one slice of a batch; a longer text is a slice of its own.
SLICE = 1 << 22

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, _U)

    def need(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)


_BYTES = Powers(_BASE)


def _letters(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if lower:
        table[65:91] = table[97:123]
    table[[32, 9, 10, 11, 12, 13]] = 0
    return table


_EXACT, _LOWER = _letters(False), _letters(True)


class Texts:
    """The texts of one slice: ``data`` holds their bytes, text i from ``ends[i]`` to ``ends[i + 1]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, first: int) -> None:
        self.data, self.ends, self.first = data, ends, first

    def __len__(self) -> int:
        return len(self.ends) - 1

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """``starts``: first byte of each word; ``bounds``: text i has words bounds[i] to bounds[i + 1]."""
        gap = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        start = ~gap
        start[1:] &= gap[:-1]
        heads = self.ends[:-1]
        heads = heads[heads < len(self.data)]
        start[heads] = ~gap[heads]
        starts = np.flatnonzero(start)
        return starts, np.searchsorted(starts, self.ends)

    def stops(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """First byte after each word."""
        gap = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        stop = ~gap
        stop[:-1] &= gap[1:]
        tails = self.ends[1:][np.diff(self.ends) > 0] - 1
        stop[tails] = ~gap[tails]
        return np.flatnonzero(stop) + 1

    def hashes(self, starts: np.ndarray, lower: bool) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        table, out = _LOWER if lower else _EXACT, np.empty(len(starts), _U)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
            end = int(starts[j]) if j < len(starts) else len(self.data)
            at = starts[i:j] - starts[i]
            _BYTES.need(end - int(starts[i]))
            sums = np.add.reduceat(table[self.data[starts[i] : end]] * _BYTES.up[: end - starts[i]], at)
            out[i:j] = mix(sums * _BYTES.down[at])
            i = j
        return out


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE) -> Iterator[Texts]:
    """Cut a string column into slices of about ``most`` bytes; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
        yield Texts(every[ends[i] : ends[j]], ends[i : j + 1] - ends[i], i)
        i = j


def grams(words: np.ndarray, bounds: np.ndarray, n: int, lone: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and their bounds by text.

    With ``lone``, a text of 1 to n - 1 words has one run: all its words.
    """
    count = np.diff(bounds)
    runs = np.maximum(count - n + 1, 0)
    short = (count > 0) & (count < n) if lone else np.zeros(len(count), bool)
    powers = _powers(0xD6E8FEB86659FD93, n)
    total = max(len(words) - n + 1, 0)
    every = np.zeros(total, _U)
    for k in range(n):
        every += words[k : k + total] * powers[k]
    every = mix(every)
    out_bounds = np.concatenate([[0], np.cumsum(runs + short)])
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
    picked = every[first + np.arange(int(runs.sum()))] if total else np.empty(0, _U)
    if not short.any():
        return picked, out_bounds
    out = np.empty(int(out_bounds[-1]), _U)
    is_short = np.zeros(len(out), bool)
    for i in np.flatnonzero(short):
        part = words[bounds[i] : bounds[i + 1]]
        is_short[out_bounds[i]] = True
        out[out_bounds[i]] = mix(np.array([(part * powers[: len(part)]).sum() + _U(len(part))], _U))[0]
    out[~is_short] = picked
    return out, out_bounds
