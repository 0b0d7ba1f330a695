"""Texts of an Arrow batch as flat numpy arrays.

The operators scan text in Arrow batches.  A batch's strings already lie end to
end in one UTF-8 buffer, so word boundaries, hashes and token lookups are array
operations over that buffer instead of loops over Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: Odd multiplier of the span hash and its inverse modulo 2**64.
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)
#: Bytes hashed at a time; bounds the eight-byte work arrays.
HASH_BLOCK = 1 << 19
#: Bytes of text that operators scan at a time.
TEXT_BLOCK = 1 << 20


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and the n + 1 offsets of its texts; a null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = TEXT_BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each (one text may be longer)."""
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept between calls."""
    known = _powers.get(str(base))
    if known is None or len(known) < count:
        row = np.full(max(count, 1024), base, np.uint64)
        row[0] = 1
        known = _powers[str(base)] = np.cumprod(row, dtype=np.uint64)
    return known[:count]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes: n + 1 values for :func:`between`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_STEP, len(data)), out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings from ``starts`` to ``ends``."""
    raw = (sums[ends] - sums[starts]) * powers(_BACK, len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of disjoint spans in ascending order, computed block by block."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + HASH_BLOCK, "right")), first + 1)
        low = starts[first]
        hashes[first:last] = between(prefix_sums(data[low:ends[last - 1]]),
                                     starts[first:last] - low, ends[first:last] - low)
        first = last
    return hashes


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut where texts meet."""
    padded = np.zeros(len(member) + 1, bool)
    padded[:-1] = member
    begins = padded.copy()
    begins[1:] &= ~padded[:-1]
    meets = offsets[1:-1]
    begins[meets] = padded[meets]
    stops = ~padded
    stops[0] = False
    stops[1:] &= padded[:-1]
    stops[meets] |= (meets > 0) & padded[meets - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops)


#: Lower-case A-Z, leave every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes outside words when words are split at white space: tab to carriage return, and space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def words(data: np.ndarray, offsets: np.ndarray,
          member: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of ``member`` bytes) and n + 1 word offsets per text."""
    starts, ends = runs(member[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def ragged(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``offsets`` and have ``lengths``, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(offsets - before, lengths) + np.arange(total)


class SpanCache:
    """Remembers what was computed for a byte string, for strings that recur.

    ``compute`` gets a list of new strings and returns their lengths and values
    end to end.  The cache forgets everything once it holds ``limit`` strings,
    so a worker's memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_000_000) -> None:
        self._compute, self._limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[int, int] = {}
        self.offsets = np.zeros(1, np.int64)
        self.values: np.ndarray | None = None

    def slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each span; ``offsets`` and ``values`` hold what belongs to a slot."""
        if len(self._slots) > self._limit:
            self._clear()
        codes, distinct = pd.factorize(span_hashes(data, starts, ends))
        known = self._slots
        found = np.fromiter((known.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(found < 0)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            view = data.data if data.flags.c_contiguous else data.copy().data
            at = first[new]
            lengths, values = self._compute(
                [bytes(view[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            base = len(self.offsets) - 1
            found[new] = np.arange(base, base + len(new))
            known.update(zip(distinct[new].tolist(), range(base, base + len(new))))
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
            self.values = values if self.values is None else np.concatenate([self.values, values])
        return found[codes]

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of the slots' values and these values end to end."""
        lengths = self.offsets[slots + 1] - self.offsets[slots]
        return lengths, self.values[ragged(self.offsets[slots], lengths)]
