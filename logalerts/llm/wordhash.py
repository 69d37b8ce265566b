"""Words of many texts at once: their places and 64-bit hashes, in numpy.

Tasks get texts as Arrow columns.  These helpers work on the column's bytes,
so a word costs some nanoseconds instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
BLOCK_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15 | 1
_UPPER = slice(ord("A"), ord("Z") + 1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BYTE_HASH = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z hashed as a-z.
BYTE_HASH_LOWER = BYTE_HASH.copy()
BYTE_HASH_LOWER[_UPPER] = BYTE_HASH[_UPPER.start + 32:_UPPER.stop + 32]

_powers: dict[str, np.ndarray] = {}


def text_blocks(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, text offsets) of runs of texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text the number of its first word (one more at the end).

    A word is a run of bytes of one kind; kind 0 separates.  By default there
    is one kind, everything but ASCII white space.
    """
    kind = (~IS_SPACE if kinds is None else kinds).view(np.uint8)[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    at = np.flatnonzero(change)
    starts, ends = at[:-1], at[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(name: str, factor: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= BLOCK_BYTES + 1:
            _powers[name] = have
    return have[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               byte_hash: np.ndarray = BYTE_HASH) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_hash[data] * _power("up", _FACTOR, len(data)), out=total[1:])
    down = _power("down", pow(_FACTOR, -1, 2**64), len(data) + 1)
    return mix((total[ends] - total[starts]) * down[starts])
