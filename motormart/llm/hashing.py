"""Hashes of all substrings of a sequence, as NumPy array operations.

A sequence is an array of 64-bit values, one for each unit (a byte, a word). With
powers of an odd number, which has an inverse modulo 2**64, one running sum
gives the hash of any stretch in constant time, and equal stretches have equal
hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0xFFFFFFFF)
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Space and the control characters from tab to carriage return, as ``bytes.split`` takes them.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 20)
        inverse = pow(BASE, -1, 2**64)
        _powers[:] = [
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, b, dtype=np.uint64), dtype=np.uint64)))
            for b in (BASE, inverse)
        ]
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``stretch`` takes the hash of any stretch."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each stretch from start to before end."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def grams(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of the stretch of ``size`` units that begins at each place."""
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * powers(len(sums))[1][:n])


def unit_values(units: np.ndarray) -> np.ndarray:
    """A 64-bit value for each unit: words are hashes already, bytes get a random value each."""
    return BYTE_VALUES[units] if units.dtype == np.uint8 else units


def text_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts and where each text begins (one bound more than texts)."""
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts, in order, and where each text's words begin (one bound more than texts)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(start, ends)))
    return stretch(running(BYTE_VALUES[data]), start, end), bounds


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches whose texts hold about ``most_bytes`` together; one long text is a batch of its own.

    Worker processes live on for other tasks, so Arrow gives the memory of past batches back in the end.
    """
    for batch in batches:
        sizes = np.array([0 if v is None else v for v in pc.binary_length(batch.column(column)).to_pylist()], dtype=np.int64)
        group = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
