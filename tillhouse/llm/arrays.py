"""Small numpy and Arrow helpers for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash

# 2**64 divided by the golden ratio: the usual odd multiplier for scattering bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_unused_memory() -> None:
    """Hand the memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def returning_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Call ``return_memory`` when a task ends. Workers are reused, and would otherwise keep their peak."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_unused_memory()

    return run


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places where a value differs from the one before it, the first place included."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For integers this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of non-null strings, and the offsets of the strings in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between successive offsets; the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_windows(words: Sequence[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        windows += hashes[place : place + len(windows)]
        windows *= HASH_MULTIPLIER
        windows ^= windows >> np.uint64(29)
    return windows


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of equal integer keys, in a partition that is sorted by them."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = np.rec.fromarrays([batch[key].to_numpy() for key in keys])
        starts = find_run_starts(values)
        for start, end, value in zip(
            starts, [*starts[1:], len(batch)], values[starts].tolist()
        ):
            if held and value != current:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            current = value
    if held:
        yield pa.concat_batches(held)
