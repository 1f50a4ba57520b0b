"""Counts of 64-bit keys, sent between tasks as one packed block per shard.

A task counts its own keys first, so a key that is everywhere costs each task one
entry, and a shuffle moves a few large rows instead of one row per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Keys that a task gathers before it counts them and sends them on.
GATHER = 3_000_000
BLOCKS = "shard long, keys binary, counts binary"


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[head], np.add.reduceat(values[order], head) if len(keys) else values[:0]


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which of ``shards`` equal parts of the hash range each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _packed(x: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well for keys in order."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _unpacked(x: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, -1).T).view(kind).ravel()


def key_blocks(keys: np.ndarray, values: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    names, at = np.unique(shard[order], return_index=True)
    ends = np.append(at[1:], len(order))
    cut = lambda x: pa.array([_packed(x[order[a:b]]) for a, b in zip(at, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), cut(keys), cut(values)],
                                      ["shard", "keys", "counts"])


def count_blocks(parts, place):
    """Count the keys of several slices together and send them on in blocks."""
    held, size = [], 0
    for keys in parts:
        held.append(keys)
        size += len(keys)
        if size >= GATHER:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            yield key_blocks(keys, n, place(keys))
            held, size = [], 0
    if size:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        yield key_blocks(keys, n, place(keys))


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([_unpacked(x.as_buffer(), kind) for chunk in column.chunks for x in chunk])


__all__ = ["BLOCKS", "count_blocks", "joined", "key_blocks", "shard_of", "sum_by_key"]
