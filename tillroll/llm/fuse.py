"""Binary fuse filters: static sets of 64-bit keys at about 9 bits a key.

A filter never misses a key it was built from and reports another key with
probability 1/256. Three slots in neighbouring segments belong to each key, and
their values XOR to its 8-bit fingerprint. Construction peels keys that are
alone in a slot, all such keys of a round at once, and fills the slots in
reverse order.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from tillroll.llm.hashing import mix

_HEADER = struct.Struct("<III")


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (3 x keys) and the fingerprint of each key."""
    h = mix(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ (h >> np.uint64(18) & mask)
    third = (first + np.uint64(2 * length)) ^ (h & mask)
    fingerprints = (mix(h, 7) & np.uint64(255)).astype(np.uint8)
    return np.stack([first, second, third]).astype(np.int64), fingerprints


def build(keys: np.ndarray) -> bytes:
    """A filter that holds every key of ``keys`` (unsigned 64-bit)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    length = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(size / length) - 2)
    for seed in range(1, 100):
        slots, fingerprints = _places(keys, seed, length, segments)
        order = _peel(slots, (segments + 2) * length)
        if order is not None:
            break
        segments += seed % 4 == 0
    else:
        raise RuntimeError("no seed separates these keys")
    table = np.zeros((segments + 2) * length, np.uint8)
    for members, own in reversed(order):
        value = fingerprints[members]
        for row in slots[:, members]:
            value = value ^ np.where(row == own, 0, table[row]).astype(np.uint8)
        table[own] = value
    return _HEADER.pack(seed, length, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each is alone in), or None if some keys stay."""
    keys = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(held, row, keys)
    rounds, left = [], len(keys)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        members, at = np.unique(held[alone], return_index=True)
        rounds.append((members, alone[at]))
        left -= len(members)
        touched = slots[:, members]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.tile(members, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return rounds if not left else None


def contains(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it."""
    seed, length, segments = _HEADER.unpack_from(filter_)
    table = np.frombuffer(filter_, np.uint8, offset=_HEADER.size)
    slots, fingerprints = _places(keys, seed, length, segments)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == fingerprints
