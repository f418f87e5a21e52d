"""Words of a text as hash arrays, for operators that run on numpy inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np

#: Texts are cut into pieces of about so many bytes, at white space, so the
#: word objects of a very long text never exist all at once.
PIECE_BYTES = 1 << 20

#: Runs of letters, digits and non-ASCII bytes, and runs of other symbols.
WORD_OR_SYMBOLS = re.compile(rb"[0-9a-z_\x80-\xff]+|[^0-9a-z_\x80-\xff\s]+")
_SPACE = re.compile(rb"[ \t\n\r\f\v]")


def pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in consecutive parts that never divide a word."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = _SPACE.search(data, at + PIECE_BYTES)
        if cut is None:
            break
        yield data[at:cut.start()]
        at = cut.start()
    yield data[at:]


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hashes of the lower-cased words and symbol runs of ``text``, in order."""
    data = (text or "").lower().encode("utf-8", "replace")
    parts = [np.fromiter(map(crc32, WORD_OR_SYMBOLS.findall(p)), np.uint32) for p in pieces(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each pair; differs for (a, b) and (b, a)."""
    x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b).astype(np.uint64)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
