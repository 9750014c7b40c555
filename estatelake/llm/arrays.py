"""Text columns as byte arrays inside Arrow batches, and their words as hashes.

A batch holds all its texts in one buffer, so numpy finds and hashes every
word of the batch at once, without a Python object for each. A word is a run
of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each byte in lower case (A-Z only), and 0x20 in place of all that stands between words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
_LOWER = np.frombuffer(WORD_BYTES, np.uint8)
# The same for tokens between ASCII white space.
TOKEN_BYTES = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)
# An odd multiplier has an inverse modulo 2^64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
# Texts are taken in slices of about so many bytes, which bounds the memory for their arrays.
SLICE_BYTES = 1_000_000


def words(text: bytes) -> list[bytes]:
    """The words of one text."""
    return text.translate(WORD_BYTES).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends. A null is an empty text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, end) of about ``most`` bytes; a longer text stands alone."""
    first = 0
    while first < len(starts) - 1:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, min(end, len(starts) - 1)
        first = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, SLICE_BYTES), _powers(_BACK, SLICE_BYTES)


def hashed_words(data: np.ndarray, starts: np.ndarray, table: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and where the words of each text start among them (and the last end)."""
    low = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = low != 32
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True  # no word reaches over the end of a text
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = (_UP, _DOWN) if len(data) <= SLICE_BYTES else (_powers(_STEP, len(data)), _powers(_BACK, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, starts)
