"""Word shingles of texts as 64-bit hashes, computed with NumPy over Arrow buffers.

A text is lower-cased (A-Z only) and cut into words, the runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return.  Its
set holds one hash for each distinct run of ``width`` words; a text with fewer
words has one hash for its whole sequence, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes hashed at once; a longer text is cut between words.
SLICE = 4 << 20

_rng = np.random.default_rng(20_240_229)
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[_SPACES] = True
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACES] = 0
_PLACE = _rng.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of ``data``, which begins and ends between words."""
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    first = starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(first, len(data)) - np.repeat(starts, lengths)
    terms = _BYTE[data[first:]] * _PLACE[place & (len(_PLACE) - 1)]
    if lengths.max() > len(_PLACE):
        terms = terms * (2 * (place >> 12) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(terms, starts - first))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text given as UTF-8 bytes, in order."""
    parts, at = [], 0
    while len(data) - at > SLICE:
        cut, span = None, SLICE
        while cut is None and at + span < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[at:at + span]])
            cut, span = (at + int(spaces[-1]) + 1 if len(spaces) else None), span * 2
        if cut is None:
            break
        parts.append(_slice_hashes(data[at:cut]))
        at = cut
    parts.append(_slice_hashes(data[at:]))
    return np.concatenate(parts)


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, from its word hashes."""
    n = len(words)
    if n == 0:
        return words
    if n < width:
        return mixed((words * _STEP[:n]).sum(keepdims=True) + np.uint64(n))
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for k in range(width):
        total += words[k:n - width + 1 + k] * _STEP[k]
    total = np.sort(mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; none for NULL."""
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    for ok, a, b in zip(texts.is_valid().to_pylist(), ends[:-1], ends[1:], strict=True):
        yield raw[a:b] if ok else raw[:0]


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The shingle set of each text of an Arrow string column."""
    for data in text_bytes(texts):
        yield shingle_set(word_hashes(data), width)
