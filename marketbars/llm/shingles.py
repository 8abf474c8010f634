"""Word shingles of texts as 64-bit hashes, computed for a whole column at once.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. A
text's shingles are its runs of ``width`` consecutive words; a shorter text that
has words gives one shingle, the whole text. All steps are array operations
over the column's bytes, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint8)
_BYTE[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = mix(_BYTE.astype(np.uint64) + np.uint64(1))
_VALUE[_IS_SPACE] = 0


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the column, and how many words each text has.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # A word starts where a text starts or after a space, and ends likewise.
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    # Polynomial hash of each word from differences of one running sum.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * _powers(_BASE, len(data)))])
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix(words + (ends - starts).astype(np.uint64)), counts


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each set begins.

    ``values[begin[i]:begin[i + 1]]`` is the set of text ``i``; a text without
    words has an empty set.
    """
    words, counts = word_hashes(texts)
    begin = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - begin[owner]
    length = np.minimum(counts, width)[owner]
    first = place <= counts[owner] - length
    at, length, owner = np.flatnonzero(first), length[first], owner[first]
    hashes = length.astype(np.uint64)
    for step in range(width):
        nth = words[np.minimum(at + step, len(words) - 1)]
        hashes = np.where(step < length, mix(hashes * np.uint64(_BASE) + nth), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))
