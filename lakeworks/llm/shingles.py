"""Word shingle sets of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
U = np.uint64


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that sums and high bits of them are random."""
    x = values + U((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


# A random number per byte, the same for A-Z and a-z; odd base powers and their inverses modulo 2**64.
_BYTE = mixed(np.arange(256, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    width = BLOCK
    while width < size:
        width *= 2
    if width not in _POWERS:
        _POWERS[width] = (_powers(_BASE, width), _powers(pow(_BASE, -1, 2**64), width))
    return _POWERS[width]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, and tell which text it belongs to.

    ``data`` holds the texts' UTF-8 bytes end to end, text i from offsets[i] to offsets[i + 1].
    Long input is read in blocks that end between words, so memory follows the number of words.
    """
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    begin, stop, width = int(offsets[0]), int(offsets[-1]), BLOCK
    while begin < stop:
        end = min(stop, begin + width)
        space = _SPACE[data[begin:end]]
        edges = np.unique(offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, end)]) - begin
        if end < stop:
            gaps = np.flatnonzero(space)
            cut = max(int(gaps[-1]) + 1 if len(gaps) else 0, int(edges[-1]) if len(edges) else 0)
            if not cut:
                width *= 2
                continue
            end, space, edges = begin + cut, space[:cut], edges[edges < cut]
        starts = ~space
        ends = starts.copy()
        starts[1:] &= space[:-1]
        ends[:-1] &= space[1:]
        starts[edges] = ~space[edges]
        ends[edges - 1] = ~space[edges - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        power, inverse = _power_tables(end - begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data[begin:end]] * power[:end - begin])])
        hashes.append(mixed((sums[last] - sums[first]) * inverse[first]))
        owners.append(np.searchsorted(offsets, first + begin, "right") - 1)
        begin, width = end, BLOCK
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Letters A-Z count as a-z. A text with fewer words has its whole sequence as one shingle;
    a text without words has none. Texts must not be null.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    step = 0
    while step < len(texts):  # texts of a few blocks at a time
        upto = max(step + 1, int(np.searchsorted(offsets, offsets[step] + 4 * BLOCK, "right")) - 1)
        hashes, owners = word_hashes(data, offsets[step:upto + 1])
        bounds = np.searchsorted(owners, np.arange(upto - step + 1))
        chained = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            chained += hashes[k:k + len(chained)] * U(2 * k * k + 6 * k + 1) ^ U(k)
        chained = mixed(chained, words)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= words:
                found = np.sort(chained[low:high - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif high > low:
                order = np.arange(1, high - low + 1, dtype=np.uint64)
                yield mixed((hashes[low:high] * (order * U(2) + U(1))).sum(keepdims=True), 1000 + int(high - low))
            else:
                yield np.empty(0, np.uint64)
        step = upto
