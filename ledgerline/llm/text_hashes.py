"""Hashes of words and windows for whole batches of texts at once, with numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` bytes, built from windows of powers of two."""
    power, width, level = _BYTE[data], 1, 0
    result, done = None, 0
    while True:
        if size & width:
            part = power if result is None else power[done:]
            if result is None:
                result = part
            else:
                n = min(len(result), len(part))
                result = result[:n] * _STEP[32 + level] + part[:n]
            done += width
        if 2 * width > size:
            return result[:max(len(data) - size + 1, 0)]
        power = power[:-width] * _STEP[level] + power[width:] if len(power) > width else power[:0]
        power ^= power >> np.uint64(29)
        width, level = 2 * width, level + 1


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value in every window of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased in A-Z, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    words_upto = np.searchsorted(starts, ends_of_text, side="right")
    counts = np.diff(words_upto, prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    step = np.ones(int(lengths.max()), np.uint64)
    step[1:] = _STEP[5]
    step = np.cumprod(step)
    inside = np.arange(len(data) - 1, dtype=np.int64)[~space[:-1]] - np.repeat(starts, lengths)
    values = _BYTE[_LOWER[data[:-1][~space[:-1]]]] * step[inside]
    return mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64)), counts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
