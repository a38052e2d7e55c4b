"""Content-defined anchors: a sparse set of positions at which repeats must meet.

A window of ``window`` symbols picks one of the ``gram``-symbol strings inside
it, by the smallest hash and then the leftmost place. The choice depends on the
window's content alone, so two equal windows, in any two texts, pick the same
string at the same offset. Looking only at picked strings therefore loses no
repeat, while neighbouring windows mostly share their pick: about one symbol in
``(window - gram + 2) / 2`` is picked.
"""

from __future__ import annotations

import numpy as np

_PLACE_BITS = np.uint64(24)
_PLACE_MASK = np.uint64((1 << 24) - 1)
#: Windows handled at once: places must fit 24 bits, and memory stays small.
PIECE = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hash of every run of ``gram`` symbols; ``gram`` is a power of two."""
    if len(symbols) < gram:
        return np.empty(0, np.uint64)
    hashes, width = _mix(symbols.astype(np.uint64) + np.uint64(1)), 1
    while width < gram:
        left, right = hashes[:-width], hashes[width:]
        hashes = _mix(left * np.uint64(0xD6E8FEB86659FD93) + right)
        width *= 2
    return hashes


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, in linear time."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(symbols: np.ndarray, window: int, gram: int):
    """Runs of neighbouring windows with the same anchor.

    Returns four arrays: the anchor's hash, its place, and the first and last
    window start of the run. Texts shorter than a window have none.
    """
    found = []
    for start in range(0, max(0, len(symbols) - window + 1), PIECE):
        piece = symbols[start : start + PIECE + window - 1]
        hashes = gram_hashes(piece, gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        picked = _window_minimum((hashes & ~_PLACE_MASK) | places, window - gram + 1) & _PLACE_MASK
        first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
        last = np.r_[first[1:], len(picked)] - 1
        place = picked[first].astype(np.int64)
        found.append((hashes[place], place + start, first + start, last + start))
    if not found:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    return tuple(np.concatenate(x) for x in zip(*found))
