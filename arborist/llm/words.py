"""Vectorised words and window hashes over a batch of texts.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so byte offsets never cut a UTF-8 character. Hashes have 64 well-mixed bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` units from each position on; one value per full window."""
    if len(units) < size:
        return np.zeros(0, np.uint64)
    left, right = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
    held, width = units, 1
    while width < size:
        step = min(width, size - width)
        held = mix(held[: len(held) - step] * left + held[step:] * right)
        width += step
    return held


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + (size >> 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:size], _powers[1][:size]


class RunHashes:
    """Hashes of runs of units, at chosen places and of any length, from running sums."""

    def __init__(self, units: np.ndarray):
        powers, self.inverse = _power_tables(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers[:-1], dtype=np.uint64, out=self.sums[1:])

    def at(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in `data`, hashes, and each text's range of words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every window of `size` words that lies in one text."""
        hashes = window_hashes(self.hashes, size)
        room = np.repeat(self.first[1:], self.counts)[: len(hashes)] - np.arange(len(hashes))
        at = np.flatnonzero(room >= size)
        return at, hashes[at]


def split_words(texts: list[bytes]) -> Words:
    """The words of every text, in order."""
    data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    black = np.zeros(len(data) + 2, np.int8)
    black[1:-1] = ~WHITE[data]
    edges = np.diff(black)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = RunHashes(BYTE_CODES[data]).at(starts, ends)
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))
