"""Similarity sketches of sets, in which two sets agree at about the share of coordinates that they have in common."""

from __future__ import annotations

import numpy as np

FREE = np.uint64(2**64 - 1)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, in which every bit of the input moves about half of the output's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fast_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set of 64-bit hashes (none of them empty).

    In each round every element falls into one hashed bin with a hashed value,
    and a bin keeps the smallest value of the first round that reached it.
    After ``size`` rounds, round ``size + b`` puts all elements into bin b, so
    that no coordinate stays free. Large sets are done after a round or two.
    """
    result = np.full((len(sets), size), FREE)
    flat = result.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * size):
        mixed = scramble(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = ((mixed >> np.uint64(48)) * np.uint64(size) >> np.uint64(16)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owner * size + bins, np.uint64(turn << 48) | (mixed & np.uint64(2**48 - 1)))
        unfinished = np.zeros(len(sets), bool)
        left = np.unique(owner) if turn else np.arange(len(sets))
        unfinished[left] = (result[left] == FREE).any(1)
        if not unfinished.any():
            break
        if not unfinished[left].all():
            stays = unfinished[owner]
            owner, items = owner[stays], items[stays]
    return result


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of each sketch; equal keys mean equal coordinates throughout the band."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.arange(bands, dtype=np.uint64) + np.zeros((len(sketches), 1), np.uint64)
    for i in range(parts.shape[2]):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) ^ parts[:, :, i])
    return keys.view(np.int64)
