"""Sets of word shingles as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from changeflow.llm.cutting import joined_bytes

WORDS = 5
MULTIPLIER = 0x9E3779B97F4A7C15
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
PERIOD = 4096


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and orders of them carry no trace of what they stand for."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MULTIPLIER)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def random_numbers(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, size, dtype=np.uint64) | np.uint64(1)


def letter_numbers() -> np.ndarray:
    """A number for every byte, the same for A-Z as for a-z."""
    numbers = random_numbers(256, 1)
    numbers[65:91] = numbers[97:123]
    return numbers


def shingle_sets(texts: pa.Array, letters: np.ndarray, places: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``WORDS`` words. Words are lower-cased (A-Z)
    and lie between blanks; a text with fewer words has one hash for all of them, one without words none."""
    data, starts = joined_bytes(texts)
    blank = np.append(BLANKS[data], True)
    # Texts are joined without a blank, so a text's first byte also starts a word.
    head = ~blank[:-1] & np.concatenate([[True], blank[:-2]]) if len(data) else np.empty(0, dtype=bool)
    head[starts[:-1][(np.diff(starts) > 0)]] = ~blank[:-1][starts[:-1][np.diff(starts) > 0]]
    first = np.flatnonzero(head)
    if len(first):
        inside = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
        words = mixed(np.add.reduceat(np.where(blank[:-1], np.uint64(0), letters[data] * places[inside % PERIOD]), first))
    at = np.searchsorted(first, starts)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if a == b:
            yield np.empty(0, dtype=np.uint64)
        elif b - a < WORDS:
            yield mixed(np.array([(words[a:b] * order[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            own = words[a:b]
            yield np.unique(mixed(sum(own[i : len(own) - WORDS + 1 + i] * order[i] for i in range(WORDS))))


def shingler():
    """``shingle_sets`` with its random numbers, which are the same in every task."""
    letters, places, order = letter_numbers(), random_numbers(PERIOD, 2), random_numbers(WORDS, 3)
    return lambda texts: shingle_sets(texts, letters, places, order)
