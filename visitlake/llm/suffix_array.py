"""Suffix sorting by the difference cover {1, 2} modulo 3."""

from __future__ import annotations

import numpy as np


def _ranked(values: np.ndarray) -> np.ndarray:
    """Ascending numbers from 1 for the values; equal ones share one."""
    order = np.argsort(values)
    fresh = np.ones(len(order), np.int64)
    fresh[1:] = values[order[1:]] != values[order[:-1]]
    named = np.empty(len(order), np.int64)
    named[order] = np.cumsum(fresh)
    return named


def _packed(*columns: np.ndarray) -> np.ndarray:
    """One number for each row of the columns, in the order of the rows; the columns hold no negative numbers."""
    rows, size = columns[0], int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        top = int(column.max(initial=0)) + 1
        if size * top >= 2**63:  # ranks are shorter
            rows = _ranked(rows)
            size = len(rows) + 1
        rows, size = rows * top + column, size * top
    return rows


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of positive numbers, in the order of the suffixes.

    Suffixes at places 1 and 2 modulo 3 are sorted by their first three
    symbols; if some tie, by the suffixes of the sequence of those triples'
    names. The others follow from their first symbol and the rank of the next
    suffix, and are merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: text[k:].tolist()), np.int64)
    padded = np.concatenate((text.astype(np.int64), np.zeros(4, np.int64)))
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # an extra place ends the first kind
    sampled = np.concatenate((ones, twos))
    named = _ranked(_packed(padded[sampled], padded[sampled + 1], padded[sampled + 2]))
    if named.max() < len(sampled):
        named[suffix_array(named)] = np.arange(1, len(sampled) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = named
    sampled[named - 1] = sampled.copy()
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    by_one = _packed(padded[:-1], rank[1:])  # comparable between places 0 and 1
    rest = rest[np.argsort(by_one[rest])]
    by_two = _packed(padded[:-2], padded[1:-1], rank[2:])  # comparable between places 0 and 2
    smaller = np.searchsorted(by_one[sampled[sampled % 3 == 1]], by_one[rest]) + np.searchsorted(
        by_two[sampled[sampled % 3 == 2]], by_two[rest]
    )
    result = np.full(n, -1, np.int64)
    result[smaller + np.arange(len(rest))] = rest
    result[result < 0] = sampled
    return result


def shared_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, the same exactly where ``length`` symbols from there on are the same."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    same = np.arange(1, len(order))  # places whose suffix still agrees with the one before
    for k in range(length):
        same = same[text[order[same] + k] == text[order[same - 1] + k]]
    fresh = np.ones(len(order), np.int64)
    fresh[same] = 0
    number = np.empty(len(text), np.int64)
    number[order] = np.cumsum(fresh)
    return number[starts]
