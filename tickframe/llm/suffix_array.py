"""Suffix arrays of byte strings by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _ranks_by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``names``, comparing 1, 2, 4, ... places."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        step *= 2
        if step >= len(rank) or rank[order[-1]] == len(rank) - 1:
            return order


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ordered leftmost-smaller ones.

    A suffix that is larger than the next one follows from it when the buckets
    (first bytes) are scanned upwards, a smaller one when they are scanned
    downwards. A whole bucket is taken at once; suffixes that land in the
    bucket being scanned are its next wave.
    """
    size = int(text.max()) + 1

    def deal(found: np.ndarray, wanted: bool, buckets: list[list[np.ndarray]]) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.diff(first)) + 1
        for part, byte in zip(np.split(before, edges), first[np.concatenate([[0], edges])]):
            buckets[byte].append(part)

    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, size)))
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    deal(np.array([len(text)]), False, larger)
    for byte in range(size):
        wave = 0
        while wave < len(larger[byte]):
            deal(larger[byte][wave], False, larger)
            wave += 1
        deal(seeds[byte], False, larger)
    rising: list[list[np.ndarray]] = [[] for _ in range(size)]
    for byte in range(size - 1, -1, -1):
        wave = 0
        while wave < len(rising[byte]):
            deal(rising[byte][wave], True, rising)
            wave += 1
        for part in reversed(larger[byte]):
            deal(part[::-1], True, rising)
    parts: list[np.ndarray] = []
    for byte in range(size):
        parts += larger[byte] + [part[::-1] for part in reversed(rising[byte])]
    return np.concatenate(parts)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` (uint8), in order; a suffix sorts before its extensions."""
    if len(text) < 2:
        return np.arange(len(text))
    # A suffix is smaller than the next one when the next unlike byte is larger; the last one is larger.
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    rises = np.append(text[change] < text[change + 1], False)
    smaller = rises[np.searchsorted(change, np.arange(len(text)))]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    # Sort the substrings between leftmost-smaller suffixes by a first induction, then name equal ones alike.
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[rough][number[rough] >= 0]
    ends = np.append(leftmost[1:] + 1, len(text))
    data = text.tobytes()
    pieces = [data[a:b] for a, b in zip(leftmost.tolist(), ends.tolist())]
    sorted_pieces = [pieces[k] for k in order.tolist()]
    new = np.fromiter((a != b for a, b in zip(sorted_pieces, sorted_pieces[1:])), bool, len(order) - 1)
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(new)])
    return _induce(text, smaller, leftmost[_ranks_by_doubling(names)])


def same_as_before(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes with the one before it.

    Every suffix of ``order`` has that many bytes.
    """
    same = np.zeros(len(order), bool)
    open_ = np.arange(1, len(order))
    for k in range(length):
        if not len(open_):
            break
        if k % 8 == 0 and k + 8 <= length:
            words = np.lib.stride_tricks.sliding_window_view(text, 8)
            a, b = words[order[open_] + k], words[order[open_ - 1] + k]
            open_ = open_[(a == b).all(axis=1)]
        elif k >= length - length % 8:
            open_ = open_[text[order[open_] + k] == text[order[open_ - 1] + k]]
    same[open_] = True
    return same
