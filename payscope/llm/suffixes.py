"""Suffix arrays by induced sorting, in NumPy.

Suffixes are classified as smaller or larger than the one after them.  The
leftmost of each run of smaller suffixes are sorted first: by the substrings
between them, then recursively by names of ever longer runs of these.  From
their order, that of all other suffixes is induced in two sweeps over the
alphabet, each suffix placed once.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last counts as smaller."""
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]), len(text) - 1]
    rises = np.r_[text[change[:-1] + 1] > text[change[:-1]], True]
    return np.repeat(rises, np.diff(np.r_[-1, change]))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ``leftmost`` smaller ones in order."""
    letters = int(text.max()) + 1
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, letters)))
    larger: list[list[np.ndarray]] = [[] for _ in range(letters)]
    less: list[list[np.ndarray]] = [[] for _ in range(letters)]

    def place_before(found: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        """The suffixes one to the left of ``found`` go to the buckets of their first letters, in the same order."""
        left = found[found > 0] - 1
        left = left[smaller[left] == kind]
        if len(left):
            first = text[left]
            order = np.argsort(first, kind="stable")
            left, first = left[order], first[order]
            for part in np.split(left, np.flatnonzero(first[1:] != first[:-1]) + 1):
                buckets[text[part[0]]].append(part)

    def sweep(kind: bool, buckets: list[list[np.ndarray]], letter: int) -> None:
        done = 0
        while done < len(buckets[letter]):  # grows while a letter repeats
            fresh = buckets[letter][done:]
            done = len(buckets[letter])
            place_before(np.concatenate(fresh), kind, buckets)

    for letter in range(letters):
        sweep(False, larger, letter)
        place_before(seeds[letter], False, larger)
    joined = [np.concatenate(parts) if parts else np.empty(0, leftmost.dtype) for parts in larger]
    for letter in reversed(range(letters)):
        sweep(True, less, letter)
        place_before(joined[letter][::-1], True, less)
    less[0].append(np.array([len(text) - 1], leftmost.dtype))
    return np.concatenate([x for letter in range(letters) for x in (joined[letter], *(part[::-1] for part in reversed(less[letter])))])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text``, ordered by their first ``depth`` letters at least.

    ``text`` holds small integers and ends in its only 0.
    """
    smaller = _smaller(text)
    is_leftmost = np.r_[False, smaller[1:] & ~smaller[:-1]]
    starts = np.flatnonzero(is_leftmost).astype(np.int32)
    if len(starts) < 2:
        return _induce(text, smaller, starts)
    rough = _induce(text, smaller, starts[np.argsort(text[starts], kind="stable")])
    rough = rough[is_leftmost[rough]]
    # Substrings reach from one start to the next, both included; equal neighbours get one name.
    number = np.zeros(len(text), np.int32)
    number[starts] = np.arange(len(starts))
    ends = np.r_[starts[1:], starts[-1]]
    begin, size = rough, ends[number[rough]] - rough + 1
    same = size[1:] == size[:-1]
    for offset in range(int(size.max())):
        open_ = np.flatnonzero(same & (size[1:] > offset))
        if not len(open_):
            break
        same[open_] = text[begin[1:][open_] + offset] == text[begin[:-1][open_] + offset]
    names = np.empty(len(starts), np.int64)
    names[number[rough]] = np.cumsum(np.r_[0, ~same])
    run = 1
    while 2 * run < depth + 2 and names.max() + 1 < len(names):
        following = np.zeros_like(names)
        following[:-run] = names[run:] + 1
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        run *= 2
    return _induce(text, smaller, starts[np.argsort(names, kind="stable")])


def shares_prefix(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each suffix, in text order, whether it and its predecessor in ``order`` have their first ``size`` letters (4 at least) in common.

    These are the permuted common prefixes, cut off at ``size``; letters past the end count as 0.
    """
    before = np.empty(len(order), np.int32)
    before[order] = np.r_[order[0], order[:-1]]
    padded = np.r_[text, np.zeros(size + 4, text.dtype)]
    words = np.lib.stride_tricks.sliding_window_view(padded.astype(np.uint16), 4)
    words = sum(words[:, i].astype(np.uint64) << np.uint64(16 * i) for i in range(4))
    left = np.flatnonzero(before != np.arange(len(order)))
    for offset in [*range(0, size - 3, 4), max(0, size - 4)]:
        left = left[words[left + offset] == words[before[left] + offset]]
    found = np.zeros(len(order), bool)
    found[left] = True
    return found
