"""Suffix arrays by induced sorting, with NumPy."""

from __future__ import annotations

import numpy as np

from effectlab.llm.words import hash_slices


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of a byte array, in lexicographic order.

    Suffixes are classified as smaller or larger than the one after them. Those
    that begin a leftmost-smaller substring are sorted first, by the names of these
    substrings, and induce the order of all others in two linear passes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)  # the last run is larger than the end of the text
    smaller[: change[-1] + 1 if len(change) else 0] = np.repeat(
        text[change] < text[change + 1], np.diff(change, prepend=-1)
    )
    left = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32 if n < 1 << 31 else np.int64)
    if len(left) > 1:
        order = _induce(text, smaller, left)
        number = np.full(n, -1, left.dtype)
        number[left] = np.arange(len(left))
        place = number[order]
        place = place[place >= 0]
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        # A substring reaches to the start of the next one, that byte included.
        size = np.append(np.diff(left) + 1, n - left[-1] + 1)
        inside = np.minimum(size, n - left)
        hashes = hash_slices(padded, left, inside) + (size > inside).astype(np.uint64)
        new = np.append(True, hashes[place[1:]] != hashes[place[:-1]])
        names = np.empty(len(left), np.int64)
        names[place] = np.cumsum(new)
        left = left[_order_of_names(names)]
    return _induce(text, smaller, left)


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of a string of names in order: ranks by one name give ranks by
    two, four and so on. Only suffixes that still share a rank are sorted again."""
    n, width = len(names), 1
    order = np.argsort(names, kind="stable")
    rank, places, key = np.empty(n, np.int64), np.arange(n), names[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        places = places[~new | np.append(~new[1:], False)]
        if not len(places):
            return order
        shared = order[places]
        after = np.append(rank, np.zeros(width, np.int64))[shared + width]
        key = rank[shared] * (n + 2) + after
        again = np.argsort(key, kind="stable")
        order[places], key = shared[again], key[again]
        width *= 2


def _deal(buckets: list[list[np.ndarray]], text: np.ndarray, found: np.ndarray) -> None:
    """Append positions to the buckets of their bytes, in the order given."""
    keys = text[found]
    found = found[np.argsort(keys, kind="stable")]
    ends = np.cumsum(np.bincount(keys, minlength=256))
    start = 0
    for key in np.flatnonzero(np.diff(ends, prepend=0)):
        buckets[key].append(found[start : ends[key]])
        start = ends[key]


def _induce(text: np.ndarray, smaller: np.ndarray, left: np.ndarray) -> np.ndarray:
    n, none = len(text), left[:0]
    joined = lambda parts: np.concatenate(parts) if parts else none
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text, left)
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    large[text[n - 1]].append(np.array([n - 1], left.dtype))

    def pass_over(buckets: list, key: int, wanted: bool) -> None:
        """Deal what stands before a bucket's suffixes. What falls into the same
        bucket follows in a further wave, one for each repeat of the byte."""
        wave = joined(buckets[key])
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[smaller[before] == wanted]
            same = text[before] == key
            wave = before[same]
            if len(wave):
                buckets[key].append(wave)
            _deal(buckets, text, before[~same])

    for key in range(256):
        pass_over(large, key, False)
        _deal(large, text, joined(seeds[key]) - 1)
    for key in reversed(range(256)):
        pass_over(small, key, True)
        before = joined(large[key])[::-1]
        before = before[before > 0] - 1
        _deal(small, text, before[smaller[before]])
    return joined([x for key in range(256) for x in (joined(large[key]), joined(small[key])[::-1])])


def repeats(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each suffix in order, whether its first ``size`` bytes equal those of the
    one before it. The common prefixes are computed in the order of the text."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(size + 8, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[:1]] = order[:-1], n
    same = np.flatnonzero((np.maximum(before, np.arange(n)) + size) <= n)
    steps = [*range(0, size - 7, 8)] + ([size - 8] if size % 8 else [])
    for step in steps:
        same = same[eights[same + step] == eights[before[same] + step]]
    equal = np.zeros(n, bool)
    equal[same] = True
    return equal[order]
