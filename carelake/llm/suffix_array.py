"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np

from carelake.llm.hashing import spread


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (an array of bytes) in order; an end sorts before any byte.

    Suffixes are classified as smaller or larger than their successor. The substrings between
    leftmost-smaller suffixes are sorted by induction and named; while names repeat,
    chains of two, four and more such substrings are sorted and named recursively. From the
    leftmost-smaller suffixes in order, all others follow in linear time.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    turns = np.flatnonzero(text[1:] != text[:-1])
    rising = np.repeat(text[turns] < text[turns + 1], np.diff(turns, prepend=-1))
    smaller = np.concatenate([rising, np.zeros(n - len(rising), bool)])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        marked = np.zeros(n, bool)
        marked[leftmost] = True
        order = _induce(text, smaller, leftmost)
        order = order[marked[order]]
        names = _names(text, leftmost, order)
        leftmost = leftmost[_by_names(names)]
    return _induce(text, smaller, leftmost)


def _by_names(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Order of the suffixes of a text of names, each of which ranks a chain of ``reach`` substrings."""
    n = len(names)
    order = np.argsort(names)
    if names[order[-1]] == n - 1:
        return order
    pair = names * (n + 1)
    pair[:-reach] += names[reach:] + 1
    order = np.argsort(pair)
    longer = np.zeros(n, np.int64)
    longer[order[1:]] = np.cumsum(pair[order[1:]] != pair[order[:-1]])
    return _by_names(longer, 2 * reach)


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """In text order, the rank of each leftmost-smaller substring; equal substrings share a rank."""
    end = np.zeros(len(text), np.int64)
    end[leftmost] = np.append(leftmost[1:] + 1, len(text) + 1)
    a, b = order[:-1], order[1:]
    same = (end[a] - a == end[b] - b) & (end[a] <= len(text)) & (end[b] <= len(text))
    left = np.flatnonzero(same)
    run_end = _runs(text)[1]
    at, beside = a[left], b[left]
    while len(left):
        differ = text[at] != text[beside]
        same[left[differ]] = False
        # Equal values in a row are passed at once: a substring rises and falls, so it has few such runs.
        step = np.minimum(run_end[at] - at, run_end[beside] - beside)
        at, beside = at + step, beside + step
        more = ~differ & (at < end[a[left]])
        left, at, beside = left[more], at[more], beside[more]
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(~same)])
    return rank[leftmost]


def _runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the run of equal values around each position."""
    bounds = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1, [len(text)]])
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of the leftmost-smaller ones, a bucket of equal first values at a time."""
    n = len(text)
    count = np.bincount(text)
    tail = np.cumsum(count)
    head = tail - count
    begin, end = head.copy(), tail.copy()
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_end = np.cumsum(np.bincount(text[leftmost], minlength=len(count)))
    order = np.zeros(n, np.int64)

    run_start = _runs(text)[0]
    turn = np.append(False, text[1:] != text[:-1])

    def through_runs(block: np.ndarray) -> np.ndarray:
        """The block and all suffixes that start earlier in the same runs of one value: first those one place earlier, and so on."""
        inside = block[~turn[block]]
        size = inside - run_start[inside]
        if not size.any():
            return block
        back = spread(np.ones(len(inside), np.int64), size)
        return np.concatenate([block, (np.repeat(inside, size) - back)[np.argsort(back, kind="stable")]])

    def place(block: np.ndarray, kind: bool, slot: np.ndarray, step: int) -> None:
        """Put the suffixes one place before ``block`` into their buckets, but for those in the same run."""
        block = block[turn[block]] - 1
        block = block[smaller[block] == kind]
        if not len(block):
            return
        first = text[block]
        by = np.argsort(first, kind="stable")
        first = first[by]
        size = np.bincount(first, minlength=len(count))
        nth = np.arange(len(by)) - (np.cumsum(size) - size)[first]
        order[slot[first] + (nth if step > 0 else -1 - nth)] = block[by]
        slot += step * size

    order[head[text[-1]]] = n - 1
    head[text[-1]] += 1
    used = np.flatnonzero(count)
    for c in used:
        block = through_runs(order[begin[c] : head[c]])
        head[c] = begin[c] + len(block)
        order[begin[c] : head[c]] = block
        place(block, False, head, 1)
        place(seeds[seed_end[c - 1] if c else 0 : seed_end[c]], False, head, 1)
    for c in used[::-1]:
        block = through_runs(order[tail[c] : end[c]][::-1])
        tail[c] = end[c] - len(block)
        order[tail[c] : end[c]] = block[::-1]
        place(block, True, tail, -1)
        place(order[begin[c] : head[c]][::-1], True, tail, -1)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of a text of bytes, how much its suffix shares with the one before it in ``order``.

    Where the bytes before both suffixes are equal, the value is one less than at the position before;
    only the others are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (before <= 0)
    fresh |= text[at - 1] != text[np.maximum(before, 1) - 1]
    eight = np.zeros(n + 8, np.uint64)
    eight[:n] = text
    for size in (1, 2, 4):
        eight[:-size] |= eight[size:] << np.uint64(8 * size)
    roots = np.flatnonzero(fresh)
    shared = np.zeros(len(roots), np.int64)
    left = np.flatnonzero(before[roots] >= 0)
    while len(left):
        a, b = roots[left] + shared[left], before[roots[left]] + shared[left]
        differ = eight[a] ^ eight[b]
        lowest_bit = (differ & (~differ + np.uint64(1))).astype(np.float64)
        shared[left] += np.where(differ == 0, 8, (np.frexp(lowest_bit)[1] - 1) // 8)
        left = left[(differ == 0) & (np.maximum(a, b) + 8 < n)]
    shared = np.minimum(shared, n - np.maximum(roots, before[roots]))
    root = np.cumsum(fresh) - 1
    return np.maximum(shared[root] - (at - roots[root]), 0)
