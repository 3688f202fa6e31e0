"""Double-array tries over numbers, which numpy walks from all positions of a text at once."""

from __future__ import annotations

import numpy as np

from carelake.llm.hashing import U64, mix

#: A symbol is three digits of seven bits, so that a node has few children.
_DIGITS, _BITS = 3, 7
_RADIX = 1 << _BITS
LARGEST_ALPHABET = 1 << _DIGITS * _BITS


class Trie:
    """Sequences of equal length over symbols 0 ... LARGEST_ALPHABET - 1, each with its row number.

    The child of node s for digit d lies at ``base[s] + d``, and is one if ``parent`` has s there.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        self.base, self.parent, self.row = (np.full(_RADIX, -1, np.int32) for _ in range(3))
        self.base[0] = 0
        node = np.zeros(len(sequences), np.int64)
        for column in sequences.T:
            for shift in range(_DIGITS - 1, -1, -1):
                node = self._children(node, column >> shift * _BITS & (_RADIX - 1))
        self.row[node] = np.arange(len(sequences))

    def _grow(self, size: int) -> None:
        more = np.full(size, -1, np.int32)
        self.base, self.parent, self.row = (np.append(x, more) for x in (self.base, self.parent, self.row))

    def _children(self, node: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Make the children of all given nodes; returns each row's child."""
        edges, edge = np.unique(node << _BITS | digit, return_inverse=True)
        parent, digit = edges >> _BITS, edges & (_RADIX - 1)
        begin = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])[: len(parent)])
        size = np.diff(np.append(begin, len(parent)))
        family = np.repeat(np.arange(len(begin)), size)
        # Large families get room of their own.
        base, large = np.full(len(begin), -1), size > 8
        base[large] = len(self.base) + _RADIX * np.arange(int(large.sum()))
        self._grow(_RADIX * int(large.sum()))
        left, low, tried = np.flatnonzero(~large), len(self.base), 0
        if len(left):
            self._grow(4 * int(size[left].sum()) + _RADIX)
        # Small ones go where a random place has room for all of their children.
        taken = np.zeros(len(self.base), bool)
        claim = np.zeros(len(self.base), np.int64)
        while len(left):
            tried += 1
            base[left] = low + (mix(left.astype(U64) + U64(tried << 32)) % U64(len(self.base) - low - _RADIX + 1)).astype(np.int64)
            mine = np.isin(family, left)
            place, of = (base[family] + digit)[mine], family[mine]
            claim[place] = of
            bad = np.unique(of[taken[place] | (claim[place] != of)])
            taken[place[~np.isin(of, bad)]] = True
            left = bad
        child = base[family] + digit
        self.base[parent[begin]] = base
        self.parent[child] = parent
        return child[edge]

    def rows(self, symbols: np.ndarray, length: int) -> np.ndarray:
        """For each position, the row of the sequence that starts there, or -1. A negative symbol is in none."""
        out = np.full(len(symbols), -1, np.int64)
        at = np.flatnonzero(symbols[: max(len(symbols) - length + 1, 0)] >= 0)
        node = np.zeros(len(at), np.int64)
        for k in range(length):
            for shift in range(_DIGITS - 1, -1, -1):
                symbol = symbols[at + k]
                child = self.base[node] + (symbol >> shift * _BITS & (_RADIX - 1))
                found = (symbol >= 0) & (self.parent[child] == node)
                at, node = at[found], child[found].astype(np.int64)
        out[at] = self.row[node]
        return out
