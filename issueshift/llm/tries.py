"""Double-array tries over sequences of small numbers, walked for many sequences at once.

A state is a slot of two arrays.  From state s the symbol c leads to slot ``base[s] + c``, if ``check``
there says s.  Symbols are bytes, so a state has at most 256 successors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 256
#: More successors than this get a range of slots to themselves.
CROWDED = 32


@dataclass(frozen=True)
class Trie:
    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states that follow; -1 where there is none."""
        following = self.base[states] + symbols
        return np.where(self.check[following] == states, following, -1)


def build_trie(keys: np.ndarray) -> tuple[Trie, np.ndarray]:
    """A trie of the distinct rows of ``keys`` (bytes; rows sorted, all of one length) and the state
    after each prefix of each row: column i after i + 1 symbols.  The root is state 0.

    Rows may share prefixes.  States with many successors get a range of their own; those of the others
    are put into gaps, most successors first, tried at random for all states at a time.
    """
    rows, depth = keys.shape
    node = np.zeros((rows, depth + 1), dtype=np.int64)  # number of the state after each prefix
    nodes = 1
    changed = np.zeros(rows, dtype=bool)
    changed[:1] = True
    parents, symbols = [], []
    for level in range(depth):
        changed[1:] |= keys[1:, level] != keys[:-1, level]
        node[:, level + 1] = nodes + np.cumsum(changed) - 1
        parents.append(node[changed, level])
        symbols.append(keys[changed, level].astype(np.int64))
        nodes += int(changed.sum())
    parent = np.concatenate([[-1], *parents])  # by node
    symbol = np.concatenate([[0], *symbols])

    children = np.argsort(parent[1:], kind="stable") + 1
    degree = np.bincount(parent[1:], minlength=nodes)
    first = np.cumsum(degree) - degree
    base = np.zeros(nodes, dtype=np.int64)
    crowded = np.flatnonzero(degree > CROWDED)
    base[crowded] = 1 + SYMBOLS * np.arange(len(crowded))
    used = np.zeros(1 + SYMBOLS * (len(crowded) + 2) + 3 * nodes, dtype=bool)
    used[0] = True

    def slots(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the successors of the given states would lie, and whose each is."""
        n = degree[of]
        owner = np.repeat(np.arange(len(of)), n)
        child = children[np.repeat(first[of] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        return base[of][owner] + symbol[child], owner

    used[slots(crowded)[0]] = True
    random = np.random.default_rng(0)
    most = CROWDED
    while most:
        waiting = np.flatnonzero((degree > most // 2) & (degree <= most))
        while len(waiting):
            base[waiting] = random.integers(1, len(used) - SYMBOLS, len(waiting))
            wanted, owner = slots(waiting)
            claims, claim = np.unique(wanted, return_index=True)
            lost = np.ones(len(wanted), dtype=bool)
            lost[claim] = used[claims]
            fits = np.bincount(owner, weights=lost, minlength=len(waiting)) == 0
            used[wanted[fits[owner]]] = True
            waiting = waiting[~fits]
        most //= 2
    slot = np.zeros(nodes, dtype=np.int64)
    slot[1:] = base[parent[1:]] + symbol[1:]
    trie = Trie(np.zeros(len(used) + SYMBOLS, dtype=np.int32), np.full(len(used) + SYMBOLS, -1, dtype=np.int32))
    trie.base[slot] = base
    trie.check[slot[1:]] = slot[parent[1:]]
    return trie, slot[node[:, 1:]]
