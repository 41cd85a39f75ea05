"""Suffix trees of integer sequences, and the longest common extensions that they answer."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols``, whose values lie between 1 and ``len(symbols)``.

    A closing 0, smaller than every symbol, ends each suffix in a leaf of its own. An Euler tour
    lists the leaves with the depth of the lowest node passed between two of them, so that the
    deepest common ancestor of any two leaves is a range minimum, looked up in constant time.
    """

    def __init__(self, symbols: np.ndarray):
        self._build([*symbols.tolist(), 0])
        order, between = self.tour()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [np.array(between, np.int32)]
        width = 1
        while 2 * width <= len(order):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _build(self, text: list[int]) -> None:
        size = self.size = len(text)
        child: dict[int, int] = {}  # by node * size + first symbol of the edge
        starts, stops, links = [0], [0], [0]
        depths, suffixes = [0], [-1]  # of inner nodes; of leaves
        node = edge = along = waiting = leaves = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                key = node * size + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(starts)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    start = starts[below]
                    length = stops[below] - start
                    if along >= length:
                        node = below
                        edge += length
                        along -= length
                        continue
                    if text[start + along] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        along += 1
                        break
                    split = len(starts)
                    starts.append(start)
                    stops.append(start + along)
                    links.append(0)
                    depths.append(waiting - 1)
                    suffixes.append(-1)
                    child[key] = split
                    starts[below] = start + along
                    child[split * size + text[start + along]] = below
                    child[split * size + symbol] = split + 1
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                starts.append(at)
                stops.append(size)
                links.append(0)
                depths.append(0)
                suffixes.append(leaves)
                leaves += 1
                waiting -= 1
                if node:
                    node = links[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        self.depths, self.suffixes = depths, suffixes
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        self.above, self.symbols, self.below = keys // size, keys % size, below

    def tour(self, descending: bool = False) -> tuple[np.ndarray, list[int]]:
        """Suffixes in ascending order, and the depth of the lowest node passed before each.

        ``descending`` turns the order of the symbols around; a suffix still comes after its prefixes.
        """
        values = np.where(self.symbols > 0, -self.symbols, -self.size) if descending else self.symbols
        order = np.lexsort((-values, self.above))  # last child first, as the stack wants them
        children = self.below[order].tolist()
        firsts = np.searchsorted(self.above[order], np.arange(len(self.depths) + 1)).tolist()
        found, between = [], []
        nodes, lows = [0], [0]
        depths, suffixes = self.depths, self.suffixes
        while nodes:
            node, low = nodes.pop(), lows.pop()
            if suffixes[node] >= 0:
                found.append(suffixes[node])
                between.append(low)
            else:
                begin, end = firsts[node], firsts[node + 1]
                nodes += children[begin:end]
                lows += [depths[node]] * (end - begin - 1)
                lows.append(low)
        return np.array(found, np.int64), between

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of each pair of different suffixes."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        result = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            result[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k)) + 1])
        return result


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank, or the number of places."""
    values = ranks.tolist()
    result = [len(values)] * len(values)
    waiting: list[int] = []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            result[waiting.pop()] = at
        waiting.append(at)
    return np.array(result, np.int64)
