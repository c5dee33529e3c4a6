"""Longest common extensions of two places of a sequence, in constant time.

Ukkonen's method builds the suffix tree in one pass. A tour of the tree visits its leaves in
the order of their suffixes; the shallowest node between two leaves is their lowest common
ancestor, and its depth is how far their suffixes agree. A table of range minima over the tour
answers that for whole arrays of pairs at once.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of a sequence of numbers from 0 up; a shorter suffix sorts before a longer
    one that begins with it."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self.order, between = self._tour(*self._grown([x + 1 for x in symbols] + [0]), max(symbols, default=0) + 2)
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[self.order] = np.arange(self.size)
        self.minima = [between]
        while len(self.minima[-1]) > 1 << len(self.minima) - 1:
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _grown(text: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
        """Edges by node and first symbol (as one number), and where each node's label begins and ends in the text.
        The text's last symbol occurs nowhere else."""
        n = len(text)
        width = max(text) + 1
        edges: dict[int, int] = {}
        begins, ends, links = [0], [0], [0]  # node 0 is the root
        node, edge, length, left = 0, 0, 0, 0  # where the next suffix to add branches off, and how many wait
        for i, symbol in enumerate(text):
            left += 1
            inner = 0  # the last inner node made here, which still lacks its link
            while left:
                if not length:
                    edge = i
                child = edges.get(node * width + text[edge])
                if child is None:
                    edges[node * width + text[edge]] = len(begins)
                    begins.append(i), ends.append(n), links.append(0)
                    if inner:
                        links[inner], inner = node, 0
                else:
                    label = min(ends[child], i + 1) - begins[child]
                    if length >= label:
                        node, edge, length = child, edge + label, length - label
                        continue
                    if text[begins[child] + length] == symbol:
                        length += 1
                        if inner:
                            links[inner] = node
                        break
                    split = len(begins)
                    middle = begins[child] + length
                    edges[node * width + text[edge]] = split
                    begins.append(begins[child]), ends.append(middle), links.append(0)
                    begins[child] = middle
                    edges[split * width + text[middle]] = child
                    edges[split * width + symbol] = split + 1
                    begins.append(i), ends.append(n), links.append(0)
                    if inner:
                        links[inner] = split
                    inner = split
                left -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        return edges, begins, ends

    def _tour(self, edges: dict[int, int], begins: list[int], ends: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in ascending order, and the depth of the shallowest node between neighbours."""
        parents, symbols = np.divmod(np.fromiter(edges, dtype=np.int64, count=len(edges)), width)
        at = np.lexsort((-symbols, parents))  # the least symbol is pushed last and visited first
        children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[at].tolist()
        firsts = np.searchsorted(parents[at], np.arange(len(begins) + 1)).tolist()
        order, between = [], []
        depth = [0] * len(begins)
        waiting, shallowest = [(0, 0)], 0
        while waiting:
            node, above = waiting.pop()
            here = depth[above] + ends[node] - begins[node]
            shallowest = min(shallowest, depth[above])
            depth[node] = here
            below = children[firsts[node] : firsts[node + 1]]
            if below:
                waiting += [(child, node) for child in below]
            else:
                order.append(self.size + 1 - here)
                between.append(shallowest)
                shallowest = here
        # The first leaf is the end mark alone.
        return np.array(order[1:], dtype=np.int64), np.array(between[2:], dtype=np.int64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at a and b have in common; none where one is past the end."""
        out = np.zeros(len(a), dtype=np.int64)
        inside = (a < self.size) & (b < self.size)
        same = inside & (a == b)
        out[same] = self.size - a[same]
        apart = np.flatnonzero(inside & ~same)
        ranks = np.sort([self.rank[a[apart]], self.rank[b[apart]]], axis=0)
        low, high = ranks
        level = np.frexp(high - low)[1] - 1  # of the largest power of two that fits
        for k in np.unique(level):
            here = level == k
            row = self.minima[k]
            out[apart[here]] = np.minimum(row[low[here]], row[high[here] - (1 << k)])
        return out
