"""Groups of linked rows within one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Unites positions 0 to `size` - 1 into groups; `root` gives each position's smallest
    fellow member once all links have been joined."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
