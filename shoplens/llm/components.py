"""Groups of linked items inside one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Labels of items in one task; joining two groups relabels the smaller one."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self._members: dict[int, list[int]] = {}

    def join(self, a: int, others: np.ndarray) -> None:
        for other in np.unique(self.label[others]).tolist():
            mine = int(self.label[a])
            if other != mine:
                x, y = (self._members.pop(k, [k]) for k in (mine, other))
                keep, x, y = (mine, x, y) if len(x) >= len(y) else (other, y, x)
                self.label[y] = keep
                self._members[keep] = x + y
