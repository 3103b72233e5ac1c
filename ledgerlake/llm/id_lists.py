"""Lists of ids for many strings, kept in flat arrays."""

from __future__ import annotations

import numpy as np


class IdLists:
    """The ids of strings, end to end in one array, with a number per string."""

    def __init__(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, strings: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.codes.update(zip(strings, range(len(self.codes), len(self.codes) + len(strings))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the strings with these numbers, end to end, and how many each has."""
        starts, lengths = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())], lengths
