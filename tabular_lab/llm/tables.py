"""A table of computed values that keeps the keys used lately, within a fixed number of entries."""

from __future__ import annotations

from typing import Any

#: Entries of each of the two generations. Several workers of an executor may hold a table at once, so
#: it stays within some 50 MB; in prose, this many words cover nearly nine tenths of the text.
GENERATION = 100_000


class RecentTable(dict):
    """Computes a missing key's value once and keeps it while the key stays in use.

    When the table is full it becomes the older generation, whose keys move back when they are
    used again; what was there before is forgotten.
    """

    def __init__(self, limit: int = GENERATION):
        super().__init__()
        self.limit = limit
        self.older: dict[Any, Any] = {}

    def compute(self, key: Any) -> Any:
        raise NotImplementedError

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
