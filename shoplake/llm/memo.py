"""A bounded table of computed values for Python workers."""

from __future__ import annotations


class Memo(dict):
    """A dict that computes missing values and forgets those unused for long.

    Once full it becomes the older of two generations; values found there move back, so
    what is in use survives.  It never holds more than twice ``limit`` values, and none of
    keys longer than ``longest``, so its size is bounded.
    """

    def __init__(self, compute, limit: int, longest: int = 32):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.compute(key)
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
