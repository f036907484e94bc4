"""Memory of a function's results within one task."""

from __future__ import annotations


class Memo(dict):
    """``memo[text]`` is ``function(text)``, computed once for texts that keep coming back.

    Holds at most ``limit`` results, then starts afresh; long texts, which
    hardly repeat, are not kept.  Neither changes any result.
    """

    def __init__(self, function, limit: int = 600_000, longest: int = 40):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, text: str):
        value = self.function(text)
        if len(text) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[text] = value
        return value
