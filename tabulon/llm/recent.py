"""A bounded cache for what Python workers work out per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Recent(dict):
    """What ``make`` gives for a key, worked out when first asked for.

    Keys come in two generations of at most ``most`` each.  A full young one
    becomes the old one, whose keys return to the young one when asked for again,
    so common words stay while rare ones go.  Keys longer than ``longest`` aren't
    kept.  At 32 characters an entry takes some 150 bytes.
    """

    def __init__(self, make: Callable[[str], Any], most: int = 50_000, longest: int = 32):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest
        self.old: dict[str, Any] = {}
        self.made = 0

    def __missing__(self, key: str) -> Any:
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
            self.made += 1
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


#: Scores that a worker keeps per generation, some 75 MB in all.
SCORES = 250_000
_caches: dict[str, tuple[str, Recent]] = {}


def worker_cache(purpose: str, version: str, make: Callable[[str], Any]) -> Recent:
    """This process's cache for ``purpose``; another ``version`` of it starts again empty.

    Spark ships functions defined inside others together with the globals that they
    name, so a cache has to be reached through a function of a module to outlive a task.
    """
    if purpose not in _caches or _caches[purpose][0] != version:
        _caches[purpose] = (version, Recent(make, SCORES))
    return _caches[purpose][1]


def clear_worker_caches() -> None:
    """Free what earlier jobs left in this process, for tasks that need the memory
    and none of it; Spark goes on using a Python worker for any job."""
    _caches.clear()
