"""What a Python worker remembers from one task to the next."""

from __future__ import annotations

from typing import Hashable

_remembered: dict[Hashable, dict] = {}


def worker_memory(*owner: Hashable) -> dict:
    """The results that ``owner`` has remembered in this worker.

    Spark hands a worker from operator to operator. Those of the one before are
    forgotten here, so that a chain of operators needs no more than its largest.
    """
    for other in _remembered.keys() - {owner}:
        _remembered.pop(other).clear()
    return _remembered.setdefault(owner, {})
