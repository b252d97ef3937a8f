"""What Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, kept for later tasks until another key is asked for.

    Spark goes on using its workers from one stage to the next. As they hold one such object at a time,
    vocabularies and models of earlier stages don't add up.
    """
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]
