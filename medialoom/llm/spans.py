"""Pattern matches in texts as spans: kind, start and end in characters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[int, int, int]  # start, place of the kind in its list, end


def joined(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end of each span by start, then kind, joined by commas."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def digest(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()
