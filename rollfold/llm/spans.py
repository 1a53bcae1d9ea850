"""Text spans of several kinds, written as ``kind:start:end`` in code points with an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable


def span_text(spans: Iterable[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    """Spans (start, index of the kind, end) by start, then in the order of ``kinds``."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(set(spans)))
