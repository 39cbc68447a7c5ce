"""Writing down spans found in a text."""

from __future__ import annotations

import hashlib


def joined(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of sorted (start, kind, end) spans, comma-joined."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def digest(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()


def report_schema(kinds: tuple[str, ...]) -> str:
    return ("doc_id long, " + ", ".join(f"n_{k} long" for k in kinds)
            + ", base_sha256 string, spans string")
