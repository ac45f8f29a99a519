"""Simple brute-force reference implementations shared by the operator tests."""

import hashlib
from collections.abc import Iterable, Sequence


def find_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries, matching the query output."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
