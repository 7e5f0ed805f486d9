"""Column-name rules: landing headers are mixed case and may hold spaces."""

from __future__ import annotations

from collections.abc import Iterable


def normalize_name(name: str, lower: bool = True, underscore: bool = True) -> str:
    """``'Customer Id'`` -> ``'customer_id'`` (each space becomes one ``_``)."""
    if underscore:
        name = name.replace(" ", "_")
    if lower:
        name = name.lower()
    return name


def normalized_names(names: Iterable[str], lower: bool = True, underscore: bool = True) -> list[str]:
    """Normalise a header list; two headers that collide afterwards are an error."""
    names = list(names)
    out = [normalize_name(n, lower, underscore) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return out
