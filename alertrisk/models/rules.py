"""Export decision tree leaves as human-readable SQL predicates that a monitoring system can run."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from alertrisk.models.base import ConstantModel
from alertrisk.models.trees import Tree

_UNBOUNDED_RANGE = (-math.inf, math.inf)


def extract_leaf_rules(
    tree: Tree | ConstantModel, feature_names: Sequence[str]
) -> dict[int, str]:
    """Return a SQL predicate over ``feature_names`` for each leaf. Every row matches exactly one predicate.

    If a path splits on a feature several times, only the tightest bounds are kept. Nulls are treated as 0, as they
    are by the tree. A model trained on a single class has the single rule ``true``.
    """
    if isinstance(tree, ConstantModel):
        return {0: _bounds_to_predicate({}, feature_names)}
    splits = tree.nodes[["left", "feature", "threshold"]]
    rules = {}
    stack = [(0, {})]
    while stack:
        node, bounds = stack.pop()
        left, feature, threshold = splits.item(node)
        if left < 0:
            rules[node] = _bounds_to_predicate(bounds, feature_names)
            continue
        low, high = bounds.get(feature, _UNBOUNDED_RANGE)
        stack.append((left, bounds | {feature: (low, min(high, threshold))}))
        stack.append((left + 1, bounds | {feature: (max(low, threshold), high)}))
    return rules


def _bounds_to_predicate(
    bounds: Mapping[int, tuple[float, float]], feature_names: Sequence[str]
) -> str:
    conditions = [
        f"coalesce({_quote_identifier(feature_names[feature])}, 0) {comparison} {_format_double(bound)}"
        for feature, interval in bounds.items()
        for comparison, bound in zip((">", "<="), interval)
        if math.isfinite(bound)
    ]
    return " AND ".join(conditions) or "true"


def _quote_identifier(name: str) -> str:
    return name if name.isascii() and name.isidentifier() else f"`{name}`"


def _format_double(value: float) -> str:
    """Format a float with an exponent, which standard SQL requires to parse a literal as a double."""
    return repr(value) if "e" in repr(value) else f"{value!r}e0"
