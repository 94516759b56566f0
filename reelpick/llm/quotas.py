"""Compute per-source word quotas for a data mix and allocate them across groups of documents."""

from collections import defaultdict, deque
from collections.abc import Iterable, Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_PASS = 4


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, with None last."""
    return sorted(sources, key=lambda source: (source is None, source))


def allocate_by_weight(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at its limit and redistributing the excess by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(limits, 0.0)
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        share = min(
            Fraction(limits[source]),
            remaining * active_weights[source] / remaining_weight,
        )
        targets[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each membership pattern supplies to each of its sources, using min-cost max-flow.

    A pattern supplies its words over parallel arcs of increasing per-word cost, `STEPS_PER_PASS` for each pass over
    its documents. All other arcs have zero cost, so the cheapest augmenting path is any path from the cheapest arc
    that still has one. Adding the arcs in cost order is therefore the successive shortest path algorithm, and the
    result is optimal for any convex repetition cost with these breakpoints.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supplied[pattern] += network.push(
                pattern, size * step // STEPS_PER_PASS - supplied[pattern]
            )
    return {
        pattern: {source: network.inflow[source].get(pattern, 0) for source in pattern}
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._room = dict(quotas)
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, num_words: int) -> int:
        """Push up to `num_words` of flow from the pattern to unmet quotas, and return the amount pushed."""
        remaining = num_words
        while remaining and (path := self._path_from(pattern)):
            reverse_arcs = [
                (source, other) for (_, source), (other, _) in zip(path, path[1:])
            ]
            end = path[-1][1]
            bottleneck = min(
                remaining,
                self._room[end],
                *(self.inflow[source][other] for source, other in reverse_arcs),
            )
            for supplier, source in path:
                self.inflow[source][supplier] += bottleneck
            for source, other in reverse_arcs:
                self.inflow[source][other] -= bottleneck
            self._room[end] -= bottleneck
            remaining -= bottleneck
        return num_words - remaining

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path of (pattern, source) arcs to a source with residual capacity, using BFS.

        Each subsequent pattern reroutes flow away from the previous arc's source. Return an empty list if no path exists.
        """
        queue = deque([(start, [])])
        seen_patterns = {start}
        seen_sources = set()
        while queue:
            pattern, path = queue.popleft()
            unvisited = [
                source
                for source in pattern
                if source not in seen_sources and source not in self._dead_ends
            ]
            if unsaturated := [source for source in unvisited if self._room[source]]:
                return [*path, (pattern, unsaturated[0])]
            for source in unvisited:
                suppliers = [
                    other
                    for other, flow in self.inflow[source].items()
                    if flow and other not in seen_patterns
                ]
                queue.extend((other, [*path, (pattern, source)]) for other in suppliers)
                seen_patterns.update(suppliers)
                seen_sources.add(source)
        self._dead_ends |= seen_sources
        return []
