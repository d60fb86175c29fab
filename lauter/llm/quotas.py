"""Compute per-source token targets for a data mix and allocate document tokens to meet them."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]

COST_STEPS_PER_PASS = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_repeats`` passes and redistributing the excess."""
    shares = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_total = Fraction(total)
    remaining_weight = sum(shares.values())
    targets = dict.fromkeys(weights, 0.0)
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_total * shares[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def min_cost_flow(
    sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[MembershipPattern, dict[Source, int]]:
    """Allocate each membership pattern's tokens to its sources' quotas while minimizing repetition.

    Each pattern is supplied by parallel arcs of increasing cost, each with a capacity of 1/16 of a pass, which
    makes the repetition cost convex. All other arcs have zero cost, so any augmenting path that starts on the
    cheapest unsaturated arc is a shortest path, and arcs are filled in cost order. Quotas that cannot be met
    jointly within ``max_repeats`` passes are left underfilled.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(1, max_repeats * COST_STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            residual_capacity = size * step // COST_STEPS_PER_PASS - sum(
                network.flow[pattern].values()
            )
            while residual_capacity and (
                pushed := network.augment(pattern, residual_capacity)
            ):
                residual_capacity -= pushed
    return network.flow


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(
        self, sizes: Mapping[MembershipPattern, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self.lacking = dict(quotas)
        self.dead_ends: set[Source] = set()
        self.suppliers: dict[Source, list[MembershipPattern]] = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self.suppliers[source].append(pattern)

    def augment(self, start: MembershipPattern, limit: int) -> int:
        """Push up to ``limit`` tokens along one augmenting path and return the amount pushed."""
        path = self._path(start)
        if not path:
            return 0
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        target = path[-1][1]
        amount = min(
            limit,
            self.lacking[target],
            *(self.flow[pattern][source] for pattern, source in reverse_arcs),
        )
        for pattern, source in path:
            self.flow[pattern][source] += amount
        for pattern, source in reverse_arcs:
            self.flow[pattern][source] -= amount
        self.lacking[target] -= amount
        return amount

    def _path(self, start: MembershipPattern) -> list[tuple[MembershipPattern, Source]]:
        """Find an augmenting path to an unmet quota by BFS and return its forward arcs, or [] if there is none."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path_prefix = queue.popleft()
            for source in pattern:
                if source in visited or source in self.dead_ends:
                    continue
                visited.add(source)
                path = [*path_prefix, (pattern, source)]
                if self.lacking[source]:
                    return path
                queue.extend(
                    (supplier, path)
                    for supplier in self.suppliers[source]
                    if self.flow[supplier][source]
                )
        self.dead_ends |= visited
        return []
