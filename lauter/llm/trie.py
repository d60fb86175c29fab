"""A double-array trie over bytes (Aoe, 1989) with vectorised state transitions."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

ROOT, NOWHERE = 0, -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    ``value`` holds the value of the key ending at each state, or ``NOWHERE`` for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next state for each state and byte, or ``NOWHERE`` if there is no transition."""
        targets = self.base[states] + codes
        return np.where(self.check[targets] == states, targets, NOWHERE)


def build_trie(values: Mapping[bytes, int]) -> tuple[DoubleArrayTrie, dict[bytes, int]]:
    """Build a trie and return it with a mapping from each key prefix to its state, shortest prefix first."""
    children: dict[bytes, set[int]] = defaultdict(set)
    for key in values:
        for depth, code in enumerate(key):
            children[key[:depth]].add(code)

    # Reserve the first 256 slots so that a leaf, whose base is 0, has no valid transitions.
    used, first_free = bytearray([1] * 256), 256
    states, bases = {b"": ROOT}, {}
    for prefix in sorted(children, key=len):
        codes = sorted(children[prefix])
        used.extend(bytes(used.rfind(1) + 513 - len(used)))
        slot = first_free = used.find(0, first_free)
        while any(used[slot - codes[0] + code] for code in codes[1:]):
            slot = used.find(0, slot + 1)
        bases[prefix] = slot - codes[0]
        for code in codes:
            states[prefix + bytes([code])] = bases[prefix] + code
            used[bases[prefix] + code] = 1

    base = np.zeros(len(used), np.intp)
    check = np.full(len(used), NOWHERE)
    value = np.full(len(used), NOWHERE)
    for prefix, state in states.items():
        base[state] = bases.get(prefix, 0)
        if prefix:
            check[state], value[state] = states[prefix[:-1]], values.get(
                prefix, NOWHERE
            )
    return DoubleArrayTrie(base, check, value), states
