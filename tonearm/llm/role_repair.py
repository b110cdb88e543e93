"""Find the minimum-cost repair of a turn sequence as a shortest path through a state machine.

The state is the role of the previous turn. Each input turn triggers a transition whose cost covers
any merge, relabelling or insertion of empty turns. A step is therefore a matrix of transition
costs, and consecutive steps compose into one such matrix, so long conversations can be solved in
chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import inf

import numpy as np

STATES = ("start", "user", "assistant", "system")
START = STATES.index("start")
LEGAL_TURNS = {
    "start": ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
# Alternative role names found in datasets, mapped to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
}


def role_to_state(role: str | None) -> int:
    """Return a role's state, or `START` if unknown. Ignores case and surrounding whitespace."""
    name = (role or "").strip().lower()
    name = ROLE_ALIASES.get(name, name)
    return STATES.index(name) if name in STATES else START


@dataclass(frozen=True)
class RepairConfig:
    """The cost of each repair operation and the roles allowed to end a conversation.

    ``label`` is the cost of assigning a role to a turn whose role is missing or unknown.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    label: int = 1
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not {"user", "assistant"} & set(self.final_roles):
            raise ValueError(
                "A conversation must be able to end with the user or the assistant."
            )

    @cached_property
    def bridges(self) -> dict[tuple[int, int], tuple[int, ...] | None]:
        """Map each possible transition to the empty turns to insert, or to None for a merge."""
        insertions = {}
        paths = [(state,) for state in range(len(STATES))]
        for path in paths:
            for state in map(STATES.index, LEGAL_TURNS[STATES[path[-1]]]):
                if (path[0], state) not in insertions:
                    insertions[path[0], state] = path[1:]
                    paths.append((*path, state))
        for self_loop in (
            (state, state) for state in range(len(STATES)) if state != START
        ):
            if self_loop not in insertions or self.merge <= self.insert * len(
                insertions[self_loop]
            ):
                insertions[self_loop] = None
        return insertions

    @cached_property
    def endings(self) -> list[tuple[int, ...]]:
        """For each state, the shortest sequence of empty turns needed to reach a final role."""
        final_states = [STATES.index(role) for role in self.final_roles]

        def paths_to_final(src: int) -> list[tuple[int, ...]]:
            return [
                (*self.bridges[src, dst], dst)
                for dst in final_states
                if (src, dst) in self.bridges
            ]

        return [
            () if s in final_states else min(paths_to_final(s), key=len)
            for s in range(len(STATES))
        ]

    @cached_property
    def steps(self) -> np.ndarray:
        """Transition costs, indexed by the turn's input role, source state and target state."""
        costs = np.full((len(STATES),) * 3, inf)
        for (src, dst), inserted in self.bridges.items():
            base_cost = self.merge if inserted is None else self.insert * len(inserted)
            costs[:, src, dst] = base_cost + self.relabel
            costs[START, src, dst] = base_cost + self.label
            costs[dst, src, dst] = base_cost
        return costs

    def cheapest_path(
        self, steps: np.ndarray, start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence: ``start_state``, then the state after each step.

        If ``end_state`` is None, any valid ending is allowed. Ties are broken in `STATES` order.
        """
        if end_state is None:
            costs_to_go = [
                np.array([self.insert * len(ending) for ending in self.endings])
            ]
        else:
            costs_to_go = [np.where(np.arange(len(STATES)) == end_state, 0, inf)]
        for step in steps[:0:-1]:
            costs_to_go.append((step + costs_to_go[-1]).min(axis=1))
        path = [start_state]
        for step in steps:
            path.append(int((step[path[-1]] + costs_to_go.pop()).argmin()))
        return path


def min_plus_product(steps: Sequence[np.ndarray]) -> np.ndarray:
    """Compose consecutive cost matrices into the minimum cost between each pair of states."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).min(axis=1), steps)
