"""A minimal acyclic finite-state transducer (FST) that maps vocabulary terms to their ordinals in sorted order.

Terms share both prefixes and suffixes, which makes the FST far smaller than a hash table. Each arc outputs the
number of terms reachable from its source state that sort before the terms using that arc. The outputs along a
term's path therefore sum to its ordinal, and equivalent states have identical outputs and can be merged.
"""

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

UNKNOWN = -1


class Transducer(NamedTuple):
    """Array-backed FST whose last state is the start state. Each state's 256 byte labels use four 64-bit masks.

    ``first_arcs`` holds the index of each mask's first arc. The popcount below a label's bit is the offset from it.
    """

    masks: np.ndarray
    first_arcs: np.ndarray
    is_final: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    def ordinals(
        self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the ordinal of each non-empty byte span, or ``UNKNOWN``. All spans advance one byte per iteration."""
        result = np.full(len(starts), UNKNOWN)
        active, sums = np.arange(len(starts)), np.zeros(len(starts), np.int32)
        states, pos = np.full(len(starts), len(self.is_final) - 1, np.int32), starts
        while len(active):
            labels = text[pos]
            mask_indices = 4 * states + (labels >> 6)
            shifted_masks = self.masks[mask_indices] << (63 - (labels & 63))
            has_arc = shifted_masks.view(np.int64) < 0
            active, pos, ends, sums = (
                active[has_arc],
                pos[has_arc] + 1,
                ends[has_arc],
                sums[has_arc],
            )
            arcs = (self.first_arcs[mask_indices] + np.bitwise_count(shifted_masks))[
                has_arc
            ] - 1
            states, sums, has_more = (
                self.targets[arcs],
                sums + self.outputs[arcs],
                pos < ends,
            )
            accepted = self.is_final[states] & ~has_more
            result[active[accepted]] = sums[accepted]
            active, pos, ends, sums, states = (
                values[has_more] for values in (active, pos, ends, sums, states)
            )
        return result

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Transducer":
        return cls(**np.load(io.BytesIO(data)))


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """Build a transducer in one pass. Terms must be distinct, non-empty and sorted in ascending order.

    A state that a term doesn't share with the next term is unreachable by any later term. It is then frozen and
    merged with an equivalent state if one exists, so the result is minimal and no intermediate FST is larger.
    """
    state_ids: dict[tuple, int] = {}
    # States along the previous term. Each holds an is-final flag followed by its frozen (label, target) arcs.
    path, prev_term = [[False]], b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state_id = state_ids.setdefault(tuple(path.pop()), len(state_ids))
            path[-1].append((prev_term[len(path) - 1], state_id))

    for term in terms:
        if term <= prev_term:
            raise ValueError(
                "Terms must be distinct, non-empty and in ascending order."
            )
        common_prefix_len = next(
            (i for i, (a, b) in enumerate(zip(prev_term, term)) if a != b),
            len(prev_term),
        )
        freeze_suffix(common_prefix_len)
        path += [[False] for _ in term[common_prefix_len:]]
        path[-1][0], prev_term = True, term
    freeze_suffix(0)
    return _pack_states([*state_ids, tuple(path[0])])


def _pack_states(states: list[tuple]) -> Transducer:
    """Pack states into arrays. Requires reverse topological order, so that targets' term counts are computed first."""
    term_counts, arcs = [], []
    for state_id, (is_final, *outgoing_arcs) in enumerate(states):
        running_count = int(is_final)
        for label, target in outgoing_arcs:
            arcs.append((4 * state_id + label // 64, label % 64, target, running_count))
            running_count += term_counts[target]
        term_counts.append(running_count)
    mask_indices, bits, targets, outputs = (
        np.array(arcs, np.int32).reshape(-1, 4).T.copy()
    )
    masks = np.zeros(4 * len(states), np.uint64)
    np.bitwise_or.at(masks, mask_indices, np.uint64(1) << bits.astype(np.uint64))
    first_arcs = np.searchsorted(mask_indices, np.arange(len(masks))).astype(np.int32)
    return Transducer(
        masks, first_arcs, np.array([state[0] for state in states]), targets, outputs
    )
