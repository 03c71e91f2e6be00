"""A minimal acyclic transducer: a sorted set of terms in which common beginnings and
common endings are stored once, and which numbers the terms in byte order."""

from __future__ import annotations

import pickle
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Maps each of its terms to its ordinal, the number of terms before it.

    A transition carries the number of terms that sort before everything behind it, so
    the ordinal is the sum along the path.  A state's transitions lie together in byte
    order; a bit mask tells which bytes it has, and the bits below a byte give the place.
    """

    def __init__(self, mask, below, first, final, target, skip, size):
        self.mask, self.below, self.first, self.final = mask, below, first, final
        self.target, self.skip, self.size = target, skip, size

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending byte order.  A state is stored as soon as no
        later term can change it; equal states are stored once."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        reach: list[int] = []  # terms accepted from a state on
        path: list[list] = [[False, []]]  # open states of the latest term: [final, transitions]
        last, size = b"", 0

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, moves = path.pop()
                key = (final, *moves)
                state = known.get(key)
                if state is None:
                    state = known[key] = len(states)
                    states.append(key)
                    reach.append(final + sum(reach[to] for _, to in moves))
                path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            same = 0
            for a, b in zip(term, last):
                if a != b:
                    break
                same += 1
            close(same)
            path.extend([False, []] for _ in range(len(term) - same))
            path[-1][0] = True
            last, size = term, size + 1
        close(0)
        states.append((path[0][0], *path[0][1]))
        return cls._packed(states, reach, size)

    @classmethod
    def _packed(cls, states: list[tuple], reach: list[int], size: int) -> Transducer:
        mask = np.zeros((len(states), 4), np.uint64)
        first, final = np.zeros(len(states), np.int32), np.zeros(len(states), bool)
        target, skip = [], []
        for state, (ends, *moves) in enumerate(states):
            first[state], final[state], before = len(target), ends, int(ends)
            bits = [0, 0, 0, 0]
            for byte, to in moves:
                bits[byte >> 6] |= 1 << (byte & 63)
                target.append(to)
                skip.append(before)
                before += reach[to]
            mask[state] = bits
        counts = np.bitwise_count(mask)
        below = np.zeros_like(counts)
        below[:, 1:] = np.cumsum(counts, axis=1)[:, :3]
        return cls(mask.ravel(), below.ravel(), first, final, np.array(target, np.int32), np.array(skip, np.int32), size)

    def ordinals(self, data: np.ndarray, place: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which byte ranges of ``data`` are terms, and their ordinals.  All ranges take a
        step at a time; those without a transition drop out."""
        at = np.arange(len(place))
        state, total = np.full(len(at), len(self.first) - 1, np.int32), np.zeros(len(at), np.int32)
        found, numbers = [], []
        while len(at):
            over = place == end
            done = over & self.final[state]
            found.append(at[done])
            numbers.append(total[done])
            byte = data[np.minimum(place, len(data) - 1)]
            cell = (state.astype(np.int64) << 2) | (byte >> 6)
            bits, bit = self.mask[cell], (byte & 63).astype(np.uint64)
            go = ~over & ((bits >> bit) & np.uint64(1)).astype(bool)
            cell, bits, bit = cell[go], bits[go], bit[go]
            move = self.first[state[go]] + self.below[cell] + np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
            at, place, end = at[go], place[go] + 1, end[go]
            state, total = self.target[move], total[go] + self.skip[move]
        return np.concatenate(found or [at]), np.concatenate(numbers or [total])

    def term(self, ordinal: int) -> bytes:
        """The term with a given ordinal."""
        out, state = bytearray(), len(self.first) - 1
        while not (self.final[state] and ordinal == 0):
            bits = [64 * k + b for k in range(4) for b in range(64) if int(self.mask[4 * state + k]) >> b & 1]
            begin = self.first[state]
            k = int(np.searchsorted(self.skip[begin:begin + len(bits)], ordinal, "right")) - 1
            out.append(bits[k])
            ordinal -= int(self.skip[begin + k])
            state = self.target[begin + k]
        return bytes(out)

    def dumps(self) -> bytes:
        return pickle.dumps(self.__dict__, protocol=5)

    @classmethod
    def loads(cls, blob: bytes) -> Transducer:
        return cls(**pickle.loads(blob))
