"""Counting many phrases at once with a double-array trie.

A trie over the bytes of all phrases is stored in two arrays: from state ``s``, byte ``b`` leads to ``t = base[s] + b``
if ``check[t] == s``. All word starts of a text advance together, one byte a level; most drop out within a few.

Texts come as one buffer in which every word is followed by a single space, or by a newline where no phrase may go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, BREAK = 32, 10


class PhraseTrie:
    """Phrases by group, such as a language: in each group only its own phrases are found."""

    def __init__(self, groups: list[str], phrases: list[str]):
        """``phrases[i]`` belongs to ``groups[i]``; its words are joined by single spaces. All pairs are distinct."""
        number = {g: f"{i}\n" for i, g in enumerate(dict.fromkeys(groups))}
        keys = pa.array([(number[g] + p).encode() for g, p in zip(groups, phrases, strict=True)], pa.large_binary())
        order = pc.sort_indices(keys)
        parents, labels, ends = _tree(keys.take(order), order.to_numpy())
        slots = self._place(parents, labels)
        self.ends = np.full(len(self.base), -1, np.int32)
        self.ends[slots] = ends
        self.starts = {}
        for group, begin in number.items():
            state = 0
            for byte in begin.encode():
                state = int(self.base[state]) + byte
            self.starts[group] = state

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Fill ``base`` and ``check``; returns the state of each node. Node 0 is the root, in state 0.

        The children of a node with several take a stretch of states from the smallest byte to the largest; only children
        fill the gaps these stretches leave.
        """
        nodes = len(parents)
        first = np.flatnonzero(np.diff(parents, prepend=-2))[1:]  # first child of each node that has children
        counts = np.diff(np.append(first, nodes))
        owner, low = parents[first], labels[first].astype(np.int64)
        wide = labels[first + counts - 1] - low + 1
        many = counts > 1
        begins = 256 + np.cumsum(np.where(many, wide, 0)) - np.where(many, wide, 0)
        end = 256 + int(wide[many].sum())
        base_of = np.zeros(nodes, np.int64)
        base_of[owner[many]] = (begins - low)[many]
        slots = np.zeros(nodes, np.int64)
        shared = np.zeros(nodes, bool)
        shared[1:] = np.repeat(many, counts)
        slots[shared] = base_of[parents[shared]] + labels[shared]
        taken = np.zeros(end + int((~many).sum()), bool)
        taken[slots[shared]] = True
        free = np.flatnonzero(~taken[256:])[:int((~many).sum())] + 256
        slots[first[~many]] = free
        base_of[owner[~many]] = free - low[~many]
        size = int(slots.max()) + 257
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slots] = base_of
        self.check[slots[1:]] = slots[parents[1:]]
        return slots

    def find(self, buffer: np.ndarray, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The number of every phrase that begins at one of the word starts ``at``, once for each occurrence.

        ``groups`` has the state each begins in, from ``starts``; -1 for a group without phrases.
        """
        found = []
        at, state = at[groups >= 0], groups[groups >= 0]
        while len(at):
            byte = buffer[at]
            whole = self.ends[state[(byte == SPACE) | (byte == BREAK)]]
            found.append(whole[whole >= 0])
            to = self.base[state] + byte
            on = np.flatnonzero(self.check[to] == state)
            at, state = at[on] + 1, to[on]
        return np.concatenate(found) if found else np.zeros(0, np.int32)


def _tree(keys: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, byte and number of the key that ends there (or -1) of each node, level by level; keys are sorted."""
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + len(keys) + 1]
    data = np.frombuffer(keys.buffers()[2], np.uint8) if len(keys) else np.zeros(0, np.uint8)
    at, stop, node = offsets[:-1].copy(), offsets[1:], np.zeros(len(keys), np.int64)
    parents, labels, ended = [np.array([-1])], [np.array([0], np.uint8)], []
    count = 1
    while len(at):
        byte = data[at]
        new = np.ones(len(at), bool)
        new[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
        parents.append(node[new])
        labels.append(byte[new])
        node = count + np.cumsum(new) - 1
        count += int(new.sum())
        at = at + 1
        done = at == stop
        ended.append((node[done], numbers[done]))
        at, stop, node, numbers = at[~done], stop[~done], node[~done], numbers[~done]
    ends = np.full(count, -1, np.int64)
    for where, which in ended:
        ends[where] = which
    return np.concatenate(parents), np.concatenate(labels), ends
