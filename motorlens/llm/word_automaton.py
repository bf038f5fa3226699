"""A lexicon of byte strings with id lists, as a minimal acyclic automaton.

Words that end alike share the states of their endings. Every edge also knows
how many words sort before those behind it, so walking a word adds up to its
place in the lexicon, and the place names its ids. The automaton is one flat
file that readers map into memory: nothing is parsed, and all processes of a
machine share the pages.
"""

from __future__ import annotations

import mmap

import numpy as np


ONE_BYTE = [bytes([value]) for value in range(256)]


def compile_lexicon(entries: dict[bytes, list[int]], path: str) -> None:
    """Write the automaton of ``entries`` to ``path``."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def state_of(low: int, high: int, depth: int) -> int:
        """State reached by the shared prefix of ``words[low:high]``."""
        final = int(low < high and len(words[low]) == depth)
        edges = []
        start = low + final
        while start < high:
            label = words[start][depth]
            end = start + 1
            while end < high and words[end][depth] == label:
                end += 1
            edges.append((label, state_of(start, end, depth + 1)))
            start = end
        key = (final, tuple(edges))
        if key not in states:
            states[key] = len(states)
            sizes.append(high - low)
        return states[key]

    root = state_of(0, len(words), 0)
    first, finals, labels, targets, before = [0], [], [], [], []
    for final, edges in states:
        passed = final
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
        finals.append(final)
        first.append(len(labels))
    ids = [entries[word] for word in words]
    offsets = np.cumsum([0] + [len(part) for part in ids])
    sections = (first, finals, targets, before, offsets, [i for part in ids for i in part])
    with open(path, "wb") as file:
        np.array([root, len(labels), *map(len, sections)], "<u4").tofile(file)
        for section in sections:
            np.array(section, "<u4").tofile(file)
        file.write(bytes(labels))


class Lexicon:
    """Reads a compiled lexicon from its memory-mapped file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self.data)[: len(self.data) // 4 * 4].cast("I")
        self.root = numbers[0]
        sections, start = [], 8
        for length in numbers[2:8]:
            sections.append(numbers[start : start + length])
            start += length
        self.first, self.final, self.targets, self.before, self.offsets, self.ids = sections
        self.labels = 4 * start

    def get(self, word: bytes) -> list[int] | None:
        """Ids of ``word``, or None if the lexicon lacks it."""
        state, place, labels, find = self.root, 0, self.labels, self.data.find
        first, before, targets = self.first, self.before, self.targets
        for char in word:
            edge = find(ONE_BYTE[char], labels + first[state], labels + first[state + 1]) - labels
            if edge < 0:
                return None
            place += before[edge]
            state = targets[edge]
        if not self.final[state]:
            return None
        return self.ids[self.offsets[place] : self.offsets[place + 1]].tolist()
