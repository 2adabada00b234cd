"""A minimal acyclic transducer from words to lists of numbers, stored as flat arrays.

Words share their beginnings and their endings.  Every arc has an output, and
the outputs along a word's path add up to the word's place in sorted order,
where its numbers are found.  All arrays lie in one file that processes map
into memory, and many words are looked up at once.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

State = tuple[bool, tuple[tuple[str, int], ...]]  # whether a word may end here, and arcs to earlier states


def minimal_states(words: list[str]) -> list[State]:
    """The states of the least automaton that accepts these sorted distinct words; the last one is the start."""
    known: dict[State, int] = {}
    path: list[list] = [[False, []]]  # the states along the last word may still get arcs
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], known.setdefault((final, tuple(arcs)), len(known))))

    for word in words:
        same = len(commonprefix((last, word)))
        close(same + 1)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    close(1)
    return [*known, (path[0][0], tuple(path[0][1]))]


def compile_lexicon(words: dict[str, list[int]]) -> bytes:
    """The content of a lexicon file for ``Lexicon``."""
    ordered = sorted(words)
    states = minimal_states(ordered)
    letters = sorted({c for word in ordered for c in word})
    place = {c: k for k, c in enumerate(letters)}
    endings = [0] * len(states)  # how many words lead on from a state
    base = [0] * len(states)
    for k, (final, arcs) in enumerate(states):
        endings[k] = final + sum(endings[to] for _, to in arcs)
    # rows of arcs are pushed into one another so that each cell belongs to one state
    cells: dict[int, tuple[int, int, int]] = {}
    at, width = 0, None
    for k in sorted(range(len(states)), key=lambda k: -len(states[k][1])):
        final, arcs = states[k]
        own = [place[c] for c, _ in arcs]
        if len(own) != width:
            at, width = 0, len(own)
        while any(at + c in cells for c in own):
            at += 1
        base[k], before = at, int(final)
        for c, (_, to) in zip(own, arcs):
            cells[at + c] = k, to, before
            before += endings[to]
    table = np.full((max(cells, default=0) + len(letters) + 1, 3), -1)
    for cell, row in cells.items():
        table[cell] = row
    values = [words[w] for w in ordered]
    parts = [[ord(c) for c in letters], base, [f for f, _ in states], *table.T, np.cumsum([0, *map(len, values)]),
             [v for own in values for v in own]]
    return np.concatenate([np.cumsum([len(p) for p in parts]), *parts]).astype("<i4").tobytes()


class Lexicon:
    """Looks words up in a file written from ``compile_lexicon``."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<i4", "r"))
        letters, self.base, self.final, self.owner, self.target, self.output, self.begins, self.values = np.split(
            data[8:], data[:7])
        self.place = np.full(0x110000, -1, np.int32)
        self.place[letters] = np.arange(len(letters))

    def find(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of every word ``codes[start:end]`` in the list, -1 if it isn't there."""
        out = np.full(len(start), -1)
        word, at = np.arange(len(start)), start
        state, number = np.full(len(start), len(self.base) - 1), np.zeros(len(start), np.int64)
        while len(word):
            done = at == end[word]
            there = done & (self.final[state] == 1)
            out[word[there]] = number[there]
            word, at, state, number = word[~done], at[~done], state[~done], number[~done]
            letter = self.place[codes[at]]
            cell = self.base[state] + np.maximum(letter, 0)
            on = (letter >= 0) & (self.owner[cell] == state)
            word, at, cell, number = word[on], at[on] + 1, cell[on], number[on]
            state, number = self.target[cell], number + self.output[cell]
        return out
