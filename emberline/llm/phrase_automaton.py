"""A suffix automaton over the words of many short texts, and its use on long ones.

A state stands for runs of words that end at the same places of the texts. Reading
another text word by word, the automaton always knows the longest run up to the current
word that some text holds as well, and which texts these are.

Long texts are read many stretches at a time, one word of each per step. A stretch goes on
only while neighbouring words are neighbours in some text too, and is cut into pieces that
overlap by one window, so no step works for a single long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words that a piece of a stretch adds.
PIECE_WORDS = 128
_WORD_BITS = 31


@dataclass
class Automaton:
    """States have numbers from 0, the start, on. Lists by state are laid out flat: those of
    state ``s`` lie from ``..._first[s]`` to ``..._first[s + 1]``."""

    window: int
    text_words: np.ndarray  # words of each text
    words: np.ndarray  # hashes of all words, ascending; a word's number is its place
    pairs: np.ndarray  # neighbouring words, ascending
    steps: np.ndarray  # state and next word, ascending
    targets: np.ndarray
    link: np.ndarray  # state of the longest shorter run that ends at more places
    length: np.ndarray  # words of a state's longest run
    window_state: np.ndarray  # for states of whole windows, the state of their last window
    window_first: np.ndarray
    window_texts: np.ndarray
    short_state: np.ndarray  # nearest state, itself or along links, of a text below a window, or -1
    short_first: np.ndarray
    short_texts: np.ndarray
    shortest: int  # words of the shortest run that counts


class _Builder:
    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _exact(self, before: int, word: int) -> int:
        """The state of the longest run of ``before`` and ``word`` alone, parted from longer
        runs if they shared one so far."""
        found = self.next[before][word]
        if self.length[found] == self.length[before] + 1:
            return found
        own = self._state(self.length[before] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = own
        while before >= 0 and self.next[before].get(word) == found:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._exact(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            before = last
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._exact(before, word)
            last = new


def _flat(pairs: set[tuple[int, int]], states: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists by state from pairs of state and member."""
    rows = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
    return np.searchsorted(rows[:, 0], np.arange(states + 1)), rows[:, 1]


def build(texts: list[np.ndarray], window: int) -> Automaton:
    """The automaton of texts given as hashes of their words. A text's number is its place in
    the list; one without words is never met."""
    words = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *texts]))
    numbered = [np.searchsorted(words, t) for t in texts]
    builder = _Builder()
    for text in numbered:
        builder.add(text.tolist())
    link, length = np.array(builder.link), np.array(builder.length)

    window_state = np.arange(len(link))
    by_length = np.argsort(length, kind="stable")[1:].tolist()  # without the start
    for state in by_length:
        if length[link[state]] >= window:
            window_state[state] = window_state[link[state]]

    whole: set[tuple[int, int]] = set()
    short: set[tuple[int, int]] = set()
    for i, text in enumerate(numbered):
        state = 0
        for k, word in enumerate(text.tolist(), 1):
            state = builder.next[state][word]
            if k >= window:
                whole.add((int(window_state[state]), i))
        if 0 < len(text) < window:
            short.add((state, i))
    short_state = np.full(len(link), -1)
    short_state[[s for s, _ in short]] = [s for s, _ in short]
    for state in by_length:
        if short_state[state] < 0:
            short_state[state] = short_state[link[state]]

    steps = np.array([(s << _WORD_BITS) | w for s, own in enumerate(builder.next) for w in own], dtype=np.int64)
    targets = np.array([t for own in builder.next for t in own.values()], dtype=np.int64)
    order = np.argsort(steps)
    neighbours = [(t[:-1] << _WORD_BITS) | t[1:] for t in numbered]
    return Automaton(
        window,
        np.array([len(t) for t in texts], dtype=np.int64),
        words,
        np.unique(np.concatenate([np.empty(0, dtype=np.int64), *neighbours])),
        steps[order],
        targets[order],
        link,
        length,
        window_state,
        *_flat(whole, len(link)),
        short_state,
        *_flat(short, len(link)),
        min((min(len(t), window) for t in texts if len(t)), default=window),
    )


def _within(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted ones, and its place there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted, at


def longest_runs(automaton: Automaton, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words at which a shared run of the least length or more ends: their places, the
    automaton's state there, and the run's words. ``first`` has the first word of each text.
    Runs longer than a window may be given shorter, but not below a window."""
    distinct, which = np.unique(hashes, return_inverse=True)
    known, number = (x[which] for x in _within(automaton.words, distinct))
    linked = np.zeros(len(hashes) + 1, dtype=bool)
    linked[1:-1] = known[1:] & known[:-1]
    linked[first[first < len(hashes)]] = False
    at = np.flatnonzero(linked[:-1])
    linked[at] = _within(automaton.pairs, (number[at - 1] << _WORD_BITS) | number[at])[0]

    breaks = np.flatnonzero(~linked)
    begin, end = breaks[:-1], breaks[1:]
    worth = known[begin] & (end - begin >= automaton.shortest)
    begin, end = begin[worth], end[worth]
    pieces = -(-(end - begin) // PIECE_WORDS)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end = np.repeat(begin, pieces), np.repeat(end, pieces)
    fresh = begin + place * PIECE_WORDS
    start, stop = np.maximum(begin, fresh - automaton.window + 1), np.minimum(end, fresh + PIECE_WORDS)
    order = np.argsort(start - stop, kind="stable")
    start, stop, fresh = start[order], stop[order], fresh[order]

    state, length = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active = len(start)
    for step in range(int((stop - start).max(initial=0))):
        while start[active - 1] + step >= stop[active - 1]:
            active -= 1
        word = number[start[:active] + step]
        left = np.arange(active)
        while len(left):
            goes, to = _within(automaton.steps, (state[left] << _WORD_BITS) | word[left])
            state[left[goes]] = automaton.targets[to[goes]]
            length[left[goes]] += 1
            left = left[~goes]
            state[left] = automaton.link[state[left]]
            length[left] = automaton.length[state[left]]
        ends = np.flatnonzero((length[:active] >= automaton.shortest) & (start[:active] + step >= fresh[:active]))
        found.append((start[ends] + step, state[ends], length[ends]))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _listed(first: np.ndarray, members: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the lists of ``states``, with the place of each one's state."""
    sizes = first[states + 1] - first[states]
    row = np.repeat(np.arange(len(states)), sizes)
    return row, members[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[states], sizes)]


def occurrences(automaton: Automaton, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window, or whole text below a window, that occurs: its last word's place, its
    words, and the number of a text that it belongs to."""
    at, state, length = longest_runs(automaton, hashes, first)
    whole = length >= automaton.window
    row, text = _listed(automaton.window_first, automaton.window_texts, automaton.window_state[state[whole]])
    found = [(at[whole][row], np.full(len(row), automaton.window), text)]
    state = automaton.short_state[state]
    while (state >= 0).any():
        at, state, length = (x[state >= 0] for x in (at, state, length))
        row, text = _listed(automaton.short_first, automaton.short_texts, state)
        size = automaton.text_words[text]
        fits = size <= length[row]
        found.append((at[row[fits]], size[fits], text[fits]))
        above = automaton.link[state]
        state = np.where(above >= 0, automaton.short_state[above], -1)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
